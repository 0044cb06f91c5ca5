import math
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from classmill.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import rows, collect_tuples

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "a",
    "the",
    "'s",
    "'",
    "1",
    ".",
    "é",
    "水",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    with open(tokenizer_path(request.param), "rb") as file:
        content = file.read()
    return TextEncoder(content), Tokenizer.from_buffer(content)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_fast_path_characters_match_reference_tokenizer(encoders):
    encoder, reference = encoders
    texts = [
        f"a{c}b {c}{c} 1{c}. {c}'s"
        for c in map(chr, [*range(0x800), *range(0x2000, 0x2060)])
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_length_histogram_totals_quantiles_and_truncation(spark, tiny_dir, as_if_large):
    corpus = [
        *read_sample_rows(tiny_dir),
        *make_edge_case_rows(),
        (-1, random_text("long", 60_000)),
    ]
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    lengths = sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in corpus
    )
    histogram = length_histogram(documents(spark, corpus), TOKENIZER_PATH)

    def truncation_stats(limit):
        return sum(length > limit for length in lengths), sum(
            min(length, limit) for length in lengths
        )

    actual = rows(histogram)
    assert {row["n_tokens"]: row["n_docs"] for row in actual} == Counter(lengths)
    for row in actual:
        assert (row["docs_longer"], row["tokens_kept"]) == truncation_stats(
            row["n_tokens"]
        )
        assert (
            row["tokens_kept"] + row["tokens_lost"]
            == row["total_tokens"]
            == sum(lengths)
        )
        assert row["share_within"] == (len(lengths) - row["docs_longer"]) / len(lengths)

    limits = [0, 1, lengths[100], 2048, 10**10]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    assert collect_tuples(truncated_totals(histogram, limits), "context_limit") == [
        (n, *truncation_stats(n)) for n in limits
    ]
    expected = [
        (q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]
    assert collect_tuples(length_quantiles(histogram, quantiles), "share") == expected


def test_length_histogram_handles_input_without_tokens(spark):
    assert length_histogram(documents(spark, []), TOKENIZER_PATH).count() == 0
    assert collect_tuples(
        length_histogram(documents(spark, [(1, None), (2, "")]), TOKENIZER_PATH)
    ) == [(0, 2, 0, 1.0, 0, 0, 2, 0)]
