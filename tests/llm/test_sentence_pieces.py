import random
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from classmill.llm.jobs import piece_encodings
from classmill.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from classmill.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, rows, collect_tuples

TOKENIZER_PATH = tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = ["   ", "in", "the", "tion", "e\u0301", *" \n▁ae1.éﬁＡ水🦊\U000e0041"]


def as_unigram(model):
    """Convert to a unigram model with the same pieces and synthetic log-probabilities that sum exactly and rarely tie."""
    rng, model.trainer_spec.model_type = random.Random(0), TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(1 << 10, 1 << 14) / 1024


def with_rewrite_rules(model):
    rules = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        rules.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True


def without_byte_fallback(model):
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = False


@pytest.fixture(
    scope="module", params=[None, as_unigram, with_rewrite_rules, without_byte_fallback]
)
def codecs(request):
    model = ModelProto.FromString(Path(TOKENIZER_PATH).read_bytes())
    if request.param:
        request.param(model)
    return PieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@settings(deadline=None, database=None, max_examples=150, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_shortest_path_segmentation_matches_sentencepiece(codecs, texts):
    codec, reference = codecs
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_long_unspaced_text_matches_sentencepiece_within_memory_limit(codecs):
    codec, reference = codecs
    segment = random_text("unspaced", 100).replace(" ", "") + "🦊" + "a" * 41
    text = segment * 60
    codec.encode(pa.array([segment * 2]))
    tracemalloc.start()
    ids = codec.encode(pa.array([text]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.to_pylist() == [reference.encode(text)] and peak_bytes < 30 * len(text)


def test_edge_case_rows_round_trip(spark):
    corpus = [
        *make_edge_case_rows(),
        (1, random_text("long", 60_000)),
        (2, "ab" * 30_000),
    ]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, corpus), TOKENIZER_PATH), TOKENIZER_PATH
    )
    assert Counter(collect_tuples(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in corpus
    )
    assert encode_pieces(documents(spark, []), TOKENIZER_PATH).count() == 0


def test_decode_handles_null_control_and_invalid_ids(spark):
    ids = [
        (1, None),
        (2, [1, 272, 272, 2]),
        (3, [3 + 0xE2, 3 + 0x96, 272]),
        (4, [None, -1, 32_000]),
    ]
    expected = [(1, ""), (2, "the the"), (3, "�� the"), (4, " ⁇ " * 3)]
    assert (
        collect_tuples(
            decode_pieces(
                create_df(spark, ids, "doc_id bigint, ids array<int>"), TOKENIZER_PATH
            ),
            "doc_id",
        )
        == expected
    )


def test_encodings_match_sentencepiece_on_sample_corpus(spark, tiny_dir):
    reference = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    actual = rows(piece_encodings(spark, tiny_dir))
    expected = {
        doc_id: reference.encode(text) for doc_id, text in read_sample_rows(tiny_dir)
    }
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(row["round_trip"] for row in actual)
