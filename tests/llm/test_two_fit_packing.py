import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from classmill.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, tightly_packed_pieces
from classmill.llm.packing import build_training_sequences
from classmill.llm.tokenizing import tokenizer_path
from classmill.llm.two_fit_packing import (
    best_two_fit,
    pack_whole_documents,
    place_pieces,
    bucket_slots,
)
from classmill.llm.word_end_tokens import WordEndEncoder, fastest_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, rows


def reference_best_two_fit(lengths, capacity):
    """Pack a list of lengths with best-two-fit, checking every pair by brute force."""
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= capacity - sum(packed[:-1])
        ]
        if len(packed) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            packed += pair
        sequences.append(sorted(packed))
    return sequences


def pack_from_patterns(lengths, capacity):
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pieces.elements())
        for pieces, repeats in patterns
        for _ in range(repeats)
    ]


def lengths_by_sequence(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"]
            == sum(sequences[piece["sequence_id"]])
            <= capacity - piece["length"]
        )
        sequences[piece["sequence_id"]].append(piece["length"])
    return [sorted(sequences[sequence_id]) for sequence_id in range(len(sequences))]


def expected_pieces(corpus, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def test_swapping_one_piece_for_two_reduces_sequence_count():
    # Greedy packing alone gives 4+4, 3+3+3 and 3.
    assert pack_from_patterns([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(60))
def test_packing_patterns_match_reference_packer(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 30, 100])
    candidate_lengths = [
        rng.randint(1, max(1, capacity // rng.randint(1, 4)))
        for _ in range(rng.randint(1, 20))
    ]
    lengths = rng.choices(candidate_lengths, k=120)
    assert pack_from_patterns(lengths, capacity) == reference_best_two_fit(
        lengths, capacity
    )


def test_pattern_count_does_not_grow_with_corpus_size():
    histogram = np.append(0, np.random.default_rng(0).integers(10**9, size=512))
    patterns = list(best_two_fit(histogram))
    packed = sum(
        (
            Counter({n: count * repeats for n, count in pieces.items()})
            for pieces, repeats in patterns
        ),
        Counter(),
    )
    assert (
        len(patterns) < 3 * 512
        and [packed[length] for length in range(513)] == histogram.tolist()
    )


def test_word_end_encoder_matches_reference_tokenizer():
    content = Path(tokenizer_path(WORD_TOKENIZER)).read_bytes()
    tokenizer = Tokenizer.from_buffer(content)
    rng = random.Random(0)
    characters = [
        *map(chr, range(0x600)),
        *map(chr, range(0x2000, 0x2070)),
        "<|endoftext|>",
        "'s",
        "'LL",
        "</w>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"a{char}b 1{char}2 ,{char}. {char}{char} '{char}" for char in characters],
        *[
            "".join(rng.choices([*rng.sample(characters, 3), *"aeT'sr _1"], k=30))
            for _ in range(3000)
        ],
        *[
            f"{token} {token}a a{token}".replace("</w>", "")
            for token in json.loads(content)["model"]["vocab"]
        ],
        *accumulate("a" * 40),
    ]
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert isinstance(fastest_encoder(content), WordEndEncoder)
    assert fastest_encoder(content).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]
    assert fastest_encoder(content).encode(pa.array([" "])).to_pylist() == [[]]


@pytest.mark.parametrize("tokenizer_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_distributed_packing_preserves_edge_cases_and_matches_local_packer(
    spark, as_if_large, tokenizer_name
):
    corpus = [
        *make_edge_case_rows(),
        (1, random_text(1, 20_000)),
        (2, "a " * 63),
        *[(n, random_text(n, n % 9)) for n in range(3, 150)],
    ]
    packed = pack_whole_documents(
        documents(spark, corpus), tokenizer_path(tokenizer_name), capacity=64
    )
    pieces = rows(packed)
    expected = list(expected_pieces(corpus, tokenizer_name, 64))
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == Counter(expected)
    assert lengths_by_sequence(pieces, 64) == pack_from_patterns(
        [length for *_, length, _ in expected], 64
    )
    assert sum(
        row["n_tokens"] for row in rows(build_training_sequences(packed, 64))
    ) == sum(row[3] for row in expected)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_whole_documents(
            documents(spark, []), tokenizer_path(WORD_TOKENIZER)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            create_df(spark, [(3,), (11,), (None,)], "length int"), capacity=10
        )


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    pieces = rows(tightly_packed_pieces(spark, data_dir))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(read_sample_rows(data_dir), WORD_TOKENIZER, 4096)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        len(lengths_by_sequence(pieces, 4096))
        <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_slot_join_fanout_is_bounded_when_all_patterns_share_a_length():
    histogram = np.zeros(1025, np.int64)
    histogram[513:1024], histogram[1] = 1, 150_000
    widths, slots = bucket_slots(best_two_fit(histogram))
    by_bucket = defaultdict(list)
    for slot in slots:
        if slot["length"] == 1:
            by_bucket[slot["bucket"]].append(range(slot["first"], slot["last"] + 1))
    candidates_by_rank = [by_bucket[rank // widths[1]] for rank in range(histogram[1])]
    assert (
        len({ranks for rank_ranges in by_bucket.values() for ranks in rank_ranges})
        > 500
    )
    assert all(
        sum(rank in ranks for ranks in rank_ranges) == 1
        for rank, rank_ranges in enumerate(candidates_by_rank)
    )
    assert sum(map(len, candidates_by_rank)) < 3 * histogram[1]
