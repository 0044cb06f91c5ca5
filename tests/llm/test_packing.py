import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm.jobs import packed_pieces
from classmill.llm.packing import (
    BestFitPacker,
    Piece,
    pack_documents,
    build_training_sequences,
)
from classmill.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, rows, collect_tuples

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")


def encode_corpus(corpus):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in corpus
    ]


def ids_to_bytes(*ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def packed_lengths(packer, lengths):
    pieces = [
        Piece(doc_id, 0, length, np.zeros(length))
        for doc_id, length in enumerate(lengths)
    ]
    closed = list(packer.pack(pieces))
    return [
        [[len(piece.ids) for piece in window.pieces] for window in windows]
        for windows in (closed, packer.open)
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    assert packed_lengths(BestFitPacker(10, 2, max_gap=10), [5, 7, 2, 6]) == [
        [[7, 2]],
        [[5], [6]],
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 19), max_size=60), st.integers(1, 5))
def test_placement_matches_reference_bounded_space_best_fit(lengths, max_open_windows):
    closed, windows = [], []
    for length in lengths:
        candidates = [window for window in windows if sum(window) + length <= 20]
        if not candidates:
            if len(windows) == max_open_windows:
                closed.append(windows.pop(windows.index(max(windows, key=sum))))
            windows.append([])
        max(candidates or windows[-1:], key=sum).append(length)
        closed += [window for window in windows if sum(window) == 20]
        windows = [window for window in windows if sum(window) < 20]
    assert packed_lengths(BestFitPacker(20, max_open_windows, max_gap=20), lengths) == [
        closed,
        windows,
    ]


def test_window_exceeding_max_gap_is_filled_before_eviction():
    assert packed_lengths(BestFitPacker(10, 2, max_gap=1), [6, 7, 28]) == [
        [[10], [10], [7, 3]],
        [[6], [5]],
    ]


def test_every_token_is_packed_once_and_sequences_are_nearly_full(spark):
    corpus = [
        *make_edge_case_rows(),
        *[(n, random_text(n, n % 23)) for n in range(300)],
        (-1, random_text("long", 20_000)),
    ]
    pieces = pack_documents(
        documents(spark, corpus, partitions=5),
        TOKENIZER_PATH,
        capacity=128,
        open_windows=4,
        max_gap=3,
    )
    piece_rows = rows(pieces, "sequence_id", "offset")
    sequence_lengths = Counter()
    for piece in piece_rows:
        piece["ids"] = np.frombuffer(piece["ids"], "<u4").tolist()
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += len(piece["ids"])

    packed_tokens = Counter(
        (p["doc_id"], p["doc_tokens"], *token)
        for p in piece_rows
        for token in enumerate(p["ids"], p["start"])
    )
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encode_corpus(corpus)
        for token in enumerate(ids)
    )
    assert (
        max(sequence_lengths.values()) == 128
        and sorted(sequence_lengths.values())[1] >= 125
    )
    assert {
        row["sequence_id"]: row["n_tokens"]
        for row in rows(build_training_sequences(pieces, 128))
    } == sequence_lengths


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [
        (1, 1, ids_to_bytes(6, 50_175)),
        (1, 0, ids_to_bytes(5)),
        (2, 0, ids_to_bytes(1, 2, 3, 4)),
    ]
    pieces = create_df(spark, pieces, "sequence_id bigint, offset bigint, ids binary")
    expected = [
        (1, 3, [0, 1], ids_to_bytes(5, 6, 50_175, 9, 9, 9, 9, 9)),
        (2, 4, [0], ids_to_bytes(1, 2, 3, 4)),
    ]
    assert (
        collect_tuples(build_training_sequences(pieces, 8, pad_id=9), "sequence_id")
        == expected
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).count() == 0


def test_checksums_and_padding_on_sample_corpus(spark, tiny_dir):
    ids_by_doc = dict(encode_corpus(read_sample_rows(tiny_dir)))
    sequence_lengths = defaultdict(int)
    for piece in rows(packed_pieces(spark, tiny_dir)):
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(ids_to_bytes(*expected_ids))
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 2048 * (len(sequence_lengths) - 1)
    )
