import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from classmill.llm import shared_stretches
from classmill.llm.arrays import pack, unpack
from classmill.llm.difference_cover import SuffixSorter
from classmill.llm.documents import select_texts
from classmill.llm.jobs import repeated_passage_report
from classmill.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, rows, collect_tuples


def reference_passage_dedup(corpus, length):
    """Yield (doc_id, n_bytes, removed spans, kept bytes) per document, using an index of every byte window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    first_doc_by_window = {}
    for doc_id, content in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(content) - length + 1):
            first_doc_by_window.setdefault(content[start : start + length], doc_id)
    for doc_id, content in encoded:
        removed_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[content[start : start + length]] < doc_id
            ):
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        yield doc_id, len(content), spans, bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )


@pytest.mark.parametrize("depth", [2, 7, 18])
def test_ranks_order_suffixes_across_blocks_and_ranges(spark, depth):
    rng = np.random.default_rng(depth)
    blocks = [
        rng.choice([0, 1, 2, 300], size, p=[0.01, 0.84, 0.1, 0.05])
        for size in (0, 1, 2, 400, 401, 402)
    ]
    blocks_df = create_df(
        spark, list(enumerate(map(pack, blocks))), "block bigint, symbols binary"
    )
    ranked_df = SuffixSorter(size=1206, range_size=60).ranks(blocks_df, depth)

    ranked_prefixes = set()
    for block, ranks in collect_tuples(ranked_df):
        assert len(unpack(ranks)) == len(blocks[block])
        for start, rank in enumerate(unpack(ranks)):
            prefix = tuple(blocks[block][start : start + depth])
            assert (rank > 0) == (len(prefix) == depth and 0 not in prefix)
            ranked_prefixes |= {(rank, prefix)} if rank else set()
    ranks, prefixes = zip(*sorted(ranked_prefixes))
    assert len(set(ranks)) == len(ranks)
    assert list(prefixes) == sorted(set(prefixes))


def test_removals_match_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    passage = random_text("passage", 60)
    long_text = random_text("long", 30_000)
    corpus = [
        *make_edge_case_rows(),
        *[
            (
                n,
                f"{random_text(n, rng.randint(0, 9))}{passage}{random_text(-n, rng.randint(0, 9))}",
            )
            for n in range(100, 160)
        ],
        *[
            (n, "".join(rng.choices("ab", weights=[30, 1], k=200)))
            for n in range(200, 210)
        ],
        (-(2**63), "x" * 49 + "|" + "y" * 50),
        (-5, "x" * 49 + "#" + "y" * 50),
        (1, long_text),
        (2**63 - 1, long_text[:90_000] + "!" + long_text[90_001:]),
        (2, random_text("self", 20) * 3),
        (3, "0123456789" * 3),
        (4, "abcdefghij" * 3),
        (5, "0123456789" * 3 + "abcdefghij" * 3),
        (6, "a" * 20_000),
        (7, "a" * 9_000 + "b"),
    ]
    result_rows = rows(
        find_repeated_passages(documents(spark, corpus), block_size=60_000)
    )
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            tuple(tuple(s.values()) for s in r["removed"]),
            r["kept"],
        )
        for r in result_rows
    ]
    assert Counter(actual) == Counter(reference_passage_dedup(corpus, 50))


def test_candidates_cover_all_shared_windows_when_hot_passage_spans_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_stretches, "ANCHORS_PER_SHARD", 500)
    passage, repeated_text, unique_text = (
        random_text(seed, 20) for seed in ("hot", "repeated row", "private")
    )
    skewed_rows = [
        *[(n, passage) for n in range(-150, 150)],
        *[(500, repeated_text)] * 300,
    ]
    isolated_rows = [
        (1000, passage),
        (1001, repeated_text),
        (1002, unique_text.upper()),
    ]
    corpus = select_texts(
        documents(spark, skewed_rows).coalesce(2).union(documents(spark, isolated_rows))
    )

    covered_offsets = {}
    for row in rows(shared_stretches.find_candidate_pieces(corpus, 50)):
        covered_offsets.setdefault(row["doc_id"], set()).update(
            range(row["start"], row["start"] + len(row["piece"]) - 49)
        )
    assert covered_offsets == {
        doc_id: set(range(len(text.encode()) - 49))
        for doc_id, text in [*skewed_rows, *isolated_rows[:2]]
    }


def test_passage_removal_preserves_valid_utf8_and_columns(spark):
    docs = documents(
        spark, [(1, "abcdé"), (2, "<abcdè>"), (3, None), (4, "fresh"), (5, "fresh")]
    )
    deduped_df = remove_repeated_passages(docs, length=4)
    assert deduped_df.columns == docs.columns
    expected = [(1, "abcdé"), (2, "<>"), (3, None), (4, "fresh"), (5, "")]
    assert collect_tuples(deduped_df, "doc_id") == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, []), length=6).count() == 0


def test_report_matches_reference_on_sample_corpus(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_passage_dedup(
            read_sample_rows(tiny_dir), 50
        )
    ]
    assert collect_tuples(repeated_passage_report(spark, tiny_dir), "doc_id") == sorted(
        expected
    )
