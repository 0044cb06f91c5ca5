"""Prefilter a corpus to the spans where a substring of a given length may also occur in another document.

Identical windows have the same *anchor*, or minimizer: the minimum hash of their n-grams of about half the window
length (winnowing; Schleimer, Wilkerson and Aiken 2003). If a window's anchor occurs in no other document, neither does
the window, so it need not be sorted. The filter only selects candidates: hash collisions can add false positives but
never cause text to be removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from classmill.llm.arrays import (
    binary_column,
    byte_view,
    mark_run_starts,
    sliding_uint64_view,
    index_ranges,
    lexicographic_argsort,
    list_column,
    lengths_to_offsets,
    reduce_over_runs,
    mix64,
    split_batches_by_size,
)
from classmill.llm.documents import text_hash
from classmill.llm.exchange import (
    PACKET_SCHEMA,
    group_by_shard,
    from_packets,
    materialize_blocks,
    to_packets,
)
from classmill.tasks import Batches, map_batches
from classmill.workspace import drop_scratch_tables

BATCH_BYTES = 4 << 20
CACHE_BYTES = 1 << 15
ANCHORS_PER_SHARD = 600_000
# Anchors above this count are treated as shared even within a single id, so duplicate rows do not cause shard skew.
HOT_ANCHOR_THRESHOLD = 256
# Content-defined chunking: split spans at one in this many anchors, so copies of a passage produce identical pieces.
ANCHORS_PER_PIECE = 16
MAX_PIECE_WINDOWS = 1 << 12
PIECE_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, family bigint, piece binary"
)


def find_candidate_pieces(corpus: DataFrame, length: int) -> DataFrame:
    """Return a scratch table of text pieces covering every window of `length` bytes shared by two documents.

    Each `piece` begins at byte offset `start` in its document. Heavily overlapping pieces tend to share a `family`.
    """
    runs = materialize_blocks(_find_shared_runs(corpus, length))
    docs_with_runs = corpus.join(runs, "doc_id").select("*", text_hash())

    def extract_pieces(batches: Batches) -> Batches:
        return (
            _pieces(batch, length)
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES // 4)
        )

    pieces = materialize_blocks(
        map_batches(docs_with_runs, extract_pieces, PIECE_SCHEMA)
    )
    drop_scratch_tables(runs)
    return pieces


def _find_shared_runs(corpus: DataFrame, length: int) -> DataFrame:
    """Return each document's `runs` of windows whose anchor also occurs in another document.

    Each run is encoded as start << 32 | window_count << 1 | is_piece_boundary.
    """
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = (
        2 * total_bytes // (length - _ngram_length(length) + 2) // ANCHORS_PER_SHARD + 1
    )

    def partition_anchors(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            records, is_group_start = _mark_shared(_build_anchor_records(batch, length))
            # An anchor's shard needs only one record to mark it as shared. Salt the rest across all shards.
            salt = np.arange(len(is_group_start)) * (records[-1] & ~is_group_start)
            yield _route_to_shards(records, (records[0] + salt) % num_shards)

    def filter_shared(packets):
        records, _ = _mark_shared(from_packets(packets))
        anchor, doc_id, start, window_counts, _ = records.compress(records[-1], 1)
        extent = window_counts << 1 | (anchor % ANCHORS_PER_PIECE == 0)
        doc_shards = (mix64(doc_id.view(np.uint64)) % num_shards).view(np.int64)
        return pa.table(_route_to_shards(np.stack([doc_id, start, extent]), doc_shards))

    def collect_runs(packets):
        doc_id, start, extent = from_packets(packets)
        encoded_ids = pa.array(doc_id).dictionary_encode()
        distinct_ids = encoded_ids.dictionary
        doc_indices = encoded_ids.indices.to_numpy()
        records = np.stack([doc_indices, start << 32 | extent]).take(
            lexicographic_argsort([doc_indices, start, extent]), 1
        )
        doc_indices, runs = records.compress(mark_run_starts(*records), 1)
        return pa.table(
            {
                "doc_id": distinct_ids,
                "runs": list_column(runs, lengths_to_offsets(np.bincount(doc_indices))),
            }
        )

    shared_runs = group_by_shard(
        map_batches(corpus, partition_anchors, PACKET_SCHEMA), num_shards
    ).applyInArrow(filter_shared, PACKET_SCHEMA)
    return group_by_shard(shared_runs, num_shards).applyInArrow(
        collect_runs, "doc_id bigint, runs array<bigint>"
    )


def _mark_shared(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort records by anchor and set the `shared` flag based on these records alone.

    Returns the sorted records and a mask of the first record for each anchor.
    """
    records = records.take(np.argsort(records[0]), 1)
    is_group_start = mark_run_starts(records[0])
    is_shared = records[-1] | (mark_run_starts(records[1]) & ~is_group_start)
    is_shared[HOT_ANCHOR_THRESHOLD:] |= (
        records[0, HOT_ANCHOR_THRESHOLD:] == records[0, :-HOT_ANCHOR_THRESHOLD]
    )
    records[-1] = reduce_over_runs(np.maximum, is_shared, is_group_start)
    return records, is_group_start


def _route_to_shards(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    order = lexicographic_argsort([shards])
    return to_packets(0, records.take(order, 1), shards.take(order))


def _build_anchor_records(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Build one (anchor, doc_id, start, window_count, shared = 0) record per run of windows with the same anchor."""
    data, offsets = byte_view(batch["text"])
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, CACHE_BYTES):
        minimizers = _window_minimizers(
            data[chunk_start : chunk_start + CACHE_BYTES + length - 1], length
        )
        run_starts = np.flatnonzero(
            mark_run_starts(minimizers)
            | is_text_start[chunk_start : chunk_start + len(minimizers)]
        )
        starts.append(run_starts + chunk_start)
        anchors.append(minimizers[run_starts])
    starts = np.concatenate(starts)
    anchors = (mix64(np.concatenate(anchors)) >> 16).astype(np.int64)
    row = np.searchsorted(offsets, starts, "right") - 1
    window_counts = np.minimum(
        np.diff(starts, append=len(data)), offsets[row + 1] - length + 1 - starts
    )
    fields = [
        anchors,
        batch["doc_id"].to_numpy()[row],
        starts - offsets[row],
        window_counts,
        np.zeros_like(row),
    ]
    return np.stack(fields).compress(window_counts > 0, 1)


def _pieces(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge adjacent runs of windows, split them at piece boundaries or the size limit, and extract their bytes."""
    data, offsets = byte_view(batch["text"])
    runs = batch["runs"].flatten().to_numpy()
    row = np.repeat(np.arange(batch.num_rows), batch["runs"].value_lengths().to_numpy())
    # Texts with the same id are joined to each other's runs, which may extend past the end of a text.
    limit = np.diff(offsets)[row] - length + 1
    runs, row, limit = (column[runs >> 32 < limit] for column in (runs, row, limit))
    start = runs >> 32
    stop = np.minimum(start + (runs >> 1 & (1 << 31) - 1), limit)
    group_starts = np.flatnonzero(
        mark_run_starts(row) | (start != np.roll(stop, 1)) | (runs & 1 == 1)
    )
    row, start, stop = (
        row[group_starts],
        start[group_starts],
        np.maximum.reduceat(stop, group_starts),
    )

    piece_counts = -(-(stop - start) // MAX_PIECE_WINDOWS)
    row, start = (
        np.repeat(row, piece_counts),
        np.repeat(start, piece_counts)
        + index_ranges(0, piece_counts) * MAX_PIECE_WINDOWS,
    )
    window_counts = np.minimum(np.repeat(stop, piece_counts) - start, MAX_PIECE_WINDOWS)
    sizes = window_counts + length - 1
    content = data[index_ranges(offsets[row] + start, sizes)]
    bounds = lengths_to_offsets(sizes)
    anchors = _window_minimizers(content, length)[
        index_ranges(bounds[:-1], window_counts)
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "text_hash": batch["text_hash"].take(row),
            "start": start,
            "family": np.minimum.reduceat(
                anchors, lengths_to_offsets(window_counts)[:-1]
            ).astype(np.int64),
            "piece": binary_column(content, bounds).cast(pa.binary()),
        }
    )


def _window_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor (minimum n-gram hash) of every window of `length` bytes."""
    ngram_length = _ngram_length(length)
    words = sliding_uint64_view(data)
    hashes = np.zeros(max(len(data) - ngram_length + 1, 0), np.uint64)
    for offset in range(0, ngram_length, 8):
        hashes ^= words[offset : offset + len(hashes)] << 8 * max(
            offset + 8 - ngram_length, 0
        )
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
    covered = 1
    ngrams_per_window = length - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _ngram_length(length: int) -> int:
    return max(1, length // 2 - 1)
