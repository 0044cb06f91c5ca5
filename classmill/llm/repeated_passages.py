"""Exact substring deduplication across documents, using a distributed suffix array.

A byte is removed if it is part of a substring of `length` UTF-8 bytes that also occurs in a document with a smaller
`doc_id`. Substrings never cross document boundaries and are matched against the original input, so every occurrence
of a passage in its first document is retained. Rows with the same id are not deduplicated against each other, and each
gets its own result. Rows with a null id are unchanged and cause no removals elsewhere. Null texts and texts shorter
than `length` are unchanged; longer texts are searched in full. Empty input returns no rows.

Only candidate spans that may be duplicated are sorted (`shared_stretches`), and identical pieces of them are sorted
once, under their minimum id. Even a passage found in a third of all documents is therefore a single string in the
suffix array (`difference_cover`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sha2,
    shiftleft,
    substring,
    unhex,
    when,
)

from classmill.llm.arrays import (
    LOW_32_MASK,
    byte_view,
    index_ranges,
    list_column,
    narrowed,
    lengths_to_offsets,
    pack,
    split_batches_by_size,
    unpack,
)
from classmill.llm.difference_cover import SuffixSorter
from classmill.llm.documents import make_arrow_udf, select_texts, wrap_rows
from classmill.llm.exchange import generate_block_ids, map_blocks, materialize_blocks
from classmill.llm.shared_stretches import find_candidate_pieces
from classmill.operators.relational import salted_left_join
from classmill.tasks import Batches, map_batches, compute_partition_count
from classmill.workspace import materialize, drop_scratch_tables, eager_shuffle_cleanup

CUT_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)
BLOCK_SCHEMA = (
    "block bigint, symbols binary, owners binary, sizes binary, digests array<binary>"
)


def find_repeated_passages(
    docs: DataFrame, length: int = 50, block_size: int = 400_000
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte spans (`start`, `stop`) and `kept` bytes.

    `block_size` is the number of suffixes that a task sorts at a time; it does not change the result.
    """

    def split_texts(text: pa.Array, spans: pa.Array) -> pa.Array:
        splits = _cut_texts(text, spans)
        return pa.array(
            [
                {"removed": removed, "kept": b"".join(retained)}
                for removed, retained in splits
            ],
            CUT_RESULT_TYPE,
        )

    split_udf = make_arrow_udf(
        docs,
        split_texts,
        "removed array<struct<start: bigint, stop: bigint>>, kept binary",
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("bigint").alias("n_bytes")
    docs_with_spans = _with_spans(docs, length, block_size)
    results = docs_with_spans.select(
        "doc_id", n_bytes, split_udf("row.text", "spans").alias("cut")
    )
    return results.select("doc_id", "n_bytes", "cut.*")


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, block_size: int = 400_000
) -> DataFrame:
    """Remove duplicate passages from `text`, preserving all rows and columns. Partial UTF-8 characters are dropped."""

    def remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
        splits = _cut_texts(text, spans)
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in retained)
                for _, retained in splits
            ],
            pa.string(),
        )

    has_spans = col("spans").isNotNull()
    deduplicated_text = make_arrow_udf(docs, remove_spans, "string")(
        when(has_spans, col("row.text")), "spans"
    )
    row = col("row").withField(
        "text", when(has_spans, deduplicated_text).otherwise(col("row.text"))
    )
    return (
        _with_spans(docs, length, block_size).select(row.alias("row")).select("row.*")
    )


def _with_spans(docs: DataFrame, length: int, block_size: int) -> DataFrame:
    """Return the wrapped rows with the `spans` to remove, each encoded as start << 32 | stop; null if there are none."""
    if length < 1:
        raise ValueError("length must be positive")
    with eager_shuffle_cleanup(docs.sparkSession):
        pieces = find_candidate_pieces(
            select_texts(docs).filter(col("doc_id").isNotNull()), length
        )
        blocks, size_bound = _build_distinct_piece_blocks(pieces, block_size)
        occurrences = materialize(
            pieces.select(
                "doc_id",
                "text_hash",
                "start",
                F.length("piece").alias("size"),
                _piece_digest(),
            )
        )
        drop_scratch_tables(pieces)

        min_owners = SuffixSorter(size_bound, block_size).least_owners(
            blocks.select("block", "symbols", "owners"), length
        )
        duplicate_spans = materialize_blocks(
            _find_duplicate_spans(
                blocks.drop("symbols").join(min_owners, "block"), length
            )
        )
        drop_scratch_tables(blocks, min_owners)

        joined = salted_left_join(
            occurrences, duplicate_spans, "digest", ["doc_id", "start"]
        )
        # A later copy of a piece is removed entirely, since each of its suffixes matches one in the first copy.
        full_span = array(col("size").cast("bigint"))
        piece_spans = when(col("doc_id") > col("owner"), full_span).otherwise(
            col("spans")
        )
        document_span = col("span") + shiftleft("start", 32) + col("start")
        spans = joined.select(
            "doc_id", "text_hash", "start", explode(piece_spans).alias("span")
        )
        spans = materialize_blocks(
            spans.groupBy("doc_id", "text_hash").agg(
                collect_set(document_span).alias("spans")
            )
        )
        drop_scratch_tables(occurrences, duplicate_spans)
    return wrap_rows(docs).join(spans, ["doc_id", "text_hash"], "left")


def _piece_digest() -> Column:
    return substring(unhex(sha2("piece", 256)), 1, 16).alias("digest")


def _build_distinct_piece_blocks(
    pieces: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Return blocks of deduplicated pieces for suffix sorting, and an upper bound on their total size.

    Pieces with the same `family` are co-located in a block so that their suffixes can be merged.
    """
    size_bound = pieces.agg(F.sum(F.length("piece") + 1)).first()[0] or 0
    num_partitions = min(compute_partition_count(pieces), size_bound // block_size + 1)
    distinct_pieces = (
        pieces.groupBy("family", "piece")
        .agg(F.min("doc_id").alias("owner"))
        .select("*", _piece_digest())
    )
    sorted_pieces = distinct_pieces.repartitionByRange(
        num_partitions, "family", "digest"
    ).sortWithinPartitions("family")

    def build_blocks(batches: Batches) -> Batches:
        for block_id, batch in zip(
            generate_block_ids(), split_batches_by_size(batches, "piece", block_size)
        ):
            data, offsets = byte_view(batch["piece"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "symbols": [
                        pack(np.insert(data.astype(np.uint16) + 1, offsets[1:], 0))
                    ],
                    "owners": [
                        pack(
                            np.repeat(
                                narrowed(batch["owner"].to_numpy()),
                                np.diff(offsets) + 1,
                            )
                        )
                    ],
                    "sizes": [pack(np.diff(offsets))],
                    "digests": list_column(batch["digest"], [0, batch.num_rows]),
                }
            )

    return (
        materialize_blocks(
            map_batches(sorted_pieces, build_blocks, BLOCK_SCHEMA), packed=True
        ),
        size_bound,
    )


def _find_duplicate_spans(blocks: DataFrame, length: int) -> DataFrame:
    """Return each distinct piece's `owner` and the `spans` that also occur in a document with a smaller id."""

    def find_block_spans(block: dict) -> dict:
        owners = unpack(block["owners"], narrow=True)
        sizes = unpack(block["sizes"])
        offsets = lengths_to_offsets(sizes + 1)
        is_duplicate = unpack(block["least"], narrow=True) < owners
        is_duplicate[
            index_ranges(offsets[1:] - length, np.full(len(sizes), length))
        ] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        piece_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        spans = (starts - piece_starts) << 32 | stops + length - 1 - piece_starts
        spans_by_piece = list_column(spans, np.searchsorted(starts, offsets))
        return {
            "digest": block["digests"],
            "owner": owners[offsets[:-1]].astype(np.int64),
            "spans": spans_by_piece,
        }

    return map_blocks(
        blocks, find_block_spans, "digest binary, owner bigint, spans array<bigint>"
    )


def _cut_texts(
    text: pa.Array, spans: pa.Array
) -> Iterator[tuple[list[tuple[int, int]], list[bytes]]]:
    """For each text, merge overlapping or adjacent spans and yield them with the byte segments outside them."""
    for content, text_spans in zip(text.cast(pa.large_binary()), spans):
        content = content.as_py() or b""
        removed = []
        retained = []
        cursor = 0
        for span in sorted(text_spans.as_py() or ()):
            start = span >> 32
            stop = max(span & LOW_32_MASK, cursor)
            if removed and start <= cursor:
                start = removed.pop()[0]
            else:
                retained.append(content[cursor:start])
            removed.append((start, stop))
            cursor = stop
        yield removed, [*retained, content[cursor:]]
