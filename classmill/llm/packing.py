"""Online, bounded-space bin packing of documents into training sequences (Csirik and Johnson 2001).

Each partition keeps a fixed number of windows open. A piece is assigned to the best-fitting window; if none has room,
the fullest window is emitted and replaced with a new one. Windows still open at the end of each partition are merged
in a second, much smaller stage. The input documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    shiftright,
    sort_array,
    struct,
    when,
)

from classmill.llm.arrays import split_batches_by_size
from classmill.llm.documents import select_texts
from classmill.llm.tokenizing import BATCH_BYTES, broadcast_file, text_encoder
from classmill.tasks import Batches, map_batches
from classmill.workspace import materialize

NUMERIC_COLUMNS = ("doc_id", "start", "doc_tokens", "sequence_id", "offset")
PLACEMENT_SCHEMA = ", ".join(
    [*[f"{name} bigint" for name in NUMERIC_COLUMNS], "ids binary", "leftover boolean"]
)
ID_TYPE = np.dtype("<u4")
PARTITIONS_PER_MERGE = 64
WINDOWS_PER_BATCH = 256
# Leftovers are written at the end of each file, so small row groups let the merge stage skip most other rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
}
# This bit of a sequence id flags output of the merge stage; the higher bits hold the partition id.
MERGED_BIT = 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split the piece into its first `length` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass(eq=False)
class Window:
    """A sequence that is being filled."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.free -= len(piece.ids)
        return self


@dataclass
class BestFitPacker:
    """Packer with up to `width` open windows of `capacity` tokens. Emitted windows have at most `max_gap` free slots."""

    capacity: int
    width: int
    max_gap: int
    open: list[Window] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in order, yielding each window as it is closed."""
        for piece in pieces:
            while len(piece.ids) >= self.capacity:
                full_piece, piece = piece.cut(self.capacity)
                yield Window(self.capacity).add(full_piece)
            if len(piece.ids):
                yield from self._place(piece)

    def _place(self, piece: Piece) -> Iterator[Window]:
        window = self._tightest(len(piece.ids))
        if window is None and len(self.open) == self.width:
            fullest_window = self._tightest(0)
            if fullest_window.free > self.max_gap:
                head, piece = piece.cut(fullest_window.free)
                fullest_window.add(head)
            self.open.remove(fullest_window)
            yield fullest_window
            window = self._tightest(len(piece.ids))
        if window is None:
            self.open.append(window := Window(self.capacity))
        if not window.add(piece).free:
            self.open.remove(window)
            yield window

    def _tightest(self, length: int) -> Window | None:
        return min(
            (window for window in self.open if window.free >= length),
            key=attrgetter("free"),
            default=None,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    max_gap: int = 8,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and pack all token ids into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `doc_tokens`, `sequence_id`, `offset` within the
    sequence, and `ids` as little-endian uint32 values, the format that training data loaders memory-map. A document is
    split if it exceeds the sequence capacity, or to fill a window that would otherwise be emitted with more than
    `max_gap` tokens of padding. One sequence per 64 partitions may exceed that padding limit.

    Null or empty text is encoded as the single token `end_id`. Duplicate rows are packed independently, and null
    document ids are preserved. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_file)

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                text_encoder(tokenizer.value).encode(batch["text"]),
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(ids) + 1,
                    np.append(ids.values.to_numpy(), np.int32(end_id)),
                )

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_windows, max_gap)
        sequence_ids = _generate_sequence_ids(merged=False)
        yield from _windows_to_batches(
            packer.pack(tokenize_documents(batches)), sequence_ids
        )
        yield from _windows_to_batches(packer.open, sequence_ids, leftover=True)

    def merge_leftovers(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_windows, max_gap)
        final_packer = BestFitPacker(capacity, 1, 0)
        sequence_ids = _generate_sequence_ids(True)
        yield from _windows_to_batches(packer.pack(_pieces(batches)), sequence_ids)
        yield from _windows_to_batches(
            final_packer.pack(
                piece for window in packer.open for piece in window.pieces
            ),
            sequence_ids,
        )
        yield from _windows_to_batches(final_packer.open, sequence_ids)

    corpus = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    # Packing depends on row order, so materialize it once to keep the result consistent across task retries.
    packed = materialize(
        map_batches(corpus, pack_partition, PLACEMENT_SCHEMA), SMALL_ROW_GROUP_OPTIONS
    )
    leftovers = materialize(packed.filter("leftover"))
    partition_id = shiftright("sequence_id", MERGED_BIT + 1).cast("int")
    num_merge_partitions = (
        leftovers.agg(F.max(partition_id)).first()[0] or 0
    ) // PARTITIONS_PER_MERGE + 1
    repartitioned = leftovers.repartitionById(num_merge_partitions, partition_id)
    sorted_leftovers = repartitioned.sortWithinPartitions(
        piece_length().desc(), "sequence_id", "offset"
    )
    return (
        packed.filter(~col("leftover"))
        .union(map_batches(sorted_leftovers, merge_leftovers, PLACEMENT_SCHEMA))
        .drop("leftover")
    )


def piece_length() -> Column:
    """Return the number of tokens in the `ids` column."""
    return (F.length("ids") / ID_TYPE.itemsize).cast("bigint")


def build_training_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, piece `offsets` and concatenated `ids` for each `sequence_id`.

    `ids` is padded to `capacity` unless `n_tokens` is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum(piece_length()).alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    parts = concat(
        "pieces.ids", array_repeat(lit(np.array(pad_id, ID_TYPE).tobytes()), pad_length)
    )
    ids = array_join(parts.cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _generate_sequence_ids(merged: bool) -> Iterator[int]:
    return count((TaskContext.get().partitionId() << 1 | merged) << MERGED_BIT)


def _pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        numeric_columns = [
            batch[name].to_pylist() for name in ("doc_id", "start", "doc_tokens")
        ]
        yield from map(
            Piece,
            *numeric_columns,
            (np.frombuffer(ids, ID_TYPE) for ids in batch["ids"].to_pylist()),
        )


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], leftover: bool = False
) -> Batches:
    windows = iter(windows)
    while window_batch := list(islice(windows, WINDOWS_PER_BATCH)):
        rows, ids = [], []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (piece.doc_id, piece.start, piece.doc_tokens, sequence_id, offset)
                )
                ids.append(piece.ids.astype(ID_TYPE).tobytes())
                offset += len(piece.ids)
        numeric_columns = {
            name: pa.array(column, pa.int64())
            for name, column in zip(NUMERIC_COLUMNS, zip(*rows))
        }
        yield pa.record_batch(
            {**numeric_columns, "ids": ids, "leftover": [leftover] * len(ids)}
        )
