"""Pack whole documents into few training sequences using best-two-fit bin packing (Friesen and Langston 1991).

Each sequence is filled greedily with the longest piece that still fits. Its shortest piece is then swapped for two
unpacked pieces if that leaves less unused capacity.

These decisions depend only on the number of pieces of each length. Spark therefore computes a length histogram of the
corpus, the histogram is packed into *patterns* that each describe any number of sequences with the same layout, and
Spark assigns the pieces to the patterns' slots. The result matches running a single packer over the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from classmill.functions.numeric import integer_divide
from classmill.llm.arrays import (
    binary_column,
    index_ranges,
    lengths_to_offsets,
    split_batches_by_size,
)
from classmill.llm.documents import select_texts
from classmill.llm.tokenizing import BATCH_BYTES, broadcast_file
from classmill.llm.word_end_tokens import fastest_encoder
from classmill.sources.tables import create_small_df
from classmill.tasks import Batches, map_batches
from classmill.workspace import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_SCHEMA = "length bigint, bucket bigint, first bigint, last bigint, each bigint, sequence_id bigint, offset bigint"
# The length histogram and packing patterns scale with capacity, not with corpus size.
MAX_CAPACITY = 1 << 18
MAX_BROADCAST_SLOTS = 1 << 20


class PackingPattern(NamedTuple):
    """A layout shared by `copies` sequences. `pieces` maps each piece length to its count per sequence."""

    pieces: Counter[int]
    copies: int


def pack_whole_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize and pack documents. Pass the result to `packing.build_training_sequences` to get padded sequences."""
    return place_pieces(
        cut_into_pieces(docs, tokenizer_file, capacity, end_id), capacity
    )


def cut_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it every `capacity` tokens if it exceeds that length.

    Returns `doc_id`, `piece` (zero-based), `start` within the document, `length`, and `ids` as little-endian uint32.
    Null or empty text yields the single token `end_id`, and long text is never truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input yields no pieces.
    """
    _validate_capacity(capacity)
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            encoded = fastest_encoder(tokenizer.value).encode(batch["text"])
            doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
            ).astype("<u4")
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = index_ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
            content = binary_column(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                piece_idx * capacity,
                lengths,
                content,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return map_batches(
        select_texts(docs).withColumn("text", make_valid_utf8("text")),
        tokenize_and_split,
        PIECE_SCHEMA,
    )


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, based on its `length` (1 to `capacity`).

    Pieces of equal length are assigned to slots in input order. Rows are shuffled once, by length and input partition,
    so very common lengths do not cause skew. Each piece is joined only to the slots in its rank bucket.
    """
    _validate_capacity(capacity)
    id_columns = spark_partition_id().alias(
        "partition"
    ), monotonically_increasing_id().alias("number")
    # The generated ids depend on row order, so materialize them to keep them stable across task retries.
    numbered = materialize(
        pieces.select(
            col("length").cast("bigint"), struct("*").alias("row"), *id_columns
        )
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = numbered.groupBy("length", "partition").count()
    counts = materialize(
        counts.withColumn("before", zeroifnull(F.sum("count").over(preceding_window)))
    )

    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy(length_or_zero).sum("count").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    widths, slot_rows = bucket_slots(best_two_fit(histogram))
    slots = create_small_df(pieces.sparkSession, slot_rows, SLOT_SCHEMA)
    width_lookup = [
        {"length": length, "width": width} for length, width in widths.items()
    ]
    width_lookup = broadcast(
        create_small_df(
            pieces.sparkSession, width_lookup, "length bigint, width bigint"
        )
    )

    local_rank = row_number().over(
        Window.partitionBy("length", "partition").orderBy("number")
    )
    ranked = numbered.join(counts, ["length", "partition"]).withColumn(
        "rank", col("before") + local_rank - 1
    )
    ranked = ranked.join(width_lookup, "length").withColumn(
        "bucket", integer_divide(col("rank"), col("width"))
    )
    joined = ranked.join(
        broadcast(slots) if len(slot_rows) <= MAX_BROADCAST_SLOTS else slots,
        ["length", "bucket"],
    )
    rank_in_slot = col("rank") - col("first")
    row = col("row").withField(
        "sequence_id", col("sequence_id") + integer_divide(rank_in_slot, col("each"))
    )
    row = row.withField(
        "offset", col("offset") + rank_in_slot % col("each") * col("length")
    )
    return (
        joined.filter(col("rank").between(col("first"), col("last")))
        .select(row.alias("row"))
        .select("row.*")
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[PackingPattern]:
    """Pack `histogram[n]` pieces of each length n into sequences of `len(histogram) - 1` tokens.

    The remaining counts only decrease, so a pattern can be reused for as long as enough of its pieces remain.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    while len(lengths := np.flatnonzero(remaining)):
        selected, free_space, idx = Counter(), capacity, len(lengths)
        while (idx := min(idx, np.searchsorted(lengths, free_space, "right")) - 1) >= 0:
            length = int(lengths[idx])
            selected[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= selected[length]
            free_space -= selected[length] * length

        # Never swap out a sequence's only piece: nothing would fit alongside it in a later sequence either.
        swapped_out, shortest = Counter(), min(selected)
        if (
            free_space
            and selected.total() > 1
            and (pair := _find_best_fit_pair(remaining, free_space + shortest))
            and sum(pair) > shortest
        ):
            swapped_out[shortest] = 1
            selected = selected - swapped_out + Counter(pair)
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
        repeats = max(
            0,
            min(
                (int(remaining[length]) - swapped_out[length]) // count
                for length, count in selected.items()
            ),
        )
        remaining[list(selected)] -= repeats * np.array(list(selected.values()))
        yield PackingPattern(selected, 1 + repeats)


def bucket_slots(
    patterns: Iterable[PackingPattern],
) -> tuple[dict[int, int], list[dict]]:
    """Return the rank bucket width for each length, and one row per slot and `bucket` that it overlaps.

    Each length has about as many buckets as slots, so a piece joins to only a few slots on average, regardless of how
    many patterns use its length.
    """
    slots = list(_generate_slots(patterns))
    slot_counts = Counter(slot["length"] for slot in slots)
    last_ranks = {slot["length"]: slot["last"] for slot in slots}
    widths = {
        length: last_rank // slot_counts[length] + 1
        for length, last_rank in last_ranks.items()
    }
    slot_rows = []
    for slot in slots:
        first_bucket, last_bucket = (
            slot[bound] // widths[slot["length"]] for bound in ("first", "last")
        )
        slot_rows += [
            slot | {"bucket": bucket} for bucket in range(first_bucket, last_bucket + 1)
        ]
    return widths, slot_rows


def _find_best_fit_pair(
    remaining: np.ndarray, free_space: int
) -> tuple[int, int] | None:
    """Return the lengths of the two unpacked pieces that best fill `free_space`, or None if no pair fits.

    Ties go to the pair closest in length, which saves the shortest pieces for gaps that nothing else can fill.
    """
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pair_sums = np.where(
        (shorter < longer) | (remaining[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(shorter[pair_sums.argmax()]), int(longer[pair_sums.argmax()]))
        if pair_sums.any()
        else None
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[dict]:
    """Yield one slot per pattern and piece `length`.

    A slot holds the pieces ranked `first` to `last`, with `each` per sequence, starting at `sequence_id` and `offset`.
    """
    next_rank, sequence_id = Counter(), 0
    for pieces, copies in patterns:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            ranks = {
                "first": next_rank[length],
                "last": next_rank[length] + per_sequence * copies - 1,
            }
            yield {
                "length": length,
                **ranks,
                "each": per_sequence,
                "sequence_id": sequence_id,
                "offset": offset,
            }
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        sequence_id += copies


def _validate_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
