"""Shuffle integer records in packets, for jobs that produce one record per token or byte of a corpus.

With one row per record, row overhead would dominate the shuffle. Instead each *block*, a bounded chunk of the corpus
stored in one row, pre-aggregates its records and sends one *packet* row to each *shard* of the key space. A key occurs
at most once per block, so hot keys do not skew the shards. Records are stored as matrices with one row per field.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.llm.arrays import (
    binary_column,
    byte_view,
    mark_run_starts,
    sliding_uint64_view,
    index_ranges,
    lengths_to_offsets,
)
from classmill.tasks import Batches, map_batches, compute_partition_count
from classmill.workspace import materialize

PACKET_SCHEMA = "block bigint, shard int, size bigint, layout binary, records binary"
# Parquet options for rows of about 1 MB: use small row groups and skip work that does not benefit such rows.
WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}
# A block or shard holds a few megabytes and takes under a second, too little to justify the overhead of its own task.
GROUPS_PER_TASK = 24

Replies = list[DataFrame]


def materialize_blocks(df: DataFrame, packed: bool = False) -> DataFrame:
    """Materialize a table of blocks or packets, skipping compression if the values are already `packed`."""
    return materialize(
        df, {**WIDE_ROW_WRITE_OPTIONS, "compression": "none" if packed else "zstd"}
    )


def generate_block_ids() -> Iterator[int]:
    """Generate block ids for the current task that are unique within the stage."""
    return itertools.count(TaskContext.get().partitionId() << 32)


def group_by_shard(packets: DataFrame, n_shards: int) -> GroupedData:
    """Group packets by shard. Shards have equal cost, so they are assigned to tasks round-robin."""
    return packets.repartitionById(
        _choose_task_count(packets, n_shards), "shard"
    ).groupBy("shard")


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition by `block` for CPU-bound work. `n_blocks` may be an estimate."""
    return df.repartition(_choose_task_count(df, n_blocks), "block")


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply `func` to each row. It must return the columns of `schema`, with any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(block), arrow_schema)
            for block in iter_block_rows(batches)
        )

    return map_batches(blocks, process_batches, schema)


def iter_block_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict. List values stay Arrow arrays because they are too long to be worth converting."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            values = [
                scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()
                for scalar in scalars
            ]
            yield dict(zip(batch.schema.names, values))


def to_packets(
    block_id: int, records: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode records as one packet per shard. The records must be sorted by `shard_ids`."""
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    return _encode_packets(
        np.full(len(starts), block_id),
        shard_ids[starts],
        np.diff(starts, append=len(shard_ids)),
        records,
    )


def from_packets(packets: pa.Table) -> np.ndarray:
    """Decode the records of one or more packets, preserving packet order."""
    sizes = packets["size"].to_numpy()
    layouts = packets["layout"].combine_chunks().dictionary_encode()
    offsets = lengths_to_offsets(sizes)
    records = np.zeros((len(layouts.dictionary[0].as_py()), offsets[-1]), "<i8")
    for layout_id, layout in enumerate(layouts.dictionary.to_pylist()):
        rows = np.flatnonzero(layouts.indices.to_numpy() == layout_id)
        positions = (
            slice(None)
            if len(rows) == len(sizes)
            else index_ranges(offsets[rows], sizes[rows])
        )
        words = sliding_uint64_view(byte_view(packets["records"].take(rows))[0])
        record_width = sum(layout)
        for field, start, field_width in zip(
            records, lengths_to_offsets(list(layout)), layout
        ):
            if field_width:
                field[positions] = (
                    words[start::record_width] & (1 << 8 * field_width) - 1
                ).view(np.int64)
    return records


def query_shards(
    blocks: DataFrame,
    request_fn: Callable[[dict, range], tuple[np.ndarray, np.ndarray]],
    reply_fn: Callable[[int, np.ndarray], np.ndarray],
    n_shards: int,
    n_passes: int = 1,
) -> Replies:
    """Send each block's request records to the shards that own their keys and return the replies.

    Shards are processed in up to `n_passes` passes, so only one pass's requests are on disk at a time. `request_fn`
    returns a block's records for the active shards and their shard ids, in ascending order. `reply_fn` takes a shard id
    and its records, in any order, and returns one reply per record. The caller must release the returned tables.
    """
    shards_per_pass = math.ceil(
        n_shards / min(n_passes, math.ceil(n_shards / compute_partition_count(blocks)))
    )

    def build_requests(active_shards: range, batches: Batches) -> Batches:
        return (
            to_packets(block["block"], *request_fn(block, active_shards))
            for block in iter_block_rows(batches)
        )

    def build_replies(packets):
        block_ids, shard_ids, sizes = (
            packets[name].to_numpy() for name in ("block", "shard", "size")
        )
        return pa.table(
            _encode_packets(
                block_ids,
                shard_ids,
                sizes,
                reply_fn(int(shard_ids[0]), from_packets(packets)),
            )
        )

    def run_pass(active_shards: range) -> DataFrame:
        requests = group_by_shard(
            map_batches(blocks, partial(build_requests, active_shards), PACKET_SCHEMA),
            len(active_shards),
        )
        return materialize_blocks(requests.applyInArrow(build_replies, PACKET_SCHEMA))

    return [
        run_pass(range(n_shards)[start : start + shards_per_pass])
        for start in range(0, n_shards, shards_per_pass)
    ]


def apply_replies(
    blocks: DataFrame,
    n_blocks: int,
    replies: Sequence[Replies],
    func: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Cogroup about `n_blocks` blocks with their replies and call `func(block, *block_replies)` on each.

    Replies are in request order, or None if the block made no requests. `func` must return the columns of `schema`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    topics = range(len(replies))
    reply_packets = reduce(
        DataFrame.union,
        [
            df.withColumn("topic", lit(topic))
            for topic in topics
            for df in replies[topic]
        ],
    )

    def process_block(block, packets):
        by_topic = [
            packets.filter(packets["topic"].to_numpy() == topic).sort_by("shard")
            for topic in topics
        ]
        block_replies = [
            from_packets(topic_packets) if topic_packets.num_rows else None
            for topic_packets in by_topic
        ]
        return pa.table(
            func(*iter_block_rows(block.to_batches()), *block_replies),
            schema=arrow_schema,
        )

    grouped_blocks, reply_packets = (
        repartition_by_block(df, n_blocks).groupBy("block")
        for df in (blocks, reply_packets)
    )
    return grouped_blocks.cogroup(reply_packets).applyInArrow(process_block, schema)


def _choose_task_count(df: DataFrame, n_groups: int) -> int:
    """Choose a task count that fills whole waves and keeps the data per task bounded as the corpus grows."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(n_groups, n_cores * math.ceil(n_groups / (GROUPS_PER_TASK * n_cores)))


def _encode_packets(
    block_ids: np.ndarray, shard_ids: np.ndarray, sizes: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Encode packets, omitting high bytes that are zero in every record. `layout` stores each field's byte width."""
    layout = bytes(
        (int(np.bitwise_or.reduce(field)) % (1 << 64)).bit_length() + 7 >> 3
        for field in records
    )
    data = np.empty((len(records[0]), sum(layout)), np.uint8)
    for field, start, field_width in zip(
        records, lengths_to_offsets(list(layout)).tolist(), layout
    ):
        offset = 0
        for n_bytes in (n_bytes for n_bytes in (8, 4, 2, 1) if field_width & n_bytes):
            data[:, start + offset : start + offset + n_bytes].view(f"<u{n_bytes}")[
                :, 0
            ] = (field >> 8 * offset if offset else field)
            offset += n_bytes
    return pa.record_batch(
        {
            "block": pa.array(block_ids, pa.int64()),
            "shard": pa.array(shard_ids, pa.int32()),
            "size": pa.array(sizes, pa.int64()),
            "layout": pa.repeat(layout, len(sizes)),
            "records": binary_column(
                data.ravel(), lengths_to_offsets(sizes) * sum(layout)
            ).cast(pa.binary()),
        }
    )
