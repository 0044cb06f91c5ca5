"""Serialize narrow training rows into packs of thousands, which Spark caches and shuffles as single values.

Decoding, sorting and converting a short vector every epoch costs more than training on it. A pack is converted once.
Its rows' `keys` stay in a separate column, so Spark still computes the random row order and a task only applies it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, struct

from classmill.tasks import Batches, map_batches

ROWS_PER_BATCH = 1 << 13


def pack_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize consecutive rows per `shard` and `block` into `pack` and `keys`. Requires one shard per partition."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            block_starts = np.flatnonzero(
                np.diff(batch["block"].to_numpy(), prepend=np.inf)
            )
            for start, end in pairwise([*block_starts, len(batch)]):
                chunk = batch[start:end]
                key_array = pa.ListArray.from_arrays([0, len(chunk)], chunk["keys"])
                payload = _to_bytes(chunk.drop_columns(["shard", "block", "keys"]))
                yield pa.record_batch(
                    [chunk["shard"][:1], chunk["block"][:1], key_array, [payload]],
                    schema.names,
                )

    keyed = df.select(struct(*keys).alias("keys"), *df.drop(*keys).columns)
    schema = keyed.select(
        "shard", "block", array("keys").alias("keys"), lit(b"").alias("pack")
    ).schema.toNullable()
    return map_batches(keyed, pack, schema)


def max_block_bytes(packs: DataFrame) -> int:
    """Return the size in bytes of the largest (`shard`, `block`) group."""
    block_sizes = packs.groupBy("shard", "block").agg(
        F.sum(length("pack")).alias("bytes")
    )
    return block_sizes.agg(F.max("bytes")).first()[0] or 0


def unpack_blocks(batches: Batches) -> Batches:
    """Deserialize all packs and yield their rows sorted by `val_batch`, or by `orders` where that is null."""
    chunks, orders = [], []
    for batch in batches:
        chunks += [
            pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            for payload in batch["pack"]
        ]
        orders.append(batch["orders"].flatten())
    if chunks:
        rows = pa.concat_batches(chunks)
        chunks.clear()
        sort_keys = (
            rows["val_batch"].cast(pa.float64()).fill_null(pa.concat_arrays(orders))
        )
        sorted_indices = np.argsort(sort_keys.to_numpy(), kind="stable")
        for start in range(0, len(rows), ROWS_PER_BATCH):
            yield rows.take(sorted_indices[start : start + ROWS_PER_BATCH])


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
