"""Idempotent micro-batch sinks for plain Parquet tables.

An upserted table is a merge-on-read log: each batch writes only its changes, and reads select the latest row per key.
Compaction is tiered. Every eighth batch merges the previous seven parts into its own, every 64th also merges the
previous seven compacted parts, and so on, which keeps write amplification logarithmic and the part count low.
After a part is merged, its folder holds harmless stale rows until a later batch reuses it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from classmill.operators.ordering import max_row_per_key
from classmill.sources.sinks import write_table
from classmill.sources.tables import read_or_empty

PARTS_PER_LEVEL = 8

# Reduces row versions, each tagged with the `batch` that wrote it, to the current rows.
MergeFunction = Callable[[DataFrame], DataFrame]


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a table. Each batch has its own partition, so a replay overwrites its earlier output."""
    write_table(rows, f"{path}/batch={batch_id}", partition_by)


def quarantine_batch(
    validated: DataFrame, out_dir: str, columns: Sequence[str], batch_id: int
) -> DataFrame:
    """Append rows with a non-null `reason` to `<out_dir>/quarantine` and return the valid rows."""
    is_invalid = col("reason").isNotNull()
    append_batch(
        validated.filter(is_invalid).select(*columns, "reason"),
        f"{out_dir}/quarantine",
        batch_id,
    )
    return validated.filter(~is_invalid).drop("reason")


def upsert(
    changes: DataFrame, path: str, resolve: MergeFunction, batch_id: int
) -> None:
    """Upsert a batch's changes into a table. Must be called for every batch, even if it has no changes.

    Writes a single part that no current row depends on, so failed or replayed batches are safe.
    """
    rows = changes.withColumn("batch", lit(batch_id).cast("bigint"))
    parts_before = _get_part_folders(path, batch_id)
    parts_after = _get_part_folders(path, batch_id + 1)
    if parts_to_compact := parts_before - parts_after:
        rows = resolve(
            rows.unionByName(
                changes.sparkSession.read.schema(rows.schema).parquet(*parts_to_compact)
            )
        )
    write_table(rows, *(parts_after - parts_before))


def read_upserted(
    spark: SparkSession,
    path: str,
    schema: StructType,
    resolve: MergeFunction,
    before_batch: int | None = None,
) -> DataFrame:
    """Read the current rows of an upserted table, or its snapshot just before `before_batch`."""
    log_schema = StructType([*schema, StructField("batch", LongType())])
    if before_batch:
        rows = spark.read.schema(log_schema).parquet(
            *_get_part_folders(path, before_batch)
        )
    else:
        rows = read_or_empty(spark, path, log_schema).filter(lit(before_batch is None))
    return resolve(rows).select(*schema.names)


def replace_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda rows: max_row_per_key(rows, keys, col("batch"))


def _get_part_folders(path: str, batch_count: int) -> set[str]:
    """Return the live part folders after `batch_count` batches.

    Each digit of `batch_count` in base `PARTS_PER_LEVEL` is the number of parts at that compaction level.
    """
    parts, batches_per_part = set(), 1
    while batches_per_part <= batch_count:
        parts |= {
            f"{path}/part={digit * batches_per_part}"
            for digit in range(1, batch_count // batches_per_part % PARTS_PER_LEVEL + 1)
        }
        batches_per_part *= PARTS_PER_LEVEL
    return parts
