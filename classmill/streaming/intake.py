"""Streaming ingestion of flower image TFRecord shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from classmill.plans.pictures.flowers import RECORD_KEYS, validate_pictures
from classmill.sources.folders import relative_path
from classmill.sources.records import ShardFiles, Shards
from classmill.sources.tables import stream_table
from classmill.streaming.runner import FILES_PER_BATCH, run_stream
from classmill.streaming.sinks import (
    append_batch,
    quarantine_batch,
    read_upserted,
    replace_by_key,
    upsert,
)
from classmill.workspace import materialize, resolve_output_folder, qualify_path

INVENTORY_KEYS = ["split_name", "status", "label"]
INVENTORY_METRICS = ["records", "shards", "pixel_count"]
INVENTORY_SCHEMA = "split_name string, status string, label int, records bigint, shards bigint, pixel_count bigint"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
NO_LABEL = -1


def stream_flower_shard_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Validate and decode new shards from `flower_shards`, or from `files_dir`, which supports shards of any size.

    Maintains and returns `inventory`: record, shard and pixel counts per split, status and class. Appends each image
    once, as RGB bytes, to `pictures`, partitioned by split. Invalid records go to `quarantine`, and shards that are
    truncated or have a corrupt length field go to `damaged_shards`. A shard must be fully written before it appears
    under its final name.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_flower_shard_intake")
    table_path = f"{out_dir}/inventory"
    schema = StructType.fromDDL(INVENTORY_SCHEMA)
    merge_fn = replace_by_key(*INVENTORY_KEYS)
    root = qualify_path(spark, str(files_dir)) if files_dir else None

    def to_shards(files: DataFrame) -> Shards:
        return ShardFiles(spark, root, dict(files.collect())) if root else files

    def write_batch(files: DataFrame, batch_id: int) -> None:
        validated = validate_pictures(to_shards(files), endings=True)
        shard_rows = materialize(
            validated.replace("undecodable", "bad_image", "reason")
        )
        damaged = shard_rows.filter(col("ending") != "clean").withColumnRenamed(
            "record_index", "record_count"
        )
        append_batch(
            damaged.select("path", "record_count", "ending"),
            f"{out_dir}/damaged_shards",
            batch_id,
        )
        records = shard_rows.filter(col("ending").isNull()).drop("ending")
        images = quarantine_batch(records, out_dir, RECORD_KEYS, batch_id)
        append_batch(images, f"{out_dir}/pictures", batch_id, ["split_name"])

        # Each shard belongs to exactly one batch, so distinct shard counts are also additive.
        combined = read_upserted(
            spark, table_path, schema, merge_fn, before_batch=batch_id
        ).unionByName(_aggregate_inventory(records))
        upsert(
            combined.groupBy(*INVENTORY_KEYS).agg(
                *[F.sum(name).alias(name) for name in INVENTORY_METRICS]
            ),
            table_path,
            merge_fn,
            batch_id,
        )

    if root:
        # Select only paths and sizes so that Spark never loads a whole shard as a single value.
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.tfrec",
            "maxFilesPerTrigger": FILES_PER_BATCH,
        }
        file_stream = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(**options)
            .load(root)
        )
        shard_stream = file_stream.select(relative_path("path", root), "length")
    else:
        shard_stream = stream_table(
            spark, data_dir, "flower_shards", FILES_PER_BATCH
        ).filter("endswith(path, '.tfrec')")
    run_stream(shard_stream, write_batch, out_dir, every)
    return read_upserted(spark, table_path, schema, merge_fn)


def _aggregate_inventory(records: DataFrame) -> DataFrame:
    is_valid = col("reason").isNull()
    label = coalesce(when(is_valid, col("label")), lit(NO_LABEL)).alias("label")
    return records.groupBy(
        "split_name", coalesce("reason", lit("ok")).alias("status"), label
    ).agg(
        count("*").alias("records"),
        count_distinct("path").alias("shards"),
        zeroifnull(
            F.sum(when(is_valid, col("height").cast("bigint") * col("width")))
        ).alias("pixel_count"),
    )
