"""Read TFRecord shards and parse their `Example` messages. Corruption is reported in columns and never fails a job.

Shards are either a DataFrame of (`path`, `content`) rows, or `ShardFiles` on disk, which may be of any size.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    length,
    substring,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from classmill.functions.java import crc32c
from classmill.shipping import ship_package
from classmill.sources.folders import list_files
from classmill.sources.record_frames import (
    ShardSpan,
    batch_frames,
    frame_schema,
    iter_frames,
)
from classmill.sources.record_source import (
    OPENING_BYTES,
    PARTITION_BYTES,
    TFRecordDataSource,
)
from classmill.tasks import Batches, map_batches
from classmill.workspace import qualify_path


@dataclass(frozen=True)
class ShardFiles:
    """Shard files on disk. `sizes` maps each path, relative to the fully qualified `root`, to its size in bytes."""

    spark: SparkSession
    root: str
    sizes: Mapping[str, int]
    partition_bytes: int = PARTITION_BYTES

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        glob: str = "*.tfrec",
        folders: Sequence[str] = (),
    ) -> ShardFiles:
        """List the shards under `root`, or only under its given `folders`. Collects paths and sizes to the driver."""
        sizes = dict(
            list_files(spark, root, glob, folders).select("path", "size").collect()
        )
        return cls(spark, qualify_path(spark, str(root)), sizes)

    def frames(self, fields: Mapping[str, str]) -> DataFrame:
        """Read the shards into partitions of roughly equal size. Large shards are first scanned for split points."""
        total_bytes = sum(self.sizes.values()) + OPENING_BYTES * len(self.sizes)
        target_bytes = min(
            self.partition_bytes,
            max(
                total_bytes // self.spark.sparkContext.defaultParallelism,
                4 * OPENING_BYTES,
            ),
        )
        ship_package(self.spark)
        self.spark.dataSource.register(TFRecordDataSource)

        def read(**options) -> DataFrame:
            reader = self.spark.read.format(TFRecordDataSource.name()).option(
                "partitionBytes", target_bytes
            )
            return reader.options(
                **{name: json.dumps(value) for name, value in options.items()}
            ).load(self.root)

        split_points: dict[str, list] = {}
        if large_shards := {
            path: size for path, size in self.sizes.items() if size > 2 * target_bytes
        }:
            for path, *split_point in (
                read(files=large_shards, findCuts=True)
                .select("path", "offset", "record_index")
                .collect()
            ):
                split_points.setdefault(path, []).append(split_point)
        return read(files=self.sizes, fields=fields, cuts=split_points)


Shards = DataFrame | ShardFiles


def scan_tfrecord(spark: SparkSession, root: str, glob: str = "*.tfrec") -> DataFrame:
    """Read the shard files under `root` with `read_records`."""
    return read_records(ShardFiles.under(spark, root, glob))


def read_records(shards: Shards) -> DataFrame:
    """Return one row per complete record, with its `record_index`, `payload` and `checksum_ok`.

    Each shard is read up to its first truncated record or corrupt length field.
    """
    return _frames(shards, {}).where(col("ending").isNull()).drop("ending")


def summarize_shards(shards: Shards) -> DataFrame:
    """Count records, bad checksums and payload bytes per shard, with its `ending`: clean, truncated or bad_length."""
    return (
        _frames(shards, {})
        .groupBy("path")
        .agg(
            count("payload").alias("record_count"),
            count_if(~col("checksum_ok")).alias("bad_checksum_count"),
            zeroifnull(F.sum(length("payload"))).alias("payload_bytes"),
            collect_set("ending")[0].alias("ending"),
        )
    )


def parse_examples(
    shards: Shards, fields: Mapping[str, str], endings: bool = False
) -> DataFrame:
    """Read records as in `read_records`, replacing the payload with `parsable` and one column per feature in `fields`.

    A column is null unless its feature has exactly one value of the requested type (binary, float or bigint). If
    `endings` is true, each shard's records are followed by a sentinel row containing only the path, the record count
    as `record_index`, and the shard's `ending`.
    """
    byte_ranges = {
        name: col(name) for name, dtype in fields.items() if dtype == "binary"
    }
    binary_columns = {
        name: substring("payload", byte_range[0], byte_range[1])
        for name, byte_range in byte_ranges.items()
    }
    frames = _frames(shards, fields).withColumns(binary_columns).drop("payload")
    return frames if endings else frames.where(col("ending").isNull()).drop("ending")


def _frames(shards: Shards, fields: Mapping[str, str]) -> DataFrame:
    """Split and parse records in a single Python stage, then verify their checksums in the JVM."""

    def split_into_frames(batches: Batches) -> Batches:
        files = (
            (path.as_py(), content.as_py())
            for batch in batches
            for path, content in zip(*batch.columns)
        )
        frame_iterators = (
            iter_frames(io.BytesIO(content), ShardSpan(path, len(content)))
            for path, content in files
        )
        return batch_frames(
            (frame for frames in frame_iterators for frame in frames), fields
        )

    if isinstance(shards, ShardFiles):
        frames = shards.frames(fields)
    else:
        frames = map_batches(
            shards.select("path", "content"),
            split_into_frames,
            from_arrow_schema(frame_schema(fields)),
        )
    checksum_ok = crc32c(frames.sparkSession, "payload") == col("crc")
    return frames.withColumn("checksum_ok", checksum_ok).drop("offset", "crc")
