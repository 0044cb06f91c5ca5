"""Idempotent table writers: a rerun overwrites its previous output instead of duplicating it."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    return _overwrite(df, path, partition_by, "static")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `df`, and read back the whole table."""
    return _overwrite(df, path, partition_by, "dynamic")


def quarantine_invalid_rows(
    validated_df: DataFrame, out_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Write rows with a rejection `reason` to `<out_dir>/quarantine`, and return the valid rows."""
    is_invalid = col("reason").isNotNull()
    write_table(
        validated_df.filter(is_invalid).select(*columns, "reason"),
        f"{out_dir}/quarantine",
    )
    return validated_df.filter(~is_invalid).drop("reason")


def write_validated(
    validated_df: DataFrame,
    out_dir: str,
    name: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write all rows in one pass, so expensive validation runs only once, and read back the valid rows.

    Valid rows go to `<out_dir>/<name>/usable=true`. Invalid rows go to the `usable=false` partition, and
    their `columns` are copied from there to the quarantine table.
    """
    flagged_df = validated_df.withColumn("usable", col("reason").isNull())
    written_df = write_table(flagged_df, f"{out_dir}/{name}", ["usable", *partition_by])
    quarantine_invalid_rows(written_df.filter(~col("usable")), out_dir, columns)
    return written_df.filter("usable").drop("usable", "reason")


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def safe_folder_name(name: str) -> str:
    """Return a folder name that is safe on any file system, with a hash suffix to avoid collisions."""
    return f"{re.sub('[^A-Za-z0-9]+', '-', name)[:40]}-{hashlib.md5(name.encode()).hexdigest()}"


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
