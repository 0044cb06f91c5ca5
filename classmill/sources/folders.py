"""Read directory trees of binary files into the same (`path`, `content`) schema as the file tables.

Executors list the tree once, breadth-first, into a *manifest* table, then read the files in partitions of roughly
equal size. The listing is never collected to the driver, so it scales to any number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    split,
    split_part,
    substr,
)

from classmill.functions.java import list_folder, read_bytes
from classmill.functions.numeric import integer_divide
from classmill.operators.ordering import running_totals
from classmill.operators.relational import evaluate_once
from classmill.tasks import compute_partition_count
from classmill.workspace import exists, materialize_with_metrics, qualify_path

SCHEME_AND_HOST = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
GROUP_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10


def list_files(
    spark: SparkSession, root: str, glob: str = "*", folders: Sequence[str] = ()
) -> DataFrame:
    """Build a manifest with the `path` (relative to `root`), `location` and `size` of each file matching `glob`.

    If `folders` is given, only those subfolders are listed. Names starting with a dot or underscore are skipped.
    """
    root = qualify_path(spark, str(root)).rstrip("/")
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    start_dirs = (
        [f"{root}/{name}" for name in folders if exists(spark, f"{root}/{name}")]
        if folders
        else [root]
    )
    frontier = spark.range(1, numPartitions=1).select(
        explode(lit(start_dirs).cast("array<string>")).alias("location")
    )
    is_folder, levels = col("size").isNull(), []
    while True:
        level, num_subfolders = materialize_with_metrics(
            list_folder(frontier, glob), count_if(is_folder)
        )
        levels.append(level)
        if not num_subfolders:
            break
        frontier = level.filter(is_folder).repartition(
            min(num_subfolders, compute_partition_count(level))
        )
    return (
        reduce(DataFrame.union, levels)
        .filter(~is_folder)
        .select(relative_path("location", root), "location", "size")
    )


def read_manifest(manifest: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Read the `path` and `content` of each manifest file, including empty files, targeting `group_bytes` per task."""
    cost = col("size") + OPENING_BYTES
    total_cost = manifest.agg(F.sum(cost)).first()[0] or 0
    num_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        total_cost // group_bytes + 1,
    )
    cumulative = running_totals(manifest, [], ["path"], {"cost": cost})
    partitioned = cumulative.repartitionById(
        num_partitions,
        integer_divide(
            col("cost_through") - cost, total_cost // num_partitions + 1
        ).cast("int"),
    )
    content = read_bytes(manifest.sparkSession, "location", lit(0), "size")
    return evaluate_once(partitioned, {"content": content}).select("path", "content")


def read_files(
    spark: SparkSession, root: str, glob: str = "*", folders: Sequence[str] = ()
) -> DataFrame:
    """Read the files found by `list_files` as (`path`, `content`) rows."""
    return read_manifest(list_files(spark, root, glob, folders))


def scan_image_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Read a `<split>/<class>/<name>` tree, adding `split_name` and `class_folder`. Other files are not opened."""
    files = read_manifest(list_files(spark, root).filter(size(split("path", "/")) == 3))
    return files.withColumns(
        {"split_name": folder_at_depth(1), "class_folder": folder_at_depth(2)}
    )


def folder_at_depth(depth: int) -> Column:
    """Extract the folder name at the given 1-based depth from the `path` column."""
    return split_part("path", lit("/"), lit(depth))


def relative_path(location_col: str, root: str) -> Column:
    """Return `location_col` relative to the fully qualified folder `root`, aliased as `path`."""
    file_path, root_path = (
        regexp_replace(uri, SCHEME_AND_HOST, "")
        for uri in (col(location_col), lit(root))
    )
    return substr(file_path, length(root_path) + 2).alias("path")
