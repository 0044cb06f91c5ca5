"""Shared storage for intermediate tables and, by default, job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="classmill-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return `out_dir` if set, otherwise a unique output path for this run of `job_name`."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/classmill-output/{job_name}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/classmill-scratch/{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def materialize(
    df: DataFrame,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet `options` and read it back.

    The table survives executor loss, truncates the lineage, and gives the planner an accurate size for choosing
    broadcast joins. It is kept until it is dropped or the application exits.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").options(**(options or {})).partitionBy(
        *partition_by
    ).parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _scratch_tables[table] = folder
    _scratch_scope.get([]).append(table)
    return table


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return `materialize(df)` followed by the value of each aggregate in `metrics`, observed without an extra job."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation,
            *[metric.alias(f"m{index}") for index, metric in enumerate(metrics)],
        )
    )
    # Spark reports no metrics if it can determine in advance that the result is empty.
    return table, *(
        observation.get.values()
        if observation._jo.getRow().size()
        else table.agg(*metrics).first()
    )


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            _remove_scratch_folder(table.sparkSession, folder)


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        _remove_scratch_folder(spark, folder)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, drop the tables this thread materialized in the block, except those added to the yielded list."""
    created, retained = [], []
    token = _scratch_scope.set(created)
    try:
        yield retained
    finally:
        _scratch_scope.reset(token)
        _scratch_scope.get([]).extend(retained)
        drop_scratch_tables(
            *[
                table
                for table in created
                if not any(table is other for other in retained)
            ]
        )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    return session_setting(spark, SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names of a small folder, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def write_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create or overwrite a small file without running a Spark job."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as an absolute path with its scheme, matching how Spark reports input files."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`, supporting any URI scheme that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.cancelDeleteOnExit(path)
    filesystem.delete(path, True)
