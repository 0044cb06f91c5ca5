"""Arrow and partitioning helpers for running this package's NumPy code on executors."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.shipping import ship_package

Batches = Iterable[pa.RecordBatch]

OVERSIZED_FILE_BYTES = 32 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _freeze_worker_gc()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Run `map_batches` with a function that yields wide rows, emitting one row per batch. Missing keys become null."""
    arrow_schema = arrow_fields(schema)

    def to_record_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist([row], arrow_schema) for row in func(batches)
        )

    return map_batches(df, to_record_batches, schema)


@cache
def arrow_fields(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield wide rows one at a time as dicts, converting numeric lists to NumPy arrays."""

    def convert_scalar(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar) and scalar.is_valid
            else scalar.as_py()
        )

    for batch in batches:
        for scalars in zip(*batch.columns):
            yield dict(zip(batch.schema.names, map(convert_scalar, scalars)))


def compute_partition_count(df: DataFrame) -> int:
    """Return the partition count for a CPU-bound stage, which Spark would otherwise coalesce based on data size."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_small_scan(
    scan: DataFrame, *keys: str, splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a small scan across all cores. Scans exceeding `splits_per_core` are returned unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    splits = scan.rdd.getNumPartitions()
    return (
        scan
        if splits > splits_per_core * cores
        else scan.repartition(max(cores, splits), *keys)
    )


def repartition_evenly(
    scan: DataFrame, *keys: str, splits_per_core: int = 4
) -> DataFrame:
    """Repartition a scan evenly across cores, for rows that cost far more to process than to shuffle.

    Above `splits_per_core`, skewed splits barely delay the last task, so the scan is returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    splits = scan.rdd.getNumPartitions()
    waves = max(1, math.ceil(splits / cores))
    return scan if waves > splits_per_core else scan.repartition(waves * cores, *keys)


def extract_and_repartition(
    files: DataFrame, extract: Callable[[DataFrame], DataFrame], *keys: str
) -> DataFrame:
    """Extract lines or records from whole files with `extract`, repartitioning to limit skew from large files.

    Only rows from oversized files are repartitioned, unless the scan is too small to occupy the cores. A file is at
    most 2 GB, or 16 regular splits, so above 16 splits per core it cannot cause a straggler and nothing is shuffled.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    splits = files.rdd.getNumPartitions()
    if 2 * splits <= cores:
        return extract(files).repartition(cores, *keys)
    if splits > 16 * cores:
        return extract(files)
    is_oversized = coalesce(octet_length("content") > OVERSIZED_FILE_BYTES, lit(False))
    return extract(files.where(~is_oversized)).union(
        extract(files.where(is_oversized)).repartition(cores, *keys)
    )


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Regroup a task's input into batches of exactly `batch_size` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= batch_size:
            chunk = batch.slice(0, batch_size - buffered_rows)
            yield pa.concat_batches([*buffer, chunk]) if buffer else chunk
            batch = batch.slice(chunk.num_rows)
            buffer = []
            buffered_rows = 0
        if batch.num_rows:
            buffer.append(batch)
            buffered_rows += batch.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def to_list_array(arrays: Sequence[np.ndarray | None], dtype: type) -> pa.ListArray:
    """Flatten arrays of any shape into an Arrow list array, mapping None to null."""
    flattened = [
        np.empty(0, dtype) if array is None else array.ravel() for array in arrays
    ]
    offsets = np.cumsum([0, *map(len, flattened)], dtype=np.int32)
    null_mask = pa.array([array is None for array in arrays], pa.bool_())
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(flattened, dtype=dtype), mask=null_mask
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the worker GC that Spark runs after every task, saving tens of milliseconds."""
    gc.collect()
    gc.freeze()
