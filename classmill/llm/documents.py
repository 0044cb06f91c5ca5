"""Taking what the operators need from a table of documents, whatever else it holds."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.functions import arrow_udf

from classmill.shipping import ship_package


def select_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """`doc_id`, a `text` that is never null, and the given further columns."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text"), *more
    )


def text_hash() -> Column:
    """`text_hash`, which tells apart different texts that came under one `doc_id`."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash` and the whole `row` as a struct, so that none of its names can clash in a join."""
    return docs.select(
        col("doc_id").cast("bigint"), text_hash(), struct("*").alias("row")
    )


def make_arrow_udf(
    df: DataFrame, function: Callable, return_type: str
) -> Callable[..., Column]:
    """A column function for `df` from a function of Arrow arrays that uses this package."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    ship_package(df.sparkSession)
    return arrow_udf(on_batch, return_type)
