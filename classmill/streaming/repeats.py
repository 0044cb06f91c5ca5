"""Stream deduplication that handles arbitrarily late duplicates without shuffling wide columns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from classmill.operators.relational import row_address
from classmill.sources.tables import create_small_df
from classmill.tasks import repartition_small_scan
from classmill.workspace import materialize, drop_scratch_tables


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `address` of the first row per key in a Parquet file stream. Only the key columns are read."""
    return (
        stream.select(*keys, row_address().alias("address"))
        .dropDuplicates(list(keys))
        .select("address")
    )


@contextmanager
def rows_at(addresses: DataFrame, schema: str) -> Iterator[DataFrame]:
    """Yield the full rows for a `deduplicate_stream` micro-batch. Assumes each batch spans few source files."""
    spark, addresses = addresses.sparkSession, materialize(addresses)
    uris = [row.file for row in addresses.select("address.file").distinct().collect()]
    if uris:
        scan = spark.read.schema(schema).parquet(
            *[re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
        )
        rows_with_address = repartition_small_scan(
            scan.withColumn("address", row_address()), "address"
        )
        yield rows_with_address.join(addresses, "address", "left_semi").drop("address")
    else:
        yield create_small_df(spark, [], schema)
    drop_scratch_tables(addresses)
