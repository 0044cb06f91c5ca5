"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.sources.tables import SCHEMAS
from classmill.statements import load_statement

NAN = float("nan")

# Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def rows(df, *sort_cols):
    """Collect a DataFrame's rows as dictionaries, sorted by the given columns."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def collect_tuples(df, *sort_cols):
    return [tuple(row.values()) for row in rows(df, *sort_cols)]


def create_df(spark, values, schema):
    """Create a DataFrame from tuples or dictionaries."""
    return spark.createDataFrame(_to_arrow_table(values, schema), schema)


def read_input_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def append_input_file(data_dir, table, values):
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(values, SCHEMAS[table]), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )
    return str(data_dir)


def write_tree(root, files):
    """Write files under `root` from a mapping of relative paths to bytes."""
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def run_sql_statement(name, data_dir):
    """Run the named SQL statement in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(load_statement(name)))


def assert_matches_sql(df, name, data_dir):
    actual = df.toArrow()
    expected = run_sql_statement(name, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, allowing floats to differ by `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow_table(values, schema):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [v if isinstance(v, dict) else dict(zip(schema.names, v)) for v in values],
        schema,
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _is_close(
            list(a.values()), list(b.values()), tolerance
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
