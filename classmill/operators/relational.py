"""Column selection, row filtering and lookup joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from classmill.functions.numeric import present
from classmill.workspace import materialize

COLUMN_KINDS = ("id", "label", "category")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types, or tag their metadata with one of `COLUMN_KINDS` without changing their values.

    A tagged integer column no longer counts as numeric; casting to a SQL type clears the tag.
    """

    def cast_or_tag(name: str) -> Column:
        if types[name] in COLUMN_KINDS:
            return col(name).alias(name, metadata={"kind": types[name]})
        return col(name).cast(types[name]).alias(name, metadata={"kind": None})

    return df.select(
        [cast_or_tag(name) if name in types else name for name in df.columns]
    )


def column_kind(field: StructField) -> str:
    """Return the tag set by `cast_columns`, falling back to 'numeric', 'category' (strings) or 'other'."""
    if field.metadata.get("kind"):
        return field.metadata["kind"]
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "category" if isinstance(field.dataType, StringType) else "other"


def select_by_type(df: DataFrame, *kinds: str) -> DataFrame:
    """Select the columns whose `column_kind` is in `kinds`, in schema order."""
    return df.select([field.name for field in df.schema if column_kind(field) in kinds])


def select_columns(
    df: DataFrame,
    keep: Sequence[str] = (),
    drop: Sequence[str] = (),
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Select `keep`, then any other columns that match `prefix` and `suffix`, excluding `drop`.

    If none of `keep`, `prefix` and `suffix` is given, every column matches.
    """
    matching = [
        name for name in df.columns if name.startswith(prefix) and name.endswith(suffix)
    ]
    selected = [*keep, *matching] if prefix or suffix or not keep else keep
    return df.select([name for name in dict.fromkeys(selected) if name not in drop])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""

    def replace_nan(field: StructField) -> Column | str:
        if not isinstance(field.dataType, (DoubleType, FloatType)):
            return field.name
        return (
            present(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
        )

    return df.select([replace_nan(field) for field in df.schema])


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows where every named column equals the given value."""
    for name, value in values.items():
        df = df.filter(col(name) == value)
    return df


def filter_outside(
    df: DataFrame, column: str, low: Column | float, high: Column | float
) -> DataFrame:
    """Keep rows where `column` is strictly below `low` or above `high`. Missing values never match."""
    return df.filter(~present(column).between(low, high))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`."""
    return df.dropna(subset=list(columns))


def head(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows by `order_by`. Each task keeps its own top `n`, avoiding a global sort."""
    return df.orderBy(*order_by).limit(n)


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator, so a later filter cannot re-evaluate them at every reference."""
    row = struct([expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(row)))


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (`column_name`, `value`) row per non-missing value, so a single pass covers all columns."""
    names = lit(list(columns))
    values = array([col(name).cast(value_type) for name in columns])
    exploded = nan_to_null(df).select(
        *keep, posexplode(values).alias("_place", "value")
    )
    return exploded.filter(col("value").isNotNull()).select(
        *keep, get(names, "_place").alias("column_name"), "value"
    )


def attach(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `table`, which has one row per join key, to `rows`, whose keys may be skewed.

    The join is null-safe. Spark broadcasts `table` if it is under the broadcast threshold; materialize it
    so its size is known before `rows` is shuffled. Otherwise the null-safe keys force a new shuffle on both
    sides, which lets adaptive query execution (AQE) split a skewed key across tasks even when `table` was just
    grouped by that key.
    """
    table = table.withColumnsRenamed({key: f"_attached_{key}" for key in on})
    join_condition = [col(key).eqNullSafe(col(f"_attached_{key}")) for key in on]
    return rows.join(table, join_condition, how).drop(
        *[f"_attached_{key}" for key in on]
    )


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Sequence[Column | str],
    rows_per_salt: int = 50_000,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Left join with `attach`, salting skewed keys by a hash of `salt_cols` unless `table` will be broadcast.

    AQE detects skew by compressed size, so it misses keys whose rows are nearly identical. Key frequencies come
    from `rows`, or from a cheaper table `counted_on` in which each key is at least as frequent.
    """
    if rows.isStreaming or fits_broadcast(table):
        return attach(rows, table, [key], "left")
    salt_counts = (
        (counted_on or rows)
        .groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
    )
    hot_keys = materialize(salt_counts.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    salted = attach(rows, hot_keys, [key], "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), num_salts) + 1
    )
    replicated = attach(table, hot_keys, [key], "left").withColumn(
        "_salt", explode(sequence(lit(1), num_salts))
    )
    return attach(
        salted.drop("_salts"), replicated.drop("_salts"), [key, "_salt"], "left"
    ).drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the planner's size estimate (measured if materialized) is within the broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def row_address() -> Column:
    """Return a struct of the `file` path and `row` index that identify a row in a Parquet scan."""
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def deduplicate_scan(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a Parquet scan with wide rows by `keys`. Duplicates are detected from the key columns alone."""
    with_address = scan.withColumn("_address", row_address())
    first_addresses = with_address.groupBy(*keys).agg(
        when(count("*") > 1, F.min("_address")).alias("_first")
    )
    joined = attach(
        with_address,
        materialize(first_addresses.filter(col("_first").isNotNull())),
        keys,
        "left",
    )
    return joined.filter(
        col("_first").isNull() | (col("_first") == col("_address"))
    ).select(*scan.columns)


def attach_labels(
    rows: DataFrame, labels_df: DataFrame, on: str, label: str, how: str = "inner"
) -> DataFrame:
    """Join `label` from `labels_df`, deduplicating it first so that repeated records do not fan out `rows`."""
    return rows.join(
        labels_df.select(on, col(label).alias("label")).distinct(), on, how
    )


def lookup(
    df: DataFrame, column: str, mapping: DataFrame, default: object = None
) -> DataFrame:
    """Look up `column` in a two-column `mapping` and add the mapped value, or `default` if there is none."""
    (output,) = set(mapping.columns) - {column}
    hashable_cols = [
        df[f"`{name}`"] for name, dtype in df.dtypes if "map<" not in dtype
    ]
    return salted_left_join(df, mapping, column, hashable_cols).withColumn(
        output, coalesce(output, lit(default))
    )


def decode_labels(
    df: DataFrame, class_names: DataFrame, task: Column | str, index_col: str
) -> DataFrame:
    """Add the `class_name` for the class index in `index_col`, or null if `task` has no such class."""
    names = class_names.select(
        col("task").alias("_task"), col("class_index").alias("_index"), "class_name"
    )
    join_condition = (col("_task") == task) & (col("_index") == col(index_col))
    return df.join(names, join_condition, "left").drop("_task", "_index")
