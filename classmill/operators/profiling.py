"""Data profiling: missing values, summary statistics, duplicates and category frequencies. Null and NaN are missing.

Every DataFrame with a broadcast hint here has one row per profiled column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    zeroifnull,
)

from classmill.functions.numeric import number, sample_skew, has_multiple_values
from classmill.operators.quantiles import QUARTILES, column_quantiles
from classmill.operators.relational import attach, column_kind, melt, nan_to_null
from classmill.workspace import materialize


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    build_stats: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the aggregates from `build_stats` in a single pass, returning one row per column."""
    rows = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(stat) for stat, expr in build_stats(name).items()],
        )
        for name in columns
    ]
    return nan_to_null(df).agg(array(rows).alias("rows")).select(inline("rows"))


def table_info(df: DataFrame) -> DataFrame:
    """Report each column's data type, kind and completeness, and whether it is constant."""
    schema, row_count = df.schema, count("*")

    def build_stats(name: str) -> dict[str, Column]:
        non_null_count = count(name)
        return {
            "data_type": lit(schema[name].dataType.simpleString()),
            "kind": lit(column_kind(schema[name])),
            "row_count": row_count,
            "filled_count": non_null_count,
            "missing_percent": try_divide(
                100.0 * (row_count - non_null_count), row_count
            ),
            "is_constant": ~has_multiple_values(col(name)),
        }

    return summarize(df, df.columns, build_stats)


def null_percent(df: DataFrame) -> DataFrame:
    """Return the percentage of missing values in each column."""
    return table_info(df).select("column_name", "missing_percent")


def constant_columns(df: DataFrame) -> DataFrame:
    """Return the names of columns with at most one distinct value, which are uninformative as features."""
    return table_info(df).filter("is_constant").select("column_name")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max, exact quartiles and sample skew of numeric columns."""
    quartiles = column_quantiles(df, columns, list(QUARTILES.values()))

    def build_stats(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {
            "value_count": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "minimum": F.min(value),
            **dict(zip(QUARTILES, map(number, quartiles[name]))),
            "maximum": F.max(value),
            "skew": sample_skew(value),
        }

    return summarize(df, columns, build_stats)


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting all rows, duplicates (excluding first occurrences) and groups with duplicates."""
    group_size = col("_size")
    groups = (
        nan_to_null(df).groupBy(*(columns or df.columns)).agg(count("*").alias("_size"))
    )
    return groups.agg(
        zeroifnull(F.sum(group_size)).alias("row_count"),
        zeroifnull(F.sum(group_size - 1)).alias("duplicate_rows"),
        count_if(group_size > 1).alias("repeated_groups"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value in each column and compute its share of the column's non-missing values."""
    values = melt(df, columns, "string").withColumnRenamed("value", "category")
    counts = values.groupBy("column_name", "category").agg(
        count("*").alias("row_count")
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("column_rows")
    )
    return counts.join(broadcast(column_totals), "column_name").select(
        *counts.columns, (col("row_count") / col("column_rows")).alias("share")
    )


def group_value_counts(
    df: DataFrame, columns: Sequence[str], label: str, classes: Sequence[int]
) -> DataFrame:
    """Compute each value's share within each of `classes` and overall, including zero-count combinations."""
    values = melt(df, columns, "string", keep=[label]).withColumnRenamed(
        "value", "category"
    )
    count_exprs = {
        f"in_{i}": count_if(col(label) == value) for i, value in enumerate(classes)
    }
    count_exprs["overall"] = count("*")
    counts = values.groupBy("column_name", "category").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    column_totals = counts.groupBy("column_name").agg(
        *[F.sum(name).alias(f"{name}_total") for name in count_exprs]
    )
    class_stats = [
        struct(
            lit(value).alias("label"),
            col(f"in_{i}").alias("row_count"),
            try_divide(f"in_{i}", f"in_{i}_total").alias("share_in_label"),
        )
        for i, value in enumerate(classes)
    ]
    return counts.join(broadcast(column_totals), "column_name").select(
        "column_name",
        "category",
        inline(array(class_stats)),
        (col("overall") / col("overall_total")).alias("overall_share"),
    )


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Return each class's row count (`examples`) and balanced class `weight`, n/(classes*examples)."""
    counts = df.groupBy(label).agg(count("*").alias("examples"))
    mean_size = counts.agg(avg("examples")).scalar()
    return counts.withColumn("weight", mean_size / col("examples"))


def with_class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add the `weight` of each row's class."""
    return attach(df, materialize(class_weights(df, label).drop("examples")), [label])


def dataset_info(images: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the example count and sorted distinct labels per group and tensor shape."""
    return images.groupBy(*by, "height", "width", "channels").agg(
        count("*").alias("examples"), sort_array(collect_set("label")).alias("labels")
    )
