"""Quantiles, interpolated linearly at position (n-1)*q of the sorted values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    floor,
    percentile,
    percentile_approx,
    when,
)

from classmill.functions.numeric import present
from classmill.operators.ordering import running_totals
from classmill.operators.relational import melt

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The built-in exact percentile merges all distinct values of a column in one task.
MAX_VALUES_IN_ONE_TASK = 100_000


def quantiles(
    df: DataFrame, column: str, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, returning `value_count` and one column per entry of `levels`.

    Rows are first aggregated into value counts, which are ranked across tasks, so no group has to fit in one task.
    """
    values = df.select(*by, present(column).alias("value")).filter(
        col("value").isNotNull()
    )
    return _grouped_quantiles_from_counts(
        values.groupBy(*by, "value").count(), by, levels
    )


def quantiles_from_counts(
    counts: DataFrame, num_distinct: int, levels: Sequence[float]
) -> list[float]:
    """Compute exact quantiles from a non-empty (`value`, `count`) frequency table with `num_distinct` rows."""
    if num_distinct <= MAX_VALUES_IN_ONE_TASK:
        return (
            counts.coalesce(1)
            .agg(percentile("value", list(levels), col("count")))
            .first()[0]
        )
    named_levels = {f"level_{i}": level for i, level in enumerate(levels)}
    return list(
        _grouped_quantiles_from_counts(
            counts.select("value", "count"), [], named_levels
        ).first()[1:]
    )


def _grouped_quantiles_from_counts(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    cumulative_counts = running_totals(counts, by, ["value"], {"count": col("count")})

    def value_at(rank: Column) -> Column:
        return F.min(when(col("count_through") > rank, col("value")))

    def quantile(level: float) -> Column:
        rank = (col("count_total") - 1) * level
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        # Use the built-in percentile's formula so both code paths of `column_quantiles` give bit-identical results.
        interpolated = (
            F.max(ceil(rank) - rank) * lower + F.max(rank - floor(rank)) * upper
        )
        return when(lower == upper, lower).otherwise(interpolated)

    return cumulative_counts.groupBy(*by).agg(
        F.sum("count").alias("value_count"),
        *[quantile(level).alias(name) for name, level in levels.items()],
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Approximate `quantiles` with mergeable sketches. Each result's rank is within `rank_error` * n of the target."""
    values = df.select(*by, present(column).alias("value")).filter(
        col("value").isNotNull()
    )
    estimates = values.groupBy(*by).agg(
        count("*").alias("value_count"),
        percentile_approx("value", list(levels.values()), round(1 / rank_error)).alias(
            "found"
        ),
    )
    return estimates.select(
        *by,
        "value_count",
        *[col("found")[i].alias(name) for i, name in enumerate(levels)],
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Collect exact quantiles of each column to the driver. A column without values gets None for each level.

    Low-cardinality columns share one aggregation. High-cardinality columns are ranked across tasks.
    """
    cardinalities = df.agg(
        *[approx_count_distinct(name, 0.15).alias(name) for name in columns]
    ).first()
    low_card = [
        name for name in columns if cardinalities[name] <= MAX_VALUES_IN_ONE_TASK
    ]
    high_card = [name for name in columns if name not in low_card]
    result = {}
    if low_card:
        result |= (
            df.agg(
                *[
                    percentile(present(name), list(levels)).alias(name)
                    for name in low_card
                ]
            )
            .first()
            .asDict()
        )
    if high_card:
        named_levels = {f"level_{i}": level for i, level in enumerate(levels)}
        per_column = quantiles(
            melt(df, high_card, "double"), "value", ["column_name"], named_levels
        )
        result |= {
            row.column_name: [row[name] for name in named_levels]
            for row in per_column.collect()
        }
    return {name: result.get(name) or [None] * len(levels) for name in columns}
