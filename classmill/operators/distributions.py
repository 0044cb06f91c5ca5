"""Aggregations for histograms, density curves and box plots. Null and NaN are treated as missing.

Broadcast tables in this module are small: one row per column or per curve.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from classmill.functions.numeric import (
    clip,
    number,
    safe_divide,
    has_multiple_values,
    zero_if_negligible,
)
from classmill.operators.profiling import summarize
from classmill.operators.quantiles import QUARTILES, column_quantiles
from classmill.operators.relational import filter_outside, melt
from classmill.workspace import materialize

# Beyond this many bandwidths, a Gaussian kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 40


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows in equal-width bins between each column's minimum and maximum, including empty bins.

    The last bin includes its upper edge, and a constant column has one bin. `subsets` maps output column
    names to filter conditions, such as a class. Matching rows are counted using the same bin edges.
    """
    subsets = {"row_count": lit(True), **(subsets or {})}
    low = col("low")
    high = col("high")
    bin_index = col("bin")
    ranges = _spans(df, columns)
    raw_bin = floor(try_divide(bins * (col("value") - low), high - low))
    counts = (
        melt(df.withColumns(subsets), columns, "double", keep=list(subsets))
        .join(broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            least(zeroifnull(raw_bin), lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(*[count_if(name).alias(name) for name in subsets])
    )
    last_bin = when(high > low, bins - 1).otherwise(0)
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), last_bin)))
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (low + bin_index * (high - low) / bins).alias("lower_edge"),
        (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
        *[zeroifnull(name).alias(name) for name in subsets],
    )


def histogram_by_class(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    classes: Mapping[str, int],
    bins: int = 20,
) -> DataFrame:
    """Compute a `histogram` with a `<name>_count` column for each named value of `label_col`."""
    subsets = {
        f"{name}_count": col(label_col) == value for name, value in classes.items()
    }
    return histogram(df, columns, bins, subsets)


def kde(
    df: DataFrame,
    columns: Sequence[str],
    populations: Mapping[str, Column],
    num_points: int = 200,
    bins: int = 20,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, scaled to overlay a histogram of `bins` bins.

    `populations` maps names to filter conditions. Each gets one curve per column, unless it has fewer than two
    distinct values. Duplicate values share one kernel, so the cost scales with the number of distinct values.
    """
    value = col("value")
    count = col("count")
    curve_keys = ["column_name", "population"]
    memberships = array(
        [when(condition, name) for name, condition in populations.items()]
    )
    members = df.withColumn("population", explode(memberships)).filter(
        col("population").isNotNull()
    )
    counts = materialize(
        melt(members, columns, "double", ["population"])
        .groupBy(*curve_keys, "value")
        .count()
    )

    means = counts.groupBy(*curve_keys).agg(
        (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    variance = try_divide(F.sum(count * (value - col("mean")) ** 2), F.sum(count) - 1)
    bandwidths = materialize(
        counts.join(broadcast(means), curve_keys)
        .groupBy(*curve_keys)
        .agg(
            when(
                has_multiple_values(value), sqrt(variance) * F.sum(count) ** -0.2
            ).alias("bandwidth")
        )
        .filter(col("bandwidth").isNotNull())
        .join(_spans(df, columns), "column_name")
    )

    low, bandwidth = col("low"), col("bandwidth")
    span = col("high") - low
    x = low + col("point") * span / (num_points - 1)
    kernel = exp(-(((x - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    bounds = [
        (value + sign * KERNEL_CUTOFF * bandwidth - low) / span * (num_points - 1)
        for sign in (-1, 1)
    ]
    heights = (
        counts.join(broadcast(bandwidths), curve_keys)
        .withColumn(
            "point",
            explode(
                sequence(
                    *[clip(bound, 0, num_points - 1).cast("int") for bound in bounds]
                )
            ),
        )
        .groupBy(*curve_keys, "point")
        .agg(F.sum(count * kernel * span / bins).alias("height"))
    )
    all_points = bandwidths.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return all_points.join(heights, [*curve_keys, "point"], "left").select(
        *curve_keys,
        "point",
        x.alias("x"),
        zero_if_negligible(zeroifnull("height")).alias("height"),
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute each column's quartiles, Tukey fences, whiskers and outlier count.

    The fences are `iqr_multiplier` interquartile ranges beyond the quartiles.
    `outlier_percent` is relative to all rows, including those with a missing value.
    """
    bounds = _compute_box_bounds(df, columns, iqr_multiplier)

    def build_aggregates(name: str) -> dict[str, Column]:
        box = {key: number(stat) for key, stat in bounds[name].items()}
        value = col(name).cast("double")
        is_inlier = value.between(box["lower_fence"], box["upper_fence"])
        return {
            **box,
            "lower_whisker": F.min(when(is_inlier, value)),
            "upper_whisker": F.max(when(is_inlier, value)),
            "outlier_count": count_if(~is_inlier),
            "outlier_percent": safe_divide(100.0 * count_if(~is_inlier), F.count("*")),
        }

    return summarize(df, columns, build_aggregates)


def iqr_outlier_rate(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return each column's percentage of rows outside the fences of `box_stats`."""
    return box_stats(df, columns, iqr_multiplier).select(
        "column_name", "outlier_percent"
    )


def outlier_rows(
    df: DataFrame, key: str, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per key and column whose value is an outlier, with the fence it crosses."""
    bounds = _compute_box_bounds(df, columns, iqr_multiplier)

    def lookup_fence(fence_name: str) -> Column:
        fences = array([number(box[fence_name]) for box in bounds.values()])
        return map_from_arrays(lit(list(bounds)), fences)[col("column_name")]

    lower = lookup_fence("lower_fence")
    upper = lookup_fence("upper_fence")
    is_low = col("value") < lower
    outliers = filter_outside(
        melt(df, columns, "double", keep=[key]), "value", lower, upper
    )
    return outliers.distinct().select(
        key,
        "column_name",
        when(is_low, "low").otherwise("high").alias("side"),
        col("value").alias("observed"),
        when(is_low, lower).otherwise(upper).alias("fence"),
    )


def _spans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum (`low`) and maximum (`high`) of each column that has non-missing values."""

    def build_min_max(name: str) -> dict[str, Column]:
        return {"low": F.min(name).cast("double"), "high": F.max(name).cast("double")}

    return summarize(df, columns, build_min_max).filter(col("low").isNotNull())


def _compute_box_bounds(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float
) -> dict[str, dict[str, float | None]]:
    bounds = {}
    for name, (q1, median, q3) in column_quantiles(
        df, columns, list(QUARTILES.values())
    ).items():
        lower, upper = (
            (None, None)
            if q1 is None
            else (q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
        )
        bounds[name] = {
            "q1": q1,
            "median": median,
            "q3": q3,
            "lower_fence": lower,
            "upper_fence": upper,
        }
    return bounds
