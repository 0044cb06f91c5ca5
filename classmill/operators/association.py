"""Measures of association between columns: Pearson correlation, chi-square and Cramer's V.

Missing values are handled by pairwise deletion: each measure uses only the rows where both of its columns are present.
Broadcast hints are applied only to DataFrames with one row per column pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_if,
    covar_pop,
    create_map,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from classmill.functions.numeric import clip, has_multiple_values
from classmill.operators.relational import attach, salted_left_join, nan_to_null
from classmill.workspace import materialize

Pairs = Sequence[tuple[str, str]]


def correlations(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute the Pearson `correlation` of each pair; null if either column is constant where both are present."""
    a, b = col("a"), col("b")
    pearson = try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
    pair_stats = (
        _melt_pairs(df, pairs, "double")
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            when(
                has_multiple_values(a) & has_multiple_values(b),
                clip(pearson, -1.0, 1.0),
            ).alias("correlation"),
        )
    )
    return _attach_pair_names(pair_stats, pairs).fillna(0, ["pair_count"])


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the symmetric correlation matrix in long format, with one row per ordered column pair."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    swapped_pair = struct(
        col("column_b").alias("column_a"), col("column_a").alias("column_b")
    )
    ordered_pairs = array_distinct(array(struct("column_a", "column_b"), swapped_pair))
    return upper_triangle.select(inline(ordered_pairs), "pair_count", "correlation")


def crosstab(
    df: DataFrame, col_a: str, col_b: str, levels_per_row: int = 1000
) -> DataFrame:
    """Build a contingency table in long format, including zero counts, for columns of any cardinality.

    The distinct values of `col_b` are hashed into buckets of about `levels_per_row`, and each distinct value of `col_a`
    is joined to every bucket.
    """
    cells = materialize(
        _melt_pairs(df, [(col_a, col_b)], "string").groupBy("a", "b").count()
    )
    levels = cells.select("b").distinct()
    num_buckets = levels.count() // levels_per_row + 1
    buckets = levels.groupBy(pmod(F.hash("b"), lit(num_buckets)).alias("group")).agg(
        collect_list("b").alias("levels")
    )
    replicated = (
        cells.select("a")
        .distinct()
        .withColumn("group", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    grid = salted_left_join(replicated, materialize(buckets), "group", ["a"]).select(
        "a", explode("levels").alias("b")
    )
    return (
        grid.join(cells, ["a", "b"], "left")
        .fillna(0, ["count"])
        .toDF(col_a, col_b, "row_count")
    )


def chi_square(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical columns, with Yates' correction for 2x2 tables.

    Empty cells contribute to the statistic but are never materialized. Each adds its expected count, and these sum to
    n minus the expected counts of the non-empty cells. Cost is therefore bounded by row count, even at high cardinality.
    """
    cells = materialize(
        _melt_pairs(df, pairs, "string").groupBy("pair", "a", "b").count()
    )
    sides = explode(create_map(lit("a"), "a", lit("b"), "b")).alias("side", "level")
    margins = cells.select("pair", sides, "count").groupBy("pair", "side", "level")
    margins = materialize(margins.agg(F.sum("count").alias("margin")))
    is_side_a = col("side") == "a"
    pair_totals = margins.groupBy("pair").agg(
        F.sum(when(is_side_a, col("margin"))).alias("pair_count"),
        count_if(is_side_a).alias("levels_a"),
        count_if(~is_side_a).alias("levels_b"),
    )
    for side in "ab":
        side_margins = margins.filter(col("side") == side).drop("side")
        cells = attach(
            cells, side_margins.toDF("pair", side, f"margin_{side}"), ["pair", side]
        )

    n = col("pair_count")
    levels_a = col("levels_a")
    levels_b = col("levels_b")
    margin_product = _to_decimal(col("margin_a")) * _to_decimal(col("margin_b"))
    expected = margin_product.cast("double") / n
    deviation = F.abs(col("count") - expected)
    empty_cell_term = (_to_decimal(n) * _to_decimal(n) - F.sum(margin_product)).cast(
        "double"
    ) / n
    uncorrected = (
        cells.join(broadcast(pair_totals), "pair")
        .groupBy(*pair_totals.columns)
        .agg(
            (F.sum(deviation * deviation / expected) + empty_cell_term).alias("plain"),
            F.max(deviation).alias("gap"),
        )
    )

    # All four cells of a 2x2 table deviate equally from their expected counts, so Yates' correction is a single factor.
    yates = when(col("gap") > 0.5, (1 - 0.5 / col("gap")) ** 2).otherwise(0.0)
    min_dof = least(levels_a, levels_b) - 1
    correction = (
        when(min_dof == 0, 0.0)
        .when((levels_a == 2) & (levels_b == 2), yates)
        .otherwise(1.0)
    )
    statistic = col("plain") * correction
    pair_stats = uncorrected.select(
        *pair_totals.columns,
        statistic.alias("chi_square"),
        sqrt(try_divide(statistic / n, min_dof)).alias("cramers_v"),
    )
    return _attach_pair_names(pair_stats, pairs).fillna(
        0, ["pair_count", "levels_a", "levels_b", "chi_square"]
    )


def cramers_v(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rank categorical columns by their Cramer's V with the label."""
    return _rank_features(
        chi_square(df, [(name, label) for name in columns]), "cramers_v", "cramers_v"
    )


def rank_by_target_corr(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rank numeric columns by their signed correlation with the label."""
    return _rank_features(
        correlations(df, [(name, label) for name in columns]), "correlation", "pearson"
    )


def label_association(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
) -> DataFrame:
    """Return each feature's `strength` of association with the label and its rank (`position`) per `measure`."""
    return rank_by_target_corr(df, numeric_cols, label).unionByName(
        cramers_v(df, categorical_cols, label)
    )


def select_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label: str,
    min_strength: float = 0.1,
) -> DataFrame:
    """Return each feature's absolute `strength` and a `kept` flag that is true if it is at least `min_strength`."""
    strength = F.abs("strength")
    return label_association(df, numeric_cols, categorical_cols, label).select(
        "feature",
        strength.alias("strength"),
        (strength >= min_strength).eqNullSafe(True).alias("kept"),
    )


def _melt_pairs(df: DataFrame, pairs: Pairs, value_type: str) -> DataFrame:
    """Unpivot to one (`pair` index, `a`, `b`) row per input row and column pair, dropping rows with missing values."""
    values = [
        struct(col(a).cast(value_type).alias("a"), col(b).cast(value_type).alias("b"))
        for a, b in pairs
    ]
    exploded = nan_to_null(df).select(posexplode(array(values)).alias("pair", "values"))
    return exploded.select("pair", "values.*").dropna()


def _attach_pair_names(pair_stats: DataFrame, pairs: Pairs) -> DataFrame:
    """Replace pair indices with column names, and restore pairs that had no rows."""
    names = posexplode(lit([list(pair) for pair in pairs])).alias("pair", "names")
    all_pairs = pair_stats.sparkSession.range(1, numPartitions=1).select(names)
    return all_pairs.join(pair_stats, "pair", "left").select(
        col("names")[0].alias("column_a"),
        col("names")[1].alias("column_b"),
        *pair_stats.columns[1:],
    )


def _rank_features(pair_stats: DataFrame, strength_col: str, measure: str) -> DataFrame:
    """Rank features by descending strength. The window contains only one row per feature."""
    rank_window = Window.partitionBy("column_b").orderBy(
        F.round(strength_col, 9).desc_nulls_last(), "column_a"
    )
    return pair_stats.select(
        col("column_a").alias("feature"),
        lit(measure).alias("measure"),
        col(strength_col).alias("strength"),
        row_number().over(rank_window).alias("position"),
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products of counts cannot overflow or lose precision."""
    return count.cast("decimal(18,0)")
