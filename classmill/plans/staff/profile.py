"""Exploratory profiling of the raw staff table. Duplicate rows are included unless a job states otherwise."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.operators.association import chi_square, corr_matrix, crosstab
from classmill.operators.distributions import (
    box_stats,
    histogram_by_class,
    kde,
    outlier_rows,
)
from classmill.operators.profiling import (
    describe,
    duplicate_count,
    group_value_counts,
    table_info,
    value_counts,
)
from classmill.operators.relational import (
    drop_missing,
    filter_equals,
    head,
    select_by_type,
    select_columns,
)
from classmill.plans.staff.table import CATEGORIES, ID, LABEL, NUMERIC, read_staff

CLASSES = {"promoted": 1, "other": 0}


def employee_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: kind, missing values, whether it is constant and, if numeric, summary stats and skewness."""
    staff = read_staff(spark, data_dir)
    numeric_stats = describe(staff, select_by_type(staff, "numeric").columns).drop(
        "value_count"
    )
    return (
        table_info(staff).drop("data_type").join(numeric_stats, "column_name", "left")
    )


def employee_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, both across all columns and ignoring the employee ID."""
    staff = read_staff(spark, data_dir)
    exact_duplicates = duplicate_count(staff).select(
        lit("all_columns").alias("scope"), "*"
    )
    duplicates_ignoring_id = duplicate_count(select_columns(staff, drop=[ID])).select(
        lit("without_id"), "*"
    )
    return exact_duplicates.union(duplicates_ignoring_id)


def promoted_employee_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of the first ten promoted women by ID, excluding rows with missing numeric values."""
    promoted_women = filter_equals(
        read_staff(spark, data_dir), is_promoted=1, gender="f"
    )
    return head(
        drop_missing(
            select_by_type(promoted_women, "id", "numeric"), NUMERIC
        ).distinct(),
        10,
        [ID],
    )


def employee_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the categorical columns and the promotion label.

    Returns one row per column and value. Values that differ in case or whitespace are counted separately.
    """
    return value_counts(read_staff(spark, data_dir), [*CATEGORIES, LABEL])


def promotion_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a group, such as women, is over- or under-represented among promoted employees.

    Returns one row per category value and label. Without bias, `share_in_label` would equal `overall_share`.
    """
    return group_value_counts(read_staff(spark, data_dir), CATEGORIES, LABEL, [0, 1])


def employee_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each numeric column.

    Promoted and other staff share the same bins so that their distributions can be compared.
    """
    return histogram_by_class(read_staff(spark, data_dir), NUMERIC, LABEL, CLASSES)


def employee_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate of each numeric column for all, promoted and other staff.

    `height` is scaled to rows per histogram bin, so the curves can be overlaid on `employee_histograms`.
    """
    populations = {
        "all": lit(True),
        **{name: col(LABEL) == label for name, label in CLASSES.items()},
    }
    return kde(read_staff(spark, data_dir), NUMERIC, populations)


def employee_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each numeric column: quartiles, fences, whiskers and outlier percentage.

    A column with a high outlier percentage should be clipped before scaling.
    """
    return box_stats(read_staff(spark, data_dir), NUMERIC)


def employee_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with numeric values outside the box-plot fences, one row per outlier value."""
    return outlier_rows(read_staff(spark, data_dir), ID, NUMERIC)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full Pearson correlation matrix of the numeric columns and the label.

    Missing values are not imputed: each coefficient uses the `pair_count` rows where both values are present.
    """
    return corr_matrix(read_staff(spark, data_dir), [LABEL, *NUMERIC])


def category_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between categorical columns to identify redundant features.

    Returns one row per column pair with chi-square and Cramer's V, which ranges from 0 (no association) to 1.
    """
    return chi_square(
        read_staff(spark, data_dir), list(combinations(sorted([*CATEGORIES, LABEL]), 2))
    )


def region_promotion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate region and promotion. A zero cell means that no one or everyone in the region was promoted."""
    return crosstab(read_staff(spark, data_dir), "region", LABEL)
