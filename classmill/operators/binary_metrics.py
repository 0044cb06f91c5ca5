"""Evaluation metrics for binary classifiers.

Every function expects rows with a `label` (0 or 1) and a `score` that is neither null nor NaN. Results are
grouped by the `by` columns, so one job can evaluate any number of runs, splits or segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log1p,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from classmill.functions.decisions import (
    EPSILON,
    apply_threshold,
    binary_cross_entropy,
    confusion_counts,
    confusion_measures,
    focal_loss,
    threshold_index_below,
    smoothed_f1,
)
from classmill.functions.numeric import clip, number, safe_divide
from classmill.operators.class_metrics import mean_losses
from classmill.operators.ordering import running_totals
from classmill.operators.sampling import assign_batches

# Decision thresholds in percent: the candidate range, and the fallback when no candidate yields a true positive.
FIRST_PERCENT = 10
LAST_PERCENT = 89
DEFAULT_PERCENT = 50

OUTCOME_COLUMNS = ("tp", "fp", "fn", "tn")


def count_outcomes(
    cases: DataFrame, by: Sequence[str], threshold: Column | float = 0.5
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn`, predicting 1 for scores strictly above the threshold."""
    return cases.groupBy(*by).agg(
        *confusion_counts(col("label"), apply_threshold(col("score"), threshold))
    )


def binary_metrics(
    cases: DataFrame, by: Sequence[str], threshold: Column | float = 0.5
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1."""
    return count_outcomes(cases, by, threshold).withColumns(confusion_measures())


def binary_losses(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy (unweighted and class-weighted) and mean focal loss."""
    label, score = col("label"), col("score")
    return mean_losses(
        cases,
        by,
        binary_cross_entropy(label, score),
        focal_loss=focal_loss(label, score),
    )


def batch_mean_f1(
    cases: DataFrame, by: Sequence[str], order_by: Sequence[str], size: int = 64
) -> DataFrame:
    """Compute the mean F1 over consecutive batches (the tuning objective) and the overall F1."""
    batch_counts = count_outcomes(
        assign_batches(cases, order_by, size, by), [*by, "batch"]
    )
    totals = batch_counts.groupBy(*by).agg(
        count("*").alias("batches"),
        avg(smoothed_f1(col("tp"), col("fp"), col("fn"))).alias("batch_f1"),
        *[F.sum(name).alias(name) for name in OUTCOME_COLUMNS],
    )
    return totals.select(
        *by, "batches", "batch_f1", confusion_measures()["f1"].alias("overall_f1")
    )


def threshold_sweep(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and F1 at every candidate threshold `percent`/100.

    A single pass buckets the rows between adjacent thresholds; all later steps operate on those 81 buckets.
    """
    bucket = clip(
        threshold_index_below(col("score"), 100), FIRST_PERCENT - 1, LAST_PERCENT
    ).cast("int")
    bucket_counts = _count_by_level(cases, by, bucket.alias("bucket"))
    histograms = bucket_counts.groupBy(*by).agg(
        map_from_entries(
            collect_list(struct("bucket", struct("cases", "positives")))
        ).alias("buckets"),
        F.sum("positives").alias("all_positives"),
        F.sum(col("cases") - col("positives")).alias("all_negatives"),
    )
    candidates = histograms.withColumn(
        "percent", explode(sequence(lit(FIRST_PERCENT), lit(LAST_PERCENT)))
    )
    candidates = candidates.withColumn("bucket", col("buckets")[col("percent")]).drop(
        "buckets"
    )

    cumulative_window = Window.partitionBy(*by).orderBy(desc("percent"))
    tp = zeroifnull(F.sum("bucket.positives").over(cumulative_window))
    fp = zeroifnull(F.sum("bucket.cases").over(cumulative_window)) - tp
    outcome_counts = candidates.select(
        *by,
        "percent",
        tp.alias("tp"),
        fp.alias("fp"),
        (col("all_positives") - tp).alias("fn"),
        (col("all_negatives") - fp).alias("tn"),
    )
    return outcome_counts.withColumn("f1", confusion_measures()["f1"])


def best_threshold(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Tune the threshold on rows whose `split_name` is 'val' and evaluate it on the 'test' split.

    Selects the threshold with the highest F1, or the lowest such threshold on ties. Falls back to 0.5 if no
    threshold has an F1 above 0.
    """

    def get_split_metric(split_name: str, metric: str) -> Column:
        return F.max(when(col("split_name") == split_name, col(metric)))

    candidates = (
        threshold_sweep(cases, [*by, "split_name"])
        .groupBy(*by, "percent")
        .agg(
            zeroifnull(get_split_metric("val", "f1")).alias("val_f1"),
            *[
                zeroifnull(get_split_metric("test", name)).alias(name)
                for name in OUTCOME_COLUMNS
            ],
            get_split_metric("test", "f1").alias("test_f1"),
        )
    )
    eligible = candidates.filter(
        (col("val_f1") > 0) | (col("percent") == DEFAULT_PERCENT)
    )
    metrics = struct("percent", "val_f1", *OUTCOME_COLUMNS, "test_f1")
    best = eligible.groupBy(*by).agg(
        max_by(metrics, struct("val_f1", -col("percent"))).alias("best")
    )
    return best.select(*by, "best.*").select(
        *by,
        (col("percent") / 100).alias("threshold"),
        "val_f1",
        *OUTCOME_COLUMNS,
        when(col("test_f1").isNotNull(), confusion_measures()["accuracy"]).alias(
            "test_accuracy"
        ),
        "test_f1",
    )


def pr_curve(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score, numbering the points by descending score.

    Each curve starts at `point` 0 (precision 1, recall 0). Groups without positives produce no rows.
    """

    def make_point(
        index: Column, threshold: Column, precision: Column, recall: Column
    ) -> Column:
        fields = {
            "point": index.cast("long"),
            "threshold": threshold,
            "precision": precision,
            "recall": recall,
        }
        return struct([value.alias(name) for name, value in fields.items()])

    tp = col("positives_through")
    index = col("points_through")
    start_point = make_point(lit(0), number(None), lit(1.0), lit(0.0))
    current_point = make_point(
        index, col("score"), tp / col("cases_through"), tp / col("positives_total")
    )
    points = when(index == 1, array(start_point, current_point)).otherwise(
        array(current_point)
    )
    return (
        _cumulative_counts_by_score(cases, by)
        .filter(col("positives_total") > 0)
        .select(*by, inline(points))
    )


def pr_auc(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact area under `pr_curve` using the trapezoidal rule; null if there are no positives."""
    tp = col("positives_through")
    predicted_pos = col("cases_through")
    prev_precision = coalesce(
        try_divide(tp - col("positives"), predicted_pos - col("cases")), lit(1.0)
    )
    segment_area = col("positives") * (prev_precision + tp / predicted_pos) / 2
    return (
        _cumulative_counts_by_score(cases, by)
        .groupBy(*by)
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("positives").alias("positives"),
            try_divide(F.sum(segment_area), F.sum("positives")).alias("pr_area"),
        )
    )


def pr_auc_binned(
    cases: DataFrame, by: Sequence[str], num_thresholds: int = 200
) -> DataFrame:
    """Approximate PR AUC on a fixed grid with Davis and Goadrich (2006) interpolation; 0 if there are no positives.

    The outermost thresholds lie just outside [0, 1]. The window contains only one row per grid interval.
    """
    score = col("score")
    num_bins = num_thresholds - 1
    bin_index = clip(threshold_index_below(score, num_bins), 0, num_bins - 1)
    interval = (
        when(score <= -EPSILON, -1)
        .when(score > 1 + EPSILON, num_bins)
        .otherwise(bin_index)
        .cast("int")
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(desc("interval"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_counts = _count_by_level(
        cases, by, interval.alias("interval")
    ).withColumns(
        {
            f"{name}_above": zeroifnull(F.sum(name).over(preceding_window))
            for name in ("cases", "positives")
        }
    )

    slope = col("positives") / col("cases")
    cases_above = col("cases_above")
    log_ratio = log1p(safe_divide(col("cases"), cases_above))
    segment_area = slope * (
        col("positives") + (col("positives_above") - slope * cases_above) * log_ratio
    )
    area = F.sum(when(col("interval").between(0, num_bins - 1), segment_area))
    return interval_counts.groupBy(*by).agg(
        safe_divide(area, F.sum("positives")).alias("pr_area")
    )


def _count_by_level(
    cases: DataFrame, by: Sequence[str], level: Column | str
) -> DataFrame:
    return cases.groupBy(*by, level).agg(
        count("*").alias("cases"), count_if(col("label") == 1).alias("positives")
    )


def _cumulative_counts_by_score(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    increments = {
        "points": lit(1),
        "cases": col("cases"),
        "positives": col("positives"),
    }
    return running_totals(
        _count_by_level(cases, by, "score"), by, [desc("score")], increments
    )
