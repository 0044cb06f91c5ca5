"""Classification metrics for rows with a `label` and a `predicted` class, grouped by the `by` columns.

Rows are pre-aggregated into counts before being collected per group, so list sizes scale with the number of classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from classmill.functions.numeric import safe_divide
from classmill.tasks import compute_partition_count

CLASS_METRICS = ("precision", "recall", "f1")


def accuracy(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return cases.groupBy(*by).agg(
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy")
    )


def confusion_matrix(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `cases` per (label, prediction) pair over all classes in either column, including zero counts.

    Only non-empty cells are shuffled; zero counts are filled in at the final step.
    """
    counts = cases.groupBy(*by, "label", "predicted").count()
    count_by_prediction = map_from_entries(collect_list(struct("predicted", "count")))
    matrix_rows = counts.groupBy(*by, "label").agg(
        count_by_prediction.alias("occupied")
    )
    classes = array_union(
        collect_list("label"), flatten(collect_list(map_keys("occupied")))
    )
    matrices = matrix_rows.groupBy(*by).agg(
        classes.alias("classes"),
        map_from_entries(collect_list(struct("label", "occupied"))).alias("matrix"),
    )
    all_rows = matrices.withColumn("label", explode("classes"))
    all_rows = all_rows.select(
        *by, "label", "classes", col("matrix")[col("label")].alias("occupied")
    )
    all_cells = all_rows.repartition(
        compute_partition_count(cases), *by, "label"
    ).withColumn("predicted", explode("classes"))
    count = zeroifnull(col("occupied")[col("predicted")])
    return all_cells.select(*by, "label", "predicted", count.alias("cases"))


def per_class_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for every class that occurs as a label or a prediction."""
    roles = posexplode(array("label", "predicted")).alias("role", "class_index")
    is_label = col("role") == 0
    is_correct = col("label") == col("predicted")
    counts = (
        cases.select(*by, is_correct.alias("hit"), roles)
        .groupBy(*by, "class_index")
        .agg(
            count_if(is_label).alias("support"),
            count_if(~is_label).alias("predictions"),
            count_if(is_label & col("hit")).alias("hits"),
        )
    )
    tp = col("hits")
    support = col("support")
    num_predicted = col("predictions")
    return counts.withColumns(
        {
            "precision": safe_divide(tp, num_predicted),
            "recall": safe_divide(tp, support),
            "f1": safe_divide(2 * tp, num_predicted + support),
        }
    )


def weighted_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of `cases`, accuracy, and support-weighted precision, recall and F1."""
    return (
        per_class_metrics(cases, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("cases"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            *[_support_weighted_mean(name).alias(name) for name in CLASS_METRICS],
        )
    )


def classification_report(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a report with one `line` per class, followed by 'accuracy', 'macro' and 'weighted' summary lines."""

    def make_line(name: Column, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(metric) for metric, value in zip(CLASS_METRICS, metrics)
        ]
        return struct(name.alias("line"), *metric_cols, support.alias("support"))

    total = F.sum("support")
    class_line = make_line(
        col("class_index").cast("string"),
        [col(name) for name in CLASS_METRICS],
        col("support"),
    )
    summary_lines = array(
        make_line(lit("accuracy"), [F.sum("hits") / total] * len(CLASS_METRICS), total),
        make_line(lit("macro"), [avg(name) for name in CLASS_METRICS], total),
        make_line(
            lit("weighted"),
            [_support_weighted_mean(name) for name in CLASS_METRICS],
            total,
        ),
    )
    lines = when(total > 0, concat(collect_list(class_line), summary_lines))
    return (
        per_class_metrics(cases, by)
        .groupBy(*by)
        .agg(lines.alias("lines"))
        .select(*by, inline("lines"))
    )


def mean_losses(
    cases: DataFrame, by: Sequence[str], cross_entropy: Column, **extra_losses: Column
) -> DataFrame:
    """Compute the mean of each per-row loss, and the cross-entropy with balanced class weights.

    Balanced weights give every class the same total weight, so the weighted mean equals the mean of the per-class
    means. This avoids joining the weights back to the input rows.
    """
    losses = {"cross_entropy": cross_entropy, **extra_losses}
    class_totals = cases.groupBy(*by, "label").agg(
        F.count("*").alias("cases"),
        *[F.sum(loss).alias(name) for name, loss in losses.items()],
    )
    unweighted, *extra_means = [
        (F.sum(name) / F.sum("cases")).alias(name) for name in losses
    ]
    weighted = avg(col("cross_entropy") / col("cases")).alias("weighted_cross_entropy")
    return class_totals.groupBy(*by).agg(
        F.sum("cases").alias("cases"), unweighted, weighted, *extra_means
    )


def _support_weighted_mean(metric: str) -> Column:
    return F.sum(col(metric) * col("support")) / F.sum("support")
