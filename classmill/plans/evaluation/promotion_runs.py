"""Evaluation of the probabilities that promotion runs predicted for held-out employees.

A valid case is a logged score that is not null or NaN and matches a known employee, whose promotion status
is the label. Duplicate rows are counted once. Unless a job selects its own threshold, a score strictly
above 0.5 predicts promotion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from classmill.functions.decisions import apply_threshold, confusion_outcome
from classmill.operators.binary_metrics import (
    batch_mean_f1,
    best_threshold,
    binary_losses,
    binary_metrics,
    pr_auc,
    pr_auc_binned,
    pr_curve,
    threshold_sweep,
)
from classmill.operators.ordering import with_row_number
from classmill.operators.quantiles import approximate_quantiles, quantiles
from classmill.operators.relational import (
    attach_labels,
    drop_missing,
    melt,
    nan_to_null,
)
from classmill.operators.sampling import in_split
from classmill.plans.evaluation.learning_curves import training_early_stopping
from classmill.plans.staff.table import ID, LABEL, read_staff
from classmill.sources.tables import read_table
from classmill.tasks import compute_partition_count
from classmill.workspace import materialize, session_setting

RUN_KEYS = ["run_id"]
RUN_SPLIT_KEYS = ["run_id", "split_name"]
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Deduplication holds a task's distinct scores in memory, at many times their compressed size.
SCORES_PER_TASK = 500_000


def score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its label, prediction and confusion outcome. Unknown values are null."""
    scores_df = nan_to_null(read_table(spark, data_dir, "promotion_scores")).distinct()
    labelled_df = attach_labels(
        scores_df, read_staff(spark, data_dir), ID, LABEL, "left"
    )
    predictions_df = labelled_df.select(
        *scores_df.columns, "label", apply_threshold(col("score")).alias("predicted")
    )
    return predictions_df.withColumn(
        "outcome", confusion_outcome(col("label"), col("predicted"))
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's score distribution to help detect near-constant predictions.

    Returns one row per run with five exact percentiles. Labels are not needed, so unknown employees are included.
    """
    quantiles_df = quantiles(_scores(spark, data_dir), "score", RUN_KEYS, PERCENTILES)
    return quantiles_df.withColumnRenamed("value_count", "score_count")


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles per run and split using sketches, which is cheaper than ranking every score."""
    quantiles_df = approximate_quantiles(
        _scores(spark, data_dir), "score", RUN_SPLIT_KEYS, PERCENTILES
    )
    return quantiles_df.withColumnRenamed("value_count", "score_count")


def score_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics at a threshold of 0.5.

    Returns one row per run and split with the confusion matrix counts, accuracy, precision, recall and F1.
    """
    return binary_metrics(_read_cases(spark, data_dir), RUN_SPLIT_KEYS)


def score_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test metrics by gender and by department to help detect bias."""
    attributes = ["gender", "department"]
    employees_df = (
        read_staff(spark, data_dir)
        .select(ID, col(LABEL).alias("label"), *attributes)
        .distinct()
    )
    cases_df = in_split(_scores(spark, data_dir), "test").join(employees_df, ID)
    segmented_df = melt(
        cases_df, attributes, "string", keep=[*RUN_KEYS, "label", "score"]
    )
    segmented_df = segmented_df.withColumnsRenamed(
        {"column_name": "attribute", "value": "segment"}
    )

    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    count = tp + fp + fn + tn
    segment_keys = [*RUN_KEYS, "attribute", "segment"]
    return binary_metrics(segmented_df, segment_keys).select(
        *segment_keys,
        count.alias("cases"),
        ((tp + fn) / count).alias("promoted_share"),
        ((tp + fp) / count).alias("predicted_share"),
        "precision",
        "recall",
        "f1",
    )


def score_batch_mean_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuning objective, batch-averaged F1, with each run's overall validation F1.

    `batch_f1` is averaged over batches of 64 in ID order, so batches with no positive labels lower it.
    """
    return batch_mean_f1(
        in_split(_read_cases(spark, data_dir), "val").drop("split_name"), RUN_KEYS, [ID]
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation F1 at every threshold from 10 to 89 percent."""
    return threshold_sweep(
        in_split(_read_cases(spark, data_dir), "val"), RUN_KEYS
    ).drop("tn")


def score_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best decision threshold and evaluate it on the test split.

    Returns one row per run. The threshold is selected on validation data only; the counts come from test data.
    """
    return best_threshold(_read_cases(spark, data_dir), RUN_KEYS)


def score_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve on the test split, with one `point` per distinct score.

    Runs with no positive test labels have no curve.
    """
    with _scaled_shuffle_partitions(spark, data_dir):
        return pr_curve(in_split(_read_cases(spark, data_dir), "test"), RUN_KEYS)


def score_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each run's `score_pr_curve` (PR AUC), a threshold-independent metric."""
    with _scaled_shuffle_partitions(spark, data_dir):
        return pr_auc(in_split(_read_cases(spark, data_dir), "test"), RUN_KEYS)


def score_pr_area_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR AUC per run and split on a grid of 200 thresholds, as reported during training."""
    return pr_auc_binned(_read_cases(spark, data_dir), RUN_SPLIT_KEYS)


def score_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three losses on the predicted probabilities, per run and split.

    Cross-entropy weights all examples equally, weighted cross-entropy balances the two classes, and focal loss
    emphasises hard examples.
    """
    return binary_losses(_read_cases(spark, data_dir), RUN_SPLIT_KEYS)


def promotion_run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by validation F1 at their best threshold. Test metrics are reported but do not affect the ranking."""
    cases_df = materialize(_read_cases(spark, data_dir).drop(ID))
    with _scaled_shuffle_partitions(spark, data_dir):
        thresholds_df = materialize(
            best_threshold(cases_df, RUN_KEYS).withColumn("merit", F.round("val_f1", 9))
        )
        pr_auc_df = pr_auc(in_split(cases_df, "test"), RUN_KEYS)
    epochs_df = training_early_stopping(spark, data_dir).filter(col("phase") == "fit")
    return (
        with_row_number(thresholds_df, [desc("merit"), *RUN_KEYS])
        .join(pr_auc_df, RUN_KEYS, "left")
        .join(epochs_df, RUN_KEYS, "left")
        .select(
            *RUN_KEYS,
            "position",
            "threshold",
            "val_f1",
            "test_f1",
            "pr_area",
            "best_epoch",
        )
    )


def _scores(
    spark: SparkSession, data_dir: str, by: Sequence[str] = (*RUN_KEYS, ID)
) -> DataFrame:
    """Read and deduplicate non-missing scores, partitioning on `by` to target at most `SCORES_PER_TASK` per task."""
    scores_df = read_table(spark, data_dir, "promotion_scores")
    return (
        drop_missing(scores_df, ["score"])
        .repartition(_score_partition_count(scores_df), *by)
        .distinct()
    )


def _score_partition_count(scores_df: DataFrame) -> int:
    return max(
        compute_partition_count(scores_df),
        math.ceil(scores_df.count() / SCORES_PER_TASK),
    )


@contextmanager
def _scaled_shuffle_partitions(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the number of logged scores.

    Ranking uses one range per shuffle partition, so rankings started in this context get more ranges as the
    data grows, instead of larger ones.
    """
    scores_df = read_table(spark, data_dir, "promotion_scores")
    with ExitStack() as stack:
        if (
            num_partitions := _score_partition_count(scores_df)
        ) > compute_partition_count(scores_df):
            stack.enter_context(
                session_setting(
                    spark, "spark.sql.shuffle.partitions", str(num_partitions)
                )
            )
            # AQE would otherwise coalesce the partitions based on their compressed size.
            stack.enter_context(
                session_setting(
                    spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
                )
            )
        yield


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled scores. A single shuffle of the scores by employee ID serves both deduplication and the join."""
    scores_df = _scores(spark, data_dir, [ID])
    labels_df = read_staff(spark, data_dir).groupBy(ID).agg(F.max(LABEL).alias(LABEL))
    return attach_labels(scores_df, labels_df, ID, LABEL)
