"""Evaluation of the class probability vectors logged by image runs.

A valid case is a vector with no nulls or NaNs and an entry for its label. Duplicate rows are counted once.
Each vector is reduced to the required scalar values before deduplication, so the vectors themselves are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from classmill.functions.decisions import categorical_cross_entropy, top_class
from classmill.functions.numeric import is_complete
from classmill.operators.class_metrics import (
    classification_report,
    confusion_matrix,
    mean_losses,
)
from classmill.operators.relational import decode_labels
from classmill.sources.tables import read_table

RUN_KEYS = ["run_id"]
EXAMPLE_KEYS = ["run_id", "example_id"]


def class_top_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's top-1 class, class name and confidence, or nulls if its vector is invalid."""
    scores_df = read_table(spark, data_dir, "class_scores").withColumns(
        top_class(col("probs"))
    )
    predictions_df = scores_df.select(
        *EXAMPLE_KEYS, "task", "predicted", "confidence"
    ).distinct()
    decoded_df = decode_labels(
        predictions_df,
        read_table(spark, data_dir, "class_names"),
        col("task"),
        "predicted",
    )
    return decoded_df.select(*EXAMPLE_KEYS, "predicted", "class_name", "confidence")


def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full confusion matrix over the classes in its labels or predictions."""
    return confusion_matrix(_read_predictions(spark, data_dir), RUN_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, plus accuracy and macro and weighted averages."""
    return classification_report(_read_predictions(spark, data_dir), RUN_KEYS)


def class_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cross-entropy, both unweighted and with balanced class weights."""
    loss = categorical_cross_entropy(col("label"), col("probs")).alias("loss")
    return mean_losses(_read_cases(spark, data_dir, loss), RUN_KEYS, col("loss"))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_cases(
        spark, data_dir, top_class(col("probs"))["predicted"].alias("predicted")
    )


def _read_cases(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    is_valid = is_complete(col("probs")) & get("probs", "label").isNotNull()
    return (
        read_table(spark, data_dir, "class_scores")
        .filter(is_valid)
        .select(*EXAMPLE_KEYS, "label", value)
        .distinct()
    )
