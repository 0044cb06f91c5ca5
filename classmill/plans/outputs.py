"""Output writers shared by the training jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from classmill.kernels.learners import Learner
from classmill.operators.class_metrics import (
    classification_report,
    confusion_matrix,
    weighted_metrics,
)
from classmill.operators.scoring import Model
from classmill.sources.model_store import models_to_df, save_models
from classmill.sources.sinks import write_table
from classmill.sources.tables import create_small_df


def write_models(spark: SparkSession, out_dir: str, models: Sequence[Model]) -> None:
    """Save trained models to the `models` store."""
    save_models(models_to_df(spark, models), f"{out_dir}/models")


def write_training(
    spark: SparkSession,
    out_dir: str,
    models: Sequence[Model],
    phases: Mapping[str, Learner],
) -> None:
    """Save trained models to the `models` store and per-epoch metrics to `history`."""
    write_models(spark, out_dir, models)
    write_table(_build_history_table(spark, phases), f"{out_dir}/history")


def write_reports(predictions_df: DataFrame, out_dir: str) -> None:
    """Write the `confusion_matrix` and per-class `class_report` for held-out predictions."""
    write_table(confusion_matrix(predictions_df), f"{out_dir}/confusion_matrix")
    write_table(classification_report(predictions_df), f"{out_dir}/class_report")


def write_class_reports(predictions_df: DataFrame, out_dir: str) -> None:
    """Write accuracy and support-weighted metrics per split to `metrics`, along with the `write_reports` outputs."""
    write_table(weighted_metrics(predictions_df, ["split_name"]), f"{out_dir}/metrics")
    write_reports(predictions_df, out_dir)


def _build_history_table(
    spark: SparkSession, phases: Mapping[str, Learner]
) -> DataFrame:
    """Build a DataFrame of learner metrics with one row per `phase` and `epoch`."""
    epochs = [
        {"phase": phase, **metrics}
        for phase, learner in phases.items()
        for metrics in learner.history
    ]
    metrics = dict.fromkeys(
        name for epoch in epochs for name in epoch if name not in ("phase", "epoch")
    )
    schema = ", ".join(
        ["phase string", "epoch int", *[f"{name} double" for name in metrics]]
    )
    return create_small_df(spark, epochs, schema).coalesce(1)
