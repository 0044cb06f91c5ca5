"""Learning curves of logged training runs. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from classmill.operators.history import early_stopping, training_history
from classmill.sources.tables import read_table

PHASE_KEYS = ["run_id", "phase"]


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss, accuracy and F1 per run, phase and epoch, ready to plot."""
    runs_df = read_table(spark, data_dir, "training_runs").dropDuplicates(PHASE_KEYS)
    return training_history(runs_df, PHASE_KEYS, ["loss", "accuracy", "f1"])


def training_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on the logged curves to find how many epochs each run and phase needed.

    Patience is five epochs, and `best_epoch` is the epoch to keep. Promotion runs monitor validation F1;
    all other runs monitor validation loss.
    """
    monitors_f1 = col("task") == "promotion"
    monitored_metric = when(monitors_f1, col("val_f1")).otherwise(col("val_loss"))
    runs_df = read_table(spark, data_dir, "training_runs").filter(
        size(monitored_metric) > 0
    )
    monitor = when(monitors_f1, "val_f1").otherwise("val_loss").alias("monitor")
    stopping_df = early_stopping(
        runs_df, monitored_metric, higher_is_better=monitors_f1
    )
    return stopping_df.select(
        *PHASE_KEYS, monitor, "stopped", "stop_epoch", "best_epoch", "best_value"
    ).distinct()
