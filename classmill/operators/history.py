"""Operators for learning curves, stored as rows with a `first_epoch` and one array of values per metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from classmill.functions.numeric import number, present


def training_history(
    runs: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Zip the `<metric>` and `val_<metric>` arrays and explode them into one row per run, metric and epoch."""
    curves = [
        struct(
            lit(metric).alias("metric"),
            _clean_curve(metric).alias("train_value"),
            _clean_curve(f"val_{metric}").alias("val_value"),
        )
        for metric in metrics
    ]
    per_metric = runs.select(*keys, "first_epoch", inline(array(curves)))
    per_metric = per_metric.withColumn(
        "curve_max", array_max(concat("train_value", "val_value"))
    )
    epochs = per_metric.select(
        "*", posexplode(arrays_zip("train_value", "val_value")).alias("place", "both")
    )
    epoch = (col("first_epoch") + col("place")).alias("epoch")
    return epochs.select(*keys, "metric", epoch, "both.*", "curve_max")


def early_stopping(
    runs: DataFrame, metric_values: Column, higher_is_better: Column, patience: int = 5
) -> DataFrame:
    """Add each run's early stopping result: `stopped`, `stop_epoch`, `best_epoch` and `best_value`.

    A run stops after `patience` consecutive epochs without strict improvement; a missing value never
    counts as an improvement. Each array is aggregated within its row, so no shuffle is needed.
    """

    def make_state(epochs_seen: Column, wait_count: Column, best: Column) -> Column:
        return struct(
            epochs_seen.alias("seen"), wait_count.alias("waited"), best.alias("best")
        )

    def update_state(acc: Column, x: Column) -> Column:
        value = present(x)
        is_improvement = when(higher_is_better, value > acc.best).otherwise(
            value < acc.best
        )
        return (
            when(acc.waited >= patience, acc)
            .when(
                coalesce(is_improvement, value.isNotNull()),
                make_state(acc.seen + 1, lit(0), value),
            )
            .otherwise(make_state(acc.seen + 1, acc.waited + 1, acc.best))
        )

    state_df = runs.withColumn(
        "_end",
        aggregate(
            metric_values, make_state(lit(0), lit(0), number(None)), update_state
        ),
    )
    final_state = col("_end")
    stop_epoch = col("first_epoch") + final_state.seen - 1
    return state_df.withColumns(
        {
            "stopped": final_state.waited >= patience,
            "stop_epoch": stop_epoch,
            "best_epoch": when(
                final_state.best.isNotNull(), stop_epoch - final_state.waited
            ),
            "best_value": final_state.best,
        }
    ).drop("_end")


def _clean_curve(curve_col: str) -> Column:
    return transform(coalesce(curve_col, array()), lambda value: present(value))
