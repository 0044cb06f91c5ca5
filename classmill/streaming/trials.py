"""Streaming upserts of trial states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from classmill.operators.ordering import max_row_per_key
from classmill.sources.tables import stream_table
from classmill.sources.trial_files import (
    OUTCOME,
    TRIAL_KEY,
    validate_saves,
    outcome_columns,
    save_order,
    filter_by_attempts,
)
from classmill.streaming.runner import FILES_PER_BATCH, run_stream
from classmill.streaming.sinks import quarantine_batch, read_upserted, upsert
from classmill.workspace import cached, materialize, resolve_output_folder

STATE_COLUMNS = ["started_at", "saved_at", "save_id", "status", "score"]


def stream_trial_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid save of each trial in its search's latest attempt into `trials`.

    Any save from a newer attempt, even an invalid one, deletes the older attempt's trials. To stop late-arriving
    saves from restoring them, the table holds one marker row per search, with a null trial id, that records
    its latest attempt. Marker rows are excluded from the result. Invalid saves go to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_trial_upsert")
    saves = stream_table(spark, data_dir, "trial_files", FILES_PER_BATCH)
    validated = (
        validate_saves(saves, OUTCOME)
        .withColumns(outcome_columns())
        .select(*TRIAL_KEY, *STATE_COLUMNS, "reason", "body")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid = quarantine_batch(
                batch, out_dir, ["save_id", *TRIAL_KEY, "body"], batch_id
            ).drop("body")
            changes = valid.unionByName(
                _get_latest_attempts(batch), allowMissingColumns=True
            )
            upsert(
                max_row_per_key(changes, TRIAL_KEY, save_order()),
                f"{out_dir}/trials",
                _get_current_trials,
                batch_id,
            )

    run_stream(validated, write_batch, out_dir, every)
    trials = read_upserted(
        spark,
        f"{out_dir}/trials",
        validated.select(*TRIAL_KEY, *STATE_COLUMNS).schema,
        _get_current_trials,
    )
    return trials.filter(col("trial_id").isNotNull()).drop("saved_at")


def _get_latest_attempts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("search_name").agg(F.max("started_at").alias("started_at"))


def _get_current_trials(rows: DataFrame) -> DataFrame:
    """Return the latest row per trial, keeping only rows from each search's latest attempt."""
    return filter_by_attempts(
        max_row_per_key(rows, TRIAL_KEY, save_order()),
        materialize(_get_latest_attempts(rows)),
        rows,
    )
