"""Reports on the current trials of each hyperparameter search.

A restarted search supersedes its previous attempt. Within the latest attempt, each trial is
represented by its latest save that contains a complete JSON object.

Every job reads the `trial_files` table, or the tuner's `<search>/trial_<id>/trial.json` files under `files_dir`.
Those files do not record the search's epoch limit, so jobs that need it take `max_epochs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.search_space import sample_trials
from classmill.operators.trials import best_trials, lineage, promote_trials, resume_plan
from classmill.sources.sinks import quarantine_invalid_rows
from classmill.sources.tables import read_table
from classmill.sources.trial_files import (
    OUTCOME,
    SETTING_TYPES,
    VALUES,
    validate_saves,
    flatten_trials,
    get_latest_attempts,
    extract_logged_metrics,
    get_latest_valid_saves,
    scan_trials,
    extract_search_spaces,
    summarize_searches,
    build_trial_table,
    write_trials,
)
from classmill.workspace import materialize, resolve_output_folder, drop_scratch_tables

MAX_EPOCHS = 30
BEST_TRIAL_METRICS = [
    "val_loss",
    "val_accuracy",
    "val_precision",
    "val_recall",
    "val_pr_auc",
]


def trial_store_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the current trials into the typed `trials` table and return it.

    Overwrites the stored trials of each search in the input, even if it now has none. Other stored searches are
    unchanged. Saves whose body cannot be parsed are written to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "trial_store_load")
    saves = _read_trial_files(spark, data_dir, files_dir)
    validated = materialize(validate_saves(saves, OUTCOME, VALUES))
    quarantine_invalid_rows(validated, out_dir, saves.columns)
    attempts = materialize(get_latest_attempts(validated))
    trials = flatten_trials(get_latest_valid_saves(validated, attempts, validated))
    stored_trials = write_trials(
        trials.drop("max_epochs"), f"{out_dir}/trials", searches=attempts
    )
    drop_scratch_tables(validated, attempts)
    return stored_trials


def search_folder_report(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Summarize each search: trial file counts by state, including corrupt files, and best-trial validation metrics."""
    return summarize_searches(
        _read_trial_files(spark, data_dir, files_dir), BEST_TRIAL_METRICS
    )


def trial_metrics(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return the last observation of each metric per trial, with its logged optimization direction."""
    return extract_logged_metrics(_read_trial_files(spark, data_dir, files_dir))


def trial_best_per_search(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return each search's best completed trial and its hyperparameters, breaking ties by the smallest trial ID."""
    best = best_trials(build_trial_table(_read_trial_files(spark, data_dir, files_dir)))
    return best.select("search_name", "candidates", "trial_id", "score", *SETTING_TYPES)


def trial_round_promotions(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Rank the completed trials in each successive-halving round and decide which advance to the next."""
    return promote_trials(
        build_trial_table(_read_trial_files(spark, data_dir, files_dir, max_epochs))
    )


def trial_lineage(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Trace each trial back to its root trial, reporting the epochs spent and the initial score."""
    return lineage(build_trial_table(_read_trial_files(spark, data_dir, files_dir)))


def search_resume_plan(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Count the remaining trials of an interrupted search, per bracket and successive-halving round.

    Completed and failed trials count as finished. Trials that were still running must be restarted.
    """
    saves = _read_trial_files(spark, data_dir, files_dir, max_epochs)
    return resume_plan(get_latest_attempts(saves), build_trial_table(saves))


def search_sample_configurations(
    spark: SparkSession, data_dir: str, draws: int = 62, files_dir: str | None = None
) -> DataFrame:
    """Sample new distinct configurations from each search space. 62 draws start all brackets of a 30-epoch search."""
    return sample_trials(
        extract_search_spaces(_read_trial_files(spark, data_dir, files_dir)), draws
    )


def _read_trial_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    return (
        scan_trials(spark, files_dir, max_epochs)
        if files_dir
        else read_table(spark, data_dir, "trial_files")
    )
