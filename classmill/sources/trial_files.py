"""Read and parse a hyperparameter tuner's JSON trial files.

The input holds every saved version ("save") of every trial. A restarted search has multiple attempts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    left,
    lit,
    md5,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    timestamp_seconds,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from classmill.functions.numeric import present
from classmill.operators.ordering import max_row_per_key
from classmill.operators.relational import salted_left_join, evaluate_once
from classmill.sources.folders import read_files
from classmill.sources.sinks import overwrite_partitions
from classmill.sources.tables import read_or_empty
from classmill.workspace import exists, materialize

# Schema fragments of a trial file, declared separately so that a job parses only the fields it needs.
OUTCOME = "status: string, score: string, best_step: string"
VALUES = "hyperparameters: struct<values: map<string, string>>"
SPACE = """
    hyperparameters: struct<space: array<struct<
        class_name: string,
        config: struct<name: string, min_value: double, max_value: double, step: double, sampling: string,
                       values: array<string>>>>>"""
METRICS = """
    metrics: struct<metrics: map<string, struct<
        direction: string, observations: array<struct<value: array<double>, step: int>>>>>"""

# Column name -> key in a trial's hyperparameter values, for the tuner's scheduling metadata.
SCHEDULE_KEYS = {
    "bracket": "tuner/bracket",
    "round_index": "tuner/round",
    "initial_epoch": "tuner/initial_epoch",
    "final_epoch": "tuner/epochs",
}
SETTING_TYPES = {
    "n_layers": "int",
    "units_layer_1": "int",
    "units_layer_2": "int",
    "l2_layer_1": "double",
    "l2_layer_2": "double",
    "dropout_layer_1": "double",
    "dropout_layer_2": "double",
    "lr": "double",
    "optimizer": "string",
}

TRIAL_KEY = ["search_name", "trial_id"]
TRIAL_PATH = r"(?s)\A(.+)/trial_([^/]*)/trial\.json\z"


def scan_trials(spark: SparkSession, root: str, max_epochs: int) -> DataFrame:
    """Read `<root>/<search>/trial_<id>/trial.json` as saves, including empty files and ignoring other paths.

    Each search directory holds a single attempt, with one save per trial.
    """
    return (
        read_files(spark, root, "trial.json")
        .filter(col("path").rlike(TRIAL_PATH))
        .select(
            xxhash64("path").alias("save_id"),
            regexp_extract("path", TRIAL_PATH, 1).alias("search_name"),
            timestamp_seconds(lit(0)).alias("started_at"),
            lit(max_epochs).alias("max_epochs"),
            regexp_extract("path", TRIAL_PATH, 2).alias("trial_id"),
            timestamp_seconds(lit(0)).alias("saved_at"),
            col("content").cast("string").alias("body"),
        )
    )


def parse_saves(saves: DataFrame, *parts: str) -> DataFrame:
    """Parse `body` into a `trial` struct using the schema fragments in `parts`.

    `trial` is null unless the body is exactly one complete JSON object.
    """
    # Spark ignores anything after the first JSON value. Wrap the body in an array to detect trailing content.
    wrapped_body = concat(lit("["), col("body"), lit(", null]"))
    parsed_array = from_json(
        wrapped_body,
        f"array<struct<{', '.join(parts)}>>",
        {"allowSingleQuotes": "false"},
    )
    single_object = when(size("trial") == 2, get("trial", 0))
    return evaluate_once(saves, {"trial": parsed_array}).withColumn(
        "trial", single_object
    )


def validate_saves(saves: DataFrame, *parts: str) -> DataFrame:
    """Run `parse_saves` and add a rejection `reason` to invalid saves. Only invalid saves keep their `body`."""
    is_invalid = col("trial").isNull()
    reason = when(col("body").isNull(), "no_body").when(is_invalid, "broken_body")
    return parse_saves(saves, *parts).withColumns(
        {"reason": reason, "body": when(is_invalid, col("body"))}
    )


def get_latest_attempts(saves: DataFrame) -> DataFrame:
    """Return `started_at` and `max_epochs` of each search's latest attempt. Invalid saves are also considered."""
    attempts = saves.select("search_name", "started_at", "max_epochs")
    return max_row_per_key(
        attempts, ["search_name"], struct("started_at", "max_epochs")
    )


def save_order() -> Column:
    """Return the sort key that orders a trial's saves from oldest to newest."""
    return struct("started_at", "saved_at", "save_id")


def get_current_trials(saves: DataFrame, *parts: str) -> DataFrame:
    """Return the latest valid save of each trial in its search's latest attempt, parsed with `parse_saves`."""
    return get_latest_valid_saves(
        parse_saves(saves, *parts), materialize(get_latest_attempts(saves)), saves
    )


def get_latest_valid_saves(
    parsed_saves: DataFrame, attempts: DataFrame, saves: DataFrame
) -> DataFrame:
    """Return each trial's latest valid row in `parsed_saves`, if it belongs to its search's attempt in `attempts`."""
    latest_saves = max_row_per_key(
        parsed_saves.drop("body"),
        TRIAL_KEY,
        when(col("trial").isNotNull(), save_order()),
    )
    return filter_by_attempts(latest_saves, attempts, saves)


def filter_by_attempts(
    trials: DataFrame, attempts: DataFrame, saves: DataFrame
) -> DataFrame:
    """Keep the trials that belong to `attempts`. Searches with many rows in `saves` are salted to avoid join skew."""
    attempt_starts = attempts.select("search_name", col("started_at").alias("_attempt"))
    joined_df = salted_left_join(
        trials, attempt_starts, "search_name", ["trial_id"], counted_on=saves
    )
    return joined_df.filter(col("started_at") == col("_attempt")).drop("_attempt")


def summarize_searches(saves: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Summarize each search's latest attempt: counts by status, and the best completed trial with its last `metrics`.

    Each trial is represented by its latest save, even if that save is invalid. All attempts are aggregated before the
    latest is selected, which avoids a join.
    """

    def get_last_value(metric: str) -> Column:
        observations = col("trial.metrics.metrics")[metric].observations
        return get(try_element_at(observations, lit(-1)).value, 0).alias(metric)

    parsed_saves = parse_saves(saves, OUTCOME, METRICS).withColumns(
        {"broken": col("trial").isNull(), **outcome_columns()}
    )
    columns = [
        *TRIAL_KEY,
        "started_at",
        "saved_at",
        "save_id",
        "broken",
        "status",
        "score",
    ]
    latest_saves = max_row_per_key(
        parsed_saves.select(*columns, *map(get_last_value, metrics)),
        TRIAL_KEY,
        save_order(),
    )
    is_candidate = (col("status") == "COMPLETED") & col("score").isNotNull()
    trial_result = struct(col("trial_id").alias("best_trial_id"), "score", *metrics)
    attempts = latest_saves.groupBy("search_name", "started_at").agg(
        count("*").alias("trials"),
        count_if("broken").alias("broken"),
        *[
            count_if(col("status") == status.upper()).alias(status)
            for status in ("completed", "running", "failed")
        ],
        min_by(
            trial_result, when(is_candidate, struct(-col("score"), "trial_id"))
        ).alias("best"),
    )
    latest_attempts = max_row_per_key(attempts, ["search_name"], col("started_at"))
    return latest_attempts.select("*", "best.*").drop("started_at", "best")


def outcome_columns() -> dict[str, Column]:
    """Return the `status`, `score` and `best_step` expressions for a trial parsed with `OUTCOME`."""
    return {
        "status": col("trial.status"),
        "score": present(_cast_json_value(col("trial.score"), "double")),
        "best_step": _cast_json_value(col("trial.best_step"), "int"),
    }


def build_trial_table(saves: DataFrame) -> DataFrame:
    """Return the current trials as flat, typed rows."""
    return flatten_trials(get_current_trials(saves, OUTCOME, VALUES))


def flatten_trials(
    parsed_saves: DataFrame, settings: Mapping[str, str] = SETTING_TYPES
) -> DataFrame:
    """Flatten saves parsed with `OUTCOME` and `VALUES` into outcome, schedule, parent trial and `settings` columns."""
    values = col("trial.hyperparameters.values")
    columns = {
        **outcome_columns(),
        **{
            name: _cast_json_value(values[key], "int")
            for name, key in SCHEDULE_KEYS.items()
        },
        "parent_trial_id": values["tuner/trial_id"],
        **{
            name: _cast_json_value(values[name], dtype)
            for name, dtype in settings.items()
        },
    }
    return parsed_saves.withColumns(columns).select(*TRIAL_KEY, "max_epochs", *columns)


def extract_logged_metrics(saves: DataFrame) -> DataFrame:
    """Return one row per current trial and logged `metric`, with its last observation."""
    entries = explode("trial.metrics.metrics").alias("metric", "log")
    last = try_element_at("log.observations", lit(-1))
    return (
        get_current_trials(saves, METRICS)
        .select(*TRIAL_KEY, entries)
        .select(
            *TRIAL_KEY,
            "metric",
            "log.direction",
            last.step.alias("step"),
            get(last.value, 0).alias("observed"),
        )
    )


def extract_search_spaces(saves: DataFrame) -> DataFrame:
    """Return each search's `space` from its current trial with the highest ID, in the format `sample_trials` expects."""
    spaces = get_current_trials(saves, SPACE).select(
        *TRIAL_KEY, "trial.hyperparameters.space"
    )

    def flatten_entry(entry: Column) -> Column:
        config_fields = ("min_value", "max_value", "step", "sampling", "values")
        return struct(
            entry.config["name"].alias("parameter"),
            entry.class_name.alias("kind"),
            *[entry.config[name].alias(name) for name in config_fields],
        )

    latest_spaces = max_row_per_key(spaces, ["search_name"], col("trial_id"))
    return latest_spaces.select(
        "search_name", transform("space", flatten_entry).alias("space")
    )


def search_folder(search_name: Column) -> Column:
    """Convert an arbitrary search name to a folder name that is safe on any file system."""
    slug = left(regexp_replace(search_name, "[^A-Za-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, md5(search_name))


def write_trials(
    trials: DataFrame,
    path: str,
    overwrite: bool = True,
    searches: DataFrame | None = None,
) -> DataFrame:
    """Write trials partitioned by search, overwriting or appending to only those partitions, and return the store.

    Every `search_name` in `searches` is overwritten even if it now has no trials. Dynamic partition overwrite only
    replaces partitions that receive rows, so such a search gets a tombstone row with a null `trial_id`, which is
    filtered out on read.
    """
    if searches is not None and exists(trials.sparkSession, path):
        stored_searches = read_or_empty(
            trials.sparkSession, path, "search_name string"
        ).distinct()
        tombstones = stored_searches.intersect(searches.select("search_name")).subtract(
            trials.select("search_name").distinct()
        )
        trials = trials.unionByName(materialize(tombstones), allowMissingColumns=True)
    output_df = trials.withColumn("search", search_folder(col("search_name"))).hint(
        "rebalance", "search"
    )
    if overwrite:
        overwrite_partitions(output_df, path, ["search"])
    else:
        output_df.write.mode("append").partitionBy("search").parquet(path)
    return _read_stored_trials(trials.sparkSession, path, output_df.schema).drop(
        "search"
    )


def read_trials(
    spark: SparkSession, path: str, search_name: str, schema: str
) -> DataFrame:
    """Read the stored trials of one search, scanning only its partition."""
    stored_trials = _read_stored_trials(spark, path, f"{schema}, search string")
    return stored_trials.filter(col("search") == search_folder(lit(search_name))).drop(
        "search"
    )


def _read_stored_trials(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    return read_or_empty(spark, path, schema).filter(col("trial_id").isNotNull())


def _cast_json_value(text: Column, kind: str) -> Column:
    """Cast a JSON value to `kind`. Numbers are cast via double because JSON may encode an integer as 2 or 2.0."""
    return text if kind == "string" else text.try_cast("double").try_cast(kind)
