"""Streaming jobs for the promotion models: feature preparation, scoring of new exports, and running metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, struct

from classmill.functions.decisions import (
    apply_threshold,
    binary_cross_entropy,
    confusion_counts,
    confusion_measures,
)
from classmill.operators.binary_metrics import OUTCOME_COLUMNS
from classmill.operators.features import prepare_features
from classmill.operators.pipelines import FittedFeatures
from classmill.operators.relational import drop_missing
from classmill.operators.sampling import in_split
from classmill.operators.scoring import predict_score, broadcast_model
from classmill.plans.staff.exports import validate_staff_lines
from classmill.plans.staff.features import FOUR_FEATURES, RAW_INPUTS, SIX_FEATURES
from classmill.plans.staff.table import (
    ID,
    LABEL,
    deduplicate_staff,
    read_staff,
    split_staff,
)
from classmill.sources.csv_exports import stream_exports
from classmill.sources.feature_store import (
    get_features_path,
    load_features,
    find_latest_features_path,
    save_features,
)
from classmill.sources.model_store import load_model
from classmill.sources.tables import (
    SCHEMAS,
    read_or_empty,
    create_small_df,
    stream_table,
)
from classmill.streaming.runner import FILES_PER_BATCH, run_stream
from classmill.streaming.sinks import (
    append_batch,
    quarantine_batch,
    read_upserted,
    replace_by_key,
    upsert,
)
from classmill.workspace import cached, resolve_output_folder

FEATURE_SETS = {"six": SIX_FEATURES, "four": FOUR_FEATURES}


def stream_apply_saved_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Apply both feature pipelines to the valid lines of incoming CSV exports.

    The first run fits the pipelines on the training split and saves them as `recipes/six` and `recipes/four`. The
    stream only applies the saved pipelines, so later runs do not need the staff table. Appends each file's valid lines
    once to `features`, and its rejected lines to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_apply_saved_features")
    if unsaved := [
        name
        for name in FEATURE_SETS
        if not find_latest_features_path(spark, f"{out_dir}/recipes/{name}")
    ]:
        train = in_split(split_staff(read_staff(spark, data_dir), RAW_INPUTS), "train")
        for name in unsaved:
            save_features(
                spark,
                prepare_features(train, FEATURE_SETS[name].recipe),
                f"{out_dir}/recipes/{name}",
            )
    pipelines = {
        name: load_features(spark, f"{out_dir}/recipes/{name}") for name in FEATURE_SETS
    }

    def apply_pipelines(lines: DataFrame) -> DataFrame:
        """Apply each pipeline to the raw inputs, adding only the feature columns that are not already present."""
        features = lines.select("path", ID, struct(RAW_INPUTS).alias("raw"))
        for name, pipeline in pipelines.items():
            raw = features.select(struct("*").alias("done"), "raw.*")
            features = pipeline(raw).select(
                "done.*",
                *[
                    column
                    for column in FEATURE_SETS[name].columns
                    if column not in features.columns
                ],
            )
        return features.drop("raw")

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with cached(validate_staff_lines(files)) as lines:
            valid = quarantine_batch(lines, out_dir, ["path", "line"], batch_id)
            append_batch(apply_pipelines(valid), f"{out_dir}/features", batch_id)

    run_stream(
        _read_export_stream(spark, data_dir, files_dir), write_batch, out_dir, every
    )
    schema = apply_pipelines(
        create_small_df(spark, [], f"path string, {SCHEMAS['employees']}")
    ).schema
    return read_or_empty(spark, f"{out_dir}/features", schema)


def stream_score_employee_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_dir: str | None = None,
    model: str = "promotion_a",
    trained_dir: str | None = None,
) -> DataFrame:
    """Score the valid lines of CSV exports as they arrive in `employee_files`, or in the folder `files_dir`.

    Appends each file's valid lines once to `scores`, and its rejected lines to `quarantine`. If `trained_dir`
    (a training job's output folder) is set, `model` and the fitted feature pipeline are loaded from it.
    This job does no fitting.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_score_employee_files")
    stored_model = load_model(
        spark, data_dir, model, f"{trained_dir}/models" if trained_dir else None
    )
    pipeline = (
        load_features(spark, get_features_path(trained_dir, model))
        if trained_dir
        else FittedFeatures([])
    )
    network = broadcast_model(spark, stored_model.network)

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with cached(validate_staff_lines(files)) as lines:
            valid = pipeline(
                quarantine_batch(lines, out_dir, ["path", "line"], batch_id)
            )
            scores = predict_score(
                valid.select("path", ID, stored_model.input_vector().alias("features")),
                network,
            )
            append_batch(
                scores.withColumn("predicted", apply_threshold(col("score"))),
                f"{out_dir}/scores",
                batch_id,
            )

    run_stream(
        _read_export_stream(spark, data_dir, files_dir), write_batch, out_dir, every
    )
    return read_or_empty(
        spark,
        f"{out_dir}/scores",
        "path string, employee_id bigint, score double, predicted int",
    )


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each run's cumulative confusion counts, F1 and cross-entropy into `metrics`.

    Missing scores and scores for unknown employees are excluded. Labels come from the staff
    table as of job start.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_running_metrics")
    scores = stream_table(spark, data_dir, "promotion_scores", FILES_PER_BATCH).select(
        "run_id", ID, "score"
    )
    labels = deduplicate_staff(read_staff(spark, data_dir), [LABEL])
    label, score = col(LABEL), col("score")
    metrics = (
        drop_missing(scores, ["score"])
        .dropDuplicates(["run_id", ID])
        .join(labels, ID)
        .groupBy("run_id")
        .agg(
            *confusion_counts(label, apply_threshold(score)),
            avg(binary_cross_entropy(label, score)).alias("loss"),
        )
        .select(
            "run_id",
            *OUTCOME_COLUMNS,
            confusion_measures()["f1"].alias("f1"),
            col("loss").alias("cross_entropy"),
        )
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        upsert(changes, f"{out_dir}/metrics", replace_by_key("run_id"), batch_id)

    run_stream(metrics, write_batch, out_dir, every, "update")
    return read_upserted(
        spark, f"{out_dir}/metrics", metrics.schema, replace_by_key("run_id")
    )


def _read_export_stream(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    if files_dir:
        return stream_exports(spark, files_dir, FILES_PER_BATCH)
    return stream_table(spark, data_dir, "employee_files", FILES_PER_BATCH)
