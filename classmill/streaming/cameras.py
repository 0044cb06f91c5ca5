"""Streaming jobs for camera frames.

A frame is valid if its height and width are positive and match its RGBA byte length. Frames are ordered by
capture time, with ties broken by frame id; arrival time is never used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from classmill.functions.decisions import apply_threshold, top_class
from classmill.operators.images import (
    PICTURE_COLUMNS,
    grayscale,
    normalize_pixels,
    pack_tensor,
    pixel_error_reason,
    resize_bilinear,
    nullify_invalid_pixels,
)
from classmill.operators.inputs import Pictures
from classmill.operators.ordering import max_row_per_key
from classmill.operators.relational import decode_labels
from classmill.operators.scoring import (
    OnnxModel,
    predict,
    predict_score,
    broadcast_model,
)
from classmill.plans.pictures.frames import PET_RESIZE_STEPS, CROP_SIZE
from classmill.sources.model_store import load_model
from classmill.sources.onnx_files import open_classifier
from classmill.sources.sinks import filter_valid_rows
from classmill.sources.tables import SCHEMAS, read_or_empty, read_table, stream_table
from classmill.streaming.repeats import deduplicate_stream, rows_at
from classmill.streaming.runner import FILES_PER_BATCH, run_stream
from classmill.streaming.sinks import (
    append_batch,
    quarantine_batch,
    read_upserted,
    replace_by_key,
    upsert,
)
from classmill.tasks import compute_partition_count
from classmill.workspace import (
    cached,
    materialize,
    resolve_output_folder,
    drop_scratch_tables,
)

PET_INPUT = Pictures([*PET_RESIZE_STEPS, grayscale(), normalize_pixels("unit")])
FLOWER_SIDE = 224
TICK_MICROSECONDS = 150_000
PET_PREDICTION_SCHEMA = "frame_id bigint, camera_id bigint, captured_at timestamp, score double, class_name string"
FLOWER_PREDICTION_SCHEMA = "frame_id bigint, camera_id bigint, predicted int, class_name string, confidence double"
LIVE_LABEL_SCHEMA = "camera_id bigint, frame_id bigint, captured_at timestamp, score double, class_name string"


def stream_latest_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the metadata of each camera's latest valid frame into `latest_frames`."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_latest_frame")
    frames = filter_valid_rows(_frames(spark, data_dir)).select(
        "camera_id", "frame_id", "app", "captured_at", "height", "width"
    )
    latest = max_row_per_key(frames, ["camera_id"], _capture_order())
    table_path = f"{out_dir}/latest_frames"

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        upsert(changes, table_path, replace_by_key("camera_id"), batch_id)

    run_stream(latest, write_batch, out_dir, every, "update")
    return read_upserted(spark, table_path, latest.schema, replace_by_key("camera_id"))


def stream_frame_shedding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest frame and skipped frame count per pet camera and 150 ms capture window into `ticks`."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_frame_shedding")
    frames = filter_valid_rows(_frames(spark, data_dir, "pets")).select(
        "camera_id", "frame_id", "captured_at"
    )
    captured_micros = unix_micros("captured_at")
    tick_start = timestamp_micros(
        captured_micros - pmod(captured_micros, lit(TICK_MICROSECONDS))
    ).alias("tick_start")
    ticks = (
        frames.dropDuplicates(["frame_id"])
        .groupBy("camera_id", tick_start)
        .agg(
            max_by("frame_id", _capture_order()).alias("frame_id"),
            (count("*") - 1).alias("skipped"),
        )
    )
    table_path = f"{out_dir}/ticks"
    merge_fn = replace_by_key("camera_id", "tick_start")

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        upsert(changes, table_path, merge_fn, batch_id)

    run_stream(ticks, write_batch, out_dir, every, "update")
    return read_upserted(spark, table_path, ticks.schema, merge_fn)


def stream_pet_classify_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model: str = "pets_net",
    store: str | None = None,
) -> DataFrame:
    """Classify each pet frame as cat or dog and append it once to `results`, or to `quarantine` if invalid."""
    network = broadcast_model(spark, load_model(spark, data_dir, model, store).network)

    def classify(frames: DataFrame) -> DataFrame:
        return _decode_pet_labels(predict_score(frames, network, PET_INPUT), data_dir)

    out_dir = resolve_output_folder(spark, out_dir, "stream_pet_classify_frames")
    return _score_deduplicated_frames(
        _frames(spark, data_dir, "pets"),
        classify,
        PET_PREDICTION_SCHEMA,
        out_dir,
        every,
    )


def stream_flower_on_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "flowers_net",
    store: str | None = None,
    onnx: bool = False,
    onnx_file: str | None = None,
    output: str = "probs",
    side: int = FLOWER_SIDE,
) -> DataFrame:
    """Classify the flower frames that users have requested since the last run, then stop.

    Appends each prediction once to `results`; invalid requested frames go to `quarantine`. The stored `model` runs
    from its layers or, if `onnx` is set, from its ONNX file. `onnx_file` overrides it with a standalone classifier
    whose `output` holds the class probabilities for `side` x `side` images.
    """
    classifier = open_classifier(
        spark, data_dir, model, store, onnx, onnx_file, output, side
    )
    side = classifier.side or side if isinstance(classifier, OnnxModel) else side
    network = broadcast_model(spark, classifier)
    inputs = Pictures([pack_tensor(crop=CROP_SIZE), resize_bilinear(side, side)])

    def classify(frames: DataFrame) -> DataFrame:
        predictions = predict(frames, network, probs=inputs).withColumns(
            top_class(col("probs"))
        )
        return decode_labels(
            predictions,
            read_table(frames.sparkSession, data_dir, "class_names"),
            "flowers",
            "predicted",
        )

    requested = _frames(spark, data_dir, "flowers").filter("requested")
    out_dir = resolve_output_folder(spark, out_dir, "stream_flower_on_demand")
    return _score_deduplicated_frames(
        requested, classify, FLOWER_PREDICTION_SCHEMA, out_dir, every=None
    )


def stream_flower_on_demand_onnx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    onnx_file: str | None = None,
) -> DataFrame:
    """Run `stream_flower_on_demand` with ONNX (faster, single precision). Defaults to the `flowers_net` ONNX file."""
    return stream_flower_on_demand(
        spark, data_dir, out_dir, onnx=True, onnx_file=onnx_file
    )


def stream_pet_live_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model: str = "pets_net",
    store: str | None = None,
) -> DataFrame:
    """Upsert the cat or dog prediction for each pet camera's latest valid frame into `labels`.

    Each batch scores at most one frame per camera, and only if it is newer than the currently labeled
    frame. Invalid frames are counted per batch, camera and reason in `skipped`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_pet_live_label")
    table_path = f"{out_dir}/labels"
    schema = StructType.fromDDL(LIVE_LABEL_SCHEMA)
    network = broadcast_model(spark, load_model(spark, data_dir, model, store).network)

    def write_batch(frames: DataFrame, batch_id: int) -> None:
        skipped = frames.filter(col("reason").isNotNull()).groupBy(
            "camera_id", "reason"
        )
        append_batch(
            skipped.agg(count_distinct("frame_id").alias("frames")),
            f"{out_dir}/skipped",
            batch_id,
        )

        valid = filter_valid_rows(frames).select(
            "camera_id", "frame_id", "captured_at", *PICTURE_COLUMNS
        )
        current = read_upserted(
            frames.sparkSession,
            table_path,
            schema,
            replace_by_key("camera_id"),
            before_batch=batch_id,
        )
        latest = max_row_per_key(
            valid.drop(*PICTURE_COLUMNS), ["camera_id"], _capture_order()
        )
        latest = latest.join(
            current.select("camera_id", _capture_order().alias("shown")),
            "camera_id",
            "left",
        )
        newer_ids = materialize(
            latest.filter(
                col("shown").isNull() | (_capture_order() > col("shown"))
            ).select("frame_id")
        )
        to_score = valid.join(newer_ids, "frame_id", "left_semi").repartition(
            compute_partition_count(valid), "frame_id"
        )
        labels = _decode_pet_labels(
            predict_score(to_score.dropDuplicates(["frame_id"]), network, PET_INPUT),
            data_dir,
        )
        upsert(labels, table_path, replace_by_key("camera_id"), batch_id)
        drop_scratch_tables(newer_ids)

    run_stream(_frames(spark, data_dir, "pets"), write_batch, out_dir, every)
    return read_upserted(spark, table_path, schema, replace_by_key("camera_id"))


def _frames(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """Stream camera frames, optionally filtered by `app`, with `reason` set on invalid frames."""
    frames = stream_table(spark, data_dir, "camera_frames", FILES_PER_BATCH).withColumn(
        "reason", pixel_error_reason(4)
    )
    return frames.filter(col("app") == app) if app else frames


def _capture_order() -> Column:
    return struct("captured_at", "frame_id")


def _decode_pet_labels(scored: DataFrame, data_dir: str) -> DataFrame:
    predictions = scored.withColumn(
        "predicted", apply_threshold(col("score"), inclusive=True)
    )
    class_names = read_table(scored.sparkSession, data_dir, "class_names")
    return decode_labels(predictions, class_names, "pets", "predicted").drop(
        "predicted"
    )


def _score_deduplicated_frames(
    frames: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    schema: str,
    out_dir: str,
    every: str | None,
) -> DataFrame:
    """Score each frame once. Deduplication reads only ids, so duplicates' pixels are never shuffled or scored."""
    columns = StructType.fromDDL(schema).names

    def write_batch(addresses: DataFrame, batch_id: int) -> None:
        with rows_at(addresses, SCHEMAS["camera_frames"]) as new_frames:
            validated = new_frames.select(
                "frame_id",
                "camera_id",
                "captured_at",
                *PICTURE_COLUMNS,
                pixel_error_reason(4).alias("reason"),
            )
            with cached(
                classify(nullify_invalid_pixels(validated)).select(*columns, "reason")
            ) as predictions:
                valid = quarantine_batch(
                    predictions, out_dir, ["frame_id", "camera_id"], batch_id
                )
                append_batch(valid, f"{out_dir}/results", batch_id)

    run_stream(deduplicate_stream(frames, ["frame_id"]), write_batch, out_dir, every)
    return read_or_empty(frames.sparkSession, f"{out_dir}/results", schema)
