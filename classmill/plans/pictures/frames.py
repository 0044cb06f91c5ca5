"""Camera frame preprocessing. A frame is valid if its height and width are positive and match its RGBA byte length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.operators.images import (
    PICTURE_COLUMNS,
    normalize_pixels,
    pack_tensor,
    pixel_error_reason,
    resize_hermite,
    transform_pictures,
)
from classmill.operators.relational import deduplicate_scan
from classmill.plans.pictures.pets import SIDE
from classmill.sources.tables import read_table
from classmill.tasks import repartition_small_scan

# The camera apps crop frames to at most this height and width in pixels, starting from the top-left corner.
CROP_SIZE = 400
PET_RESIZE_STEPS = [
    pack_tensor(channels=(0, 1, 2, 3), crop=CROP_SIZE),
    resize_hermite(SIDE, SIDE),
]


def frame_resize_hermite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop and resize each valid pet frame to the 100x100 RGBA bytes used as input for live scoring."""
    frames = _read_valid_frames(spark, data_dir, "pets")
    return transform_pictures(frames, PET_RESIZE_STEPS, as_bytes=True).select(
        "frame_id", "pixels"
    )


def frame_pack_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid flower frame to a cropped RGB tensor in [-1, 1], for networks that expect that range."""
    steps = [pack_tensor(crop=CROP_SIZE), normalize_pixels("symmetric")]
    return transform_pictures(
        _read_valid_frames(spark, data_dir, "flowers"), steps
    ).withColumnRenamed("pixels", "tensor")


def _read_valid_frames(spark: SparkSession, data_dir: str, app: str) -> DataFrame:
    frames = deduplicate_scan(
        read_table(spark, data_dir, "camera_frames").filter(col("app") == app),
        ["frame_id"],
    )
    return repartition_small_scan(
        frames.filter(pixel_error_reason(4).isNull()).select(
            "frame_id", *PICTURE_COLUMNS
        ),
        "frame_id",
    )
