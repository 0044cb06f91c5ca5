"""Operators for DataFrames of images.

An image is stored in the columns `height`, `width` and `pixels`: bytes or floats in row-major,
channels-last order. Each function that returns a `PictureStep` defines one image transformation;
`transform_pictures` runs any number of them in a single shuffle-free stage, so intermediate images are
never serialised:

    transform_pictures(photos, [resize_bilinear(100, 100), grayscale(), normalize_pixels("unit")])
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, try_multiply, when

from classmill.functions.java import decode_image
from classmill.kernels import resampling
from classmill.operators.relational import evaluate_once
from classmill.tasks import Batches, map_batches, to_list_array

PICTURE_COLUMNS = ["height", "width", "pixels"]

# The luma weights of red, green and blue (ITU-R BT.601).
GRAY_WEIGHTS = (0.299, 0.587, 0.114)
# Divisor and offset that scale byte values to each range.
PIXEL_RANGES = {"unit": (255.0, 0.0), "symmetric": (127.5, -1.0), "raw": (1.0, 0.0)}

VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PictureStep:
    """An image transformation. `draws` derives each random parameter of `apply` from a uniform sample."""

    apply: Callable[..., np.ndarray]
    draws: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


def pixel_error_reason(channels: int) -> Column:
    """Validate a row's pixel bytes against its declared size and return an error code, or null if valid."""
    expected_length = try_multiply(
        col("height").cast("long") * col("width"), lit(channels)
    )
    return (
        when(col("pixels").isNull(), "no_pixels")
        .when((col("height") <= 0) | (col("width") <= 0), "empty_size")
        .when(~length("pixels").eqNullSafe(expected_length), "wrong_length")
    )


def nullify_invalid_pixels(validated_df: DataFrame) -> DataFrame:
    """Set `pixels` to null in rows with an error `reason`, so that image operators pass those rows through."""
    return validated_df.withColumn(
        "pixels", when(col("reason").isNull(), col("pixels"))
    )


def decode_images(
    df: DataFrame,
    content: Column | str,
    image_format: str,
    channels: int = 3,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Decode 'jpeg' or 'png' content into image columns with byte pixels. Invalid or truncated files yield null.

    Images are never skipped because of their size. One that is too large fails the job, with its `keys` in the error.
    """
    image = decode_image(
        df.sparkSession, content, image_format, channels, concat_ws(" ", *keys)
    )
    return evaluate_once(df, {"_picture": image}).select(*df.columns, "_picture.*")


def transform_pictures(
    df: DataFrame, steps: Sequence[PictureStep] = (), as_bytes: bool = False
) -> DataFrame:
    """Apply `steps` to every non-null image.

    `pixels` becomes a float array, or stays binary if `as_bytes` is set, which requires the steps to produce bytes.
    """

    def transform_partition(batches: Batches) -> Batches:
        for batch in batches:
            images, num_values = [], 0
            for rows_read, image in enumerate(read_pictures(batch, steps), start=1):
                images.append(image)
                num_values += 0 if image is None else image.size
                if num_values >= VALUES_PER_BATCH or rows_read == batch.num_rows:
                    yield _with_pictures(
                        batch[rows_read - len(images) : rows_read], images, as_bytes
                    )
                    images, num_values = [], 0

    schema = df.withColumn(
        "pixels", lit(None).cast("binary" if as_bytes else "array<float>")
    ).schema
    return map_batches(df, transform_partition, schema)


def read_pictures(
    batch: pa.RecordBatch, steps: Sequence[PictureStep]
) -> Iterator[np.ndarray | None]:
    """Yield each image in the batch after applying `steps`, or None where `pixels` is null."""
    random_params = {
        name: batch[name].to_pylist() for step in steps for name in step.draws
    }
    sizes = zip(batch["height"].to_pylist(), batch["width"].to_pylist())
    for row_index, (pixels, size) in enumerate(zip(batch["pixels"], sizes)):
        if not pixels.is_valid:
            yield None
            continue
        is_bytes = isinstance(pixels, pa.BinaryScalar)
        values = (
            np.frombuffer(pixels.as_buffer(), np.uint8)
            if is_bytes
            else pixels.values.to_numpy()
        )
        image = values.reshape(*size, -1)
        for step in steps:
            image = step.apply(
                image, **{name: random_params[name][row_index] for name in step.draws}
            )
        yield image


def normalize_pixels(mode: str) -> PictureStep:
    """Scale bytes to 0..1 ('unit') or -1..1 ('symmetric'), or leave them in 0..255 ('raw')."""
    divisor, offset = PIXEL_RANGES[mode]
    return PictureStep(lambda image: image / divisor + offset)


def resize_bilinear(height: int, width: int) -> PictureStep:
    """Resize with bilinear interpolation, without preserving the aspect ratio."""
    return PictureStep(lambda image: resampling.stretch(image, height, width))


def resize_hermite(height: int, width: int) -> PictureStep:
    """Resize RGBA bytes with the alpha-aware Hermite filter. The output is also bytes."""
    return PictureStep(lambda image: resampling.hermite(image, height, width))


def grayscale(channel_order: str = "rgb") -> PictureStep:
    """Convert the first three channels, in 'rgb' or 'bgr' order, to a single grayscale channel."""
    weights = np.array({"rgb": GRAY_WEIGHTS, "bgr": GRAY_WEIGHTS[::-1]}[channel_order])
    return PictureStep(
        lambda image: (image[..., :3].astype(np.float64) @ weights)[..., None]
    )


def pack_tensor(
    channels: Sequence[int] = (0, 1, 2), crop: int | None = None
) -> PictureStep:
    """Select the given channels and optionally crop to at most the top-left `crop` x `crop` pixels."""
    return PictureStep(lambda image: image[:crop, :crop, list(channels)])


def global_average_pool() -> PictureStep:
    """Reduce an image or feature map to one pixel holding the mean of each channel."""
    return PictureStep(
        lambda image: image.mean(axis=(0, 1), keepdims=True, dtype=np.float64)
    )


def _with_pictures(
    batch: pa.RecordBatch, images: list[np.ndarray | None], as_bytes: bool
) -> pa.RecordBatch:
    def build_column(
        get_value: Callable[[np.ndarray], object], data_type: pa.DataType
    ) -> pa.Array:
        return pa.array(
            [None if image is None else get_value(image) for image in images], data_type
        )

    def to_bytes(image: np.ndarray) -> bytes:
        return image.astype(np.uint8, casting="safe").tobytes()

    updated_cols = {
        "height": build_column(lambda image: image.shape[0], pa.int32()),
        "width": build_column(lambda image: image.shape[1], pa.int32()),
        "pixels": (
            build_column(to_bytes, pa.binary())
            if as_bytes
            else to_list_array(images, np.float32)
        ),
    }
    return pa.record_batch(
        {name: updated_cols.get(name, batch[name]) for name in batch.schema.names}
    )
