"""Random image augmentation.

The random parameters are columns derived from each row's key, so they can be inspected and task retries
produce the same variants.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence

from classmill.functions.draws import SEED, uniform
from classmill.kernels.resampling import warp
from classmill.operators.images import PictureStep, transform_pictures


def augment(
    df: DataFrame,
    keys: Sequence[str],
    steps: Sequence[PictureStep],
    num_variants: int,
    seed: int = SEED,
) -> DataFrame:
    """Generate `num_variants` augmented copies per image, each with its `variant` index and sampled parameters."""
    copies = df.withColumn("variant", explode(sequence(lit(0), lit(num_variants - 1))))
    return transform_pictures(
        copies.withColumns(draw_parameters(steps, [*keys, "variant"], seed)), steps
    )


def draw_parameters(
    steps: Sequence[PictureStep], keys: Sequence[str], seed: int = SEED
) -> dict[str, Column]:
    """Sample the random parameters of `steps`, independently for each parameter and key."""
    return {
        name: sampler(uniform(name, *keys, seed=seed))
        for step in steps
        for name, sampler in step.draws.items()
    }


def random_flip() -> PictureStep:
    """Flip each image horizontally with probability 0.5."""
    return PictureStep(
        lambda image, flipped: image[:, ::-1] if flipped else image,
        {"flipped": lambda u: u < 0.5},
    )


def random_affine(fill: str = "edge", **ranges: tuple[float, float]) -> PictureStep:
    """Apply a single affine transform with bilinear interpolation, sampling each parameter uniformly from its range.

    Output coordinates are mapped to source coordinates by scaling (`zoom`, or `zoom_x` and `zoom_y`), shearing
    (`shear`, in degrees), translating (`shift_x`, `shift_y`, in pixels) and then rotating (`angle`, in degrees).
    """

    def apply(
        image,
        angle=0.0,
        shear=0.0,
        shift_x=0.0,
        shift_y=0.0,
        zoom_x=1.0,
        zoom_y=1.0,
        zoom=1.0,
    ):
        angle = math.radians(angle)
        shear = math.radians(shear)
        rotation = np.array(
            [[math.cos(angle), -math.sin(angle)], [math.sin(angle), math.cos(angle)]]
        )
        shear_matrix = np.array([[1.0, -math.sin(shear)], [0.0, math.cos(shear)]])
        return warp(
            image,
            rotation @ shear_matrix * (zoom * zoom_x, zoom * zoom_y),
            rotation @ (shift_x, shift_y),
            fill,
        )

    return PictureStep(
        apply, {name: _uniform_sampler(*bounds) for name, bounds in ranges.items()}
    )


def random_rotate(degrees: float, fill: str = "edge") -> PictureStep:
    """Rotate about the centre by up to `degrees`; a positive angle is counter-clockwise."""
    return random_affine(fill, angle=(-degrees, degrees))


def random_zoom(
    low: float = 0.8, high: float = 1.2, per_axis: bool = False, fill: str = "edge"
) -> PictureStep:
    """Zoom about the centre; a factor above 1 zooms out."""
    return random_affine(
        fill,
        **dict.fromkeys(["zoom_x", "zoom_y"] if per_axis else ["zoom"], (low, high)),
    )


def random_shift(pixels: float, fill: str = "edge") -> PictureStep:
    """Translate by up to `pixels` along each axis."""
    return random_affine(fill, shift_x=(-pixels, pixels), shift_y=(-pixels, pixels))


def random_shear(degrees: float = 15, fill: str = "edge") -> PictureStep:
    """Shear by up to `degrees`."""
    return random_affine(fill, shear=(-degrees, degrees))


def random_contrast(factor: float = 0.1, max_value: float = 255.0) -> PictureStep:
    """Scale each value's deviation from its channel mean by a random multiplier from 1 - factor to 1 + factor."""

    def apply(image: np.ndarray, contrast: float) -> np.ndarray:
        mean = image.mean(axis=(0, 1))
        return (mean + contrast * (image - mean)).clip(0, max_value)

    return PictureStep(apply, {"contrast": _uniform_sampler(1 - factor, 1 + factor)})


def _uniform_sampler(low: float, high: float) -> Callable[[Column], Column]:
    return lambda u: low + u * (high - low)
