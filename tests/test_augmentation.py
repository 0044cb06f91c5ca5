import numpy as np
import pytest

from classmill.operators import augmentation
from classmill.plans.pictures import flowers
from tests import brute_force
from tests.support import rows

IMAGE = np.arange(16.0).reshape(4, 4, 1)


def test_individual_transforms_produce_expected_pixels():
    np.testing.assert_allclose(
        augmentation.random_rotate(90).apply(IMAGE, angle=90),
        np.rot90(IMAGE),
        atol=1e-12,
    )
    np.testing.assert_allclose(augmentation.random_shear().apply(IMAGE, shear=0), IMAGE)
    # Pixel values are 4y + x. The inner pixels are half a pixel from the centre, so they sample within bounds.
    sheared = [
        [7.5 + 4 * y * 3**0.5 / 2 + x - y / 2 for x in (-0.5, 0.5)] for y in (-0.5, 0.5)
    ]
    np.testing.assert_allclose(
        augmentation.random_shear().apply(IMAGE, shear=30)[1:3, 1:3, 0], sheared
    )
    np.testing.assert_allclose(
        augmentation.random_shift(2).apply(IMAGE, shift_x=2), IMAGE[:, [2, 3, 3, 3]]
    )
    np.testing.assert_allclose(
        augmentation.random_shift(2, "reflect").apply(IMAGE, shift_y=2),
        IMAGE[[2, 3, 3, 2]],
    )
    assert list(augmentation.random_zoom(per_axis=True).draws) == ["zoom_x", "zoom_y"]


def test_flower_augmentations_match_sampled_parameters(spark, tiny_dir):
    train = rows(
        flowers.flower_decode_images(spark, tiny_dir).filter("split_name = 'train'")
    )
    images = {
        (row["path"], row["record_index"]): np.reshape(
            row["pixels"], (row["height"], -1, 3)
        )
        for row in train
    }
    augmented = rows(flowers.flower_augment(spark, tiny_dir))
    assert len(augmented) == 2 * len(images) > 0
    for row in augmented:
        assert (
            abs(row["angle"]) <= 72
            and abs(row["zoom"] - 1) <= 0.2
            and abs(row["contrast"] - 1) <= 0.1
        )
        image = images[row["path"], row["record_index"]][
            :, :: -1 if row["flipped"] else 1
        ]
        y, x = np.mgrid[: row["height"], : row["width"]]
        centre = complex(row["width"] - 1, row["height"] - 1) / 2
        for factor in (np.exp(1j * np.radians(row["angle"])), row["zoom"]):
            source = centre + factor * (x + 1j * y - centre)
            image = brute_force.sample(image, source.real, source.imag, reflect=True)
        mean = image.mean(axis=(0, 1))
        expected = (mean + row["contrast"] * (image - mean)).clip(0, 255)
        np.testing.assert_allclose(row["pixels"], expected.ravel(), atol=1e-4)
