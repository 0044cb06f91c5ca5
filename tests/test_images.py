import struct

import numpy as np
import pytest
from classmill.operators import images
from classmill.plans.pictures import digits, frames
from classmill.plans.pictures.inventory import image_dataset_info
from classmill.sources.folders import scan_image_dataset
from tests import brute_force
from tests.made_up import (
    make_camera_frame,
    encode_example,
    encode_jpeg,
    encode_png,
    encode_tfrecord,
)
from tests.support import append_input_file, create_df, rows, collect_tuples

IMAGE_SCHEMA = "height int, width int, pixels binary"


def random_image(*shape):
    return np.random.default_rng(0).integers(0, 256, shape, np.uint8)


def apply_transforms(spark, image, *transforms):
    (row,) = rows(
        images.transform_pictures(
            create_df(spark, [(*image.shape[:2], image.tobytes())], IMAGE_SCHEMA),
            transforms,
        )
    )
    return np.reshape(row["pixels"], (row["height"], row["width"], -1))


# Synthetic test files. Some are deliberately corrupt or have invalid paths.
DIGIT_PNG = encode_png(random_image(28, 28))
DIGIT_FILES = {
    "train/7/a.png": (DIGIT_PNG, None),
    "train/7/copy.png": (DIGIT_PNG, None),
    "test/0/blank.png": (encode_png(np.zeros((28, 28), np.uint8)), None),
    "train/7/a.PNG": (DIGIT_PNG, "unexpected_path"),
    "Train/7/b.png": (DIGIT_PNG, "unexpected_path"),
    "train/17/a.png": (DIGIT_PNG, "unexpected_path"),
    "train/7/deeper/a.png": (DIGIT_PNG, "unexpected_path"),
    "train/7/empty.png": (b"", "not_a_complete_png"),
    "train/7/half.png": (DIGIT_PNG[:400], "not_a_complete_png"),
    "train/7/nearly.png": (DIGIT_PNG[:-1], "not_a_complete_png"),
    "train/7/colour.png": (encode_png(random_image(28, 28, 3)), "not_28x28_gray"),
    "train/7/large.png": (encode_png(random_image(32, 32)), "not_28x28_gray"),
    "train/7/gutted.png": (DIGIT_PNG[:400] + DIGIT_PNG[-12:], "undecodable"),
}


def test_jpeg_truncated_at_any_offset_is_not_decoded(spark):
    jpeg = encode_jpeg(random_image(3, 3, 3))
    files_df = create_df(
        spark,
        [(jpeg[:end],) for end in range(len(jpeg) + 1)] + [(None,)],
        "content binary",
    )
    assert collect_tuples(
        images.decode_images(files_df, "content", "jpeg").dropna().drop("pixels")
    ) == [(jpeg, 24, 24)]


def make_gray_jpeg(height, width):
    """Build a mid-gray JPEG of the given size, encoding each block as five zero bits."""
    prefix, _, suffix = encode_jpeg([[[128]]])[:-3].partition(
        struct.pack(">BHHB", 8, 8, 8, 1)
    )
    return (
        prefix
        + struct.pack(">BHHB", 8, height, width, 1)
        + suffix
        + bytes(height * width // 64 * 5 // 8)
        + b"\xff\xd9"
    )


def test_large_image_decodes_and_oversized_image_error_includes_path(spark):
    def decode_dimensions(height, width):
        files_df = create_df(
            spark,
            [("poster.jpg", make_gray_jpeg(height, width))],
            "path string, content binary",
        )
        decoded_df = images.decode_images(files_df, "content", "jpeg", keys=["path"])
        return decoded_df.selectExpr("height", "width", "length(pixels)").first()

    assert decode_dimensions(8200, 8192) == (8200, 8192, 3 * 8200 * 8192)
    with pytest.raises(Exception, match="poster.jpg is too large"):
        decode_dimensions(32_000, 32_000)


def test_colour_images_decode_in_rgb_order(spark):
    decoded_df = images.decode_images(
        create_df(spark, [(encode_png(random_image(2, 5, 3)),)], "content binary"),
        "content",
        "png",
    )
    assert collect_tuples(decoded_df.drop("content")) == [
        (2, 5, random_image(2, 5, 3).tobytes())
    ]


def test_grayscale_respects_channel_order(spark):
    pixel = np.array([[[255, 128, 1]]], np.uint8)
    assert apply_transforms(spark, pixel, images.grayscale()).item() == pytest.approx(
        151.495
    )
    assert apply_transforms(
        spark, pixel, images.grayscale("bgr")
    ).item() == pytest.approx(104.505)


def test_transforms_run_in_order_and_update_dimensions(spark):
    image = random_image(5, 3, 4)
    transforms = (
        images.pack_tensor(channels=(0, 0, 2), crop=4),
        images.normalize_pixels("raw"),
        images.global_average_pool(),
    )
    means = image[:4, :, [0, 0, 2]].mean(axis=(0, 1))
    np.testing.assert_allclose(
        apply_transforms(spark, image, *transforms), [[means]], rtol=1e-6
    )


def test_valid_frames_are_deduplicated_cropped_and_converted(spark, tmp_path):
    valid_frames = [
        make_camera_frame(1, 1, 0, size=(3, 450)),
        make_camera_frame(2, 1, 0, "flowers", size=(401, 2)),
    ]
    invalid_frames = [
        make_camera_frame(3, 1, 0, pixels=None),
        make_camera_frame(4, 1, 0, size=(0, 0)),
        make_camera_frame(5, 1, 0, height=-6, width=-9),
        make_camera_frame(6, 1, 0, height=2**31 - 1, width=2**31 - 1),
        make_camera_frame(7, 1, 0, "Pets"),
    ]
    append_input_file(tmp_path, "camera_frames", valid_frames * 2 + invalid_frames)
    pet, flower = (brute_force.row_to_image(row, 4)[:400, :400] for row in valid_frames)
    assert collect_tuples(frames.frame_resize_hermite(spark, str(tmp_path))) == [
        (1, brute_force.hermite(pet).tobytes())
    ]
    expected = (2, 400, 2, pytest.approx(list(flower[..., :3].ravel() / 127.5 - 1)))
    assert collect_tuples(frames.frame_pack_tensors(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize("on_disk", [False, True])
def test_digit_folder_loads_valid_files_and_quarantines_invalid_files(
    spark, tmp_path, on_disk
):
    append_input_file(
        tmp_path,
        "digit_files",
        [(path, content) for path, (content, _) in DIGIT_FILES.items()],
    )
    for path, (content, _) in DIGIT_FILES.items():
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_bytes(content)
    loaded_df = digits.digit_folder_load(
        spark, str(tmp_path), tmp_path / "out", f"{tmp_path}/tree/" if on_disk else None
    )
    expected_pixels = pytest.approx(list(random_image(28, 28).ravel() / 255))
    assert collect_tuples(loaded_df, "path") == [
        ("test/0/blank.png", "test", 0, [0] * 784),
        ("train/7/a.png", "train", 7, expected_pixels),
        ("train/7/copy.png", "train", 7, expected_pixels),
    ]
    reasons = {path: reason for path, (_, reason) in DIGIT_FILES.items() if reason}
    assert (
        dict(collect_tuples(spark.read.parquet(f"{tmp_path}/out/quarantine")))
        == reasons
    )
    folders_df = scan_image_dataset(spark, f"{tmp_path}/tree").select(
        "split_name", "class_folder"
    )
    assert set(collect_tuples(folders_df)) == {
        ("train", "7"),
        ("test", "0"),
        ("Train", "7"),
        ("train", "17"),
    }


def test_inventory_and_epoch_batches_count_only_valid_images(spark, tmp_path):
    append_input_file(
        tmp_path,
        "digit_files",
        [(path, content) for path, (content, _) in DIGIT_FILES.items()],
    )
    image_by_label = {9: encode_jpeg([[[5]]]), 2: encode_jpeg([[[5]]]), 1: b""}
    shard = b"".join(
        encode_tfrecord(encode_example({"image": [image], "class": [label]}))
        for label, image in image_by_label.items()
    )
    append_input_file(
        tmp_path, "flower_shards", [("val/a.tfrec", shard), ("test/a.tfrec", shard)]
    )
    append_input_file(
        tmp_path, "pet_photos", [(1, 1, 1, 2, bytes(6)), (2, 0, 1, 2, bytes(5))]
    )
    assert collect_tuples(
        image_dataset_info(spark, str(tmp_path)), "dataset", "split_name"
    ) == [
        ("digits", "test", 28, 28, 1, 1, [0]),
        ("digits", "train", 28, 28, 1, 2, [7]),
        ("flowers", "test", 8, 8, 3, 2, []),
        ("flowers", "val", 8, 8, 3, 2, [2, 9]),
        ("pets", "all", 1, 2, 3, 1, [1]),
    ]
    batches_df = digits.digit_epoch_batches(spark, str(tmp_path)).drop("path")
    assert collect_tuples(batches_df, "epoch", "position") == [
        (epoch, 7, position, 0, 2) for epoch in range(5) for position in (0, 1)
    ]
