"""Tests for backbones and classifiers loaded from a standalone ONNX file."""

import numpy as np
import pytest

from classmill.plans.pictures import flowers
from classmill.streaming.cameras import (
    stream_flower_on_demand,
    stream_flower_on_demand_onnx,
)
from tests import brute_force
from tests.made_up import (
    make_camera_frame,
    encode_example,
    encode_jpeg,
    encode_tfrecord,
)
from tests.support import (
    append_input_file,
    assert_same_rows,
    read_input_rows,
    rows,
    collect_tuples,
)


@pytest.fixture
def own_files(tiny_dir, tmp_path):
    """Write an ONNX file and inputs with no stored model, including one image too small for the network."""
    undersized_shard = (
        "test/small.tfrec",
        encode_tfrecord(encode_example({"image": [encode_jpeg([[[76, 85, 255]]])]})),
    )
    append_input_file(
        tmp_path,
        "flower_shards",
        [*read_input_rows(tiny_dir, "flower_shards"), undersized_shard],
    )
    append_input_file(tmp_path, "class_names", read_input_rows(tiny_dir, "class_names"))
    append_input_file(
        tmp_path, "camera_frames", [make_camera_frame(1, 1, 0, "flowers")]
    )
    (tmp_path / "own.onnx").write_bytes(
        brute_force.read_stored_model(tiny_dir, "flowers_net")["onnx"]
    )
    return str(tmp_path), str(tmp_path / "own.onnx")


def test_standalone_onnx_classifier_scores_records_and_frames(
    spark, tiny_dir, own_files
):
    input_dir, onnx_file = own_files
    predictions_df = flowers.flower_predict_unlabelled(
        spark, input_dir, onnx_file=onnx_file
    ).dropna()
    assert_same_rows(
        rows(predictions_df),
        rows(flowers.flower_predict_unlabelled(spark, tiny_dir, onnx=False)),
        1e-4,
    )
    resized_image = brute_force.stretch(
        brute_force.row_to_image(make_camera_frame(1, 1, 0), 4)[..., :3], 224
    )
    probs = brute_force.make_forward_fn(
        brute_force.read_stored_model(tiny_dir, "flowers_net")
    )(resized_image)
    frame_predictions_df = stream_flower_on_demand_onnx(
        spark, input_dir, onnx_file=onnx_file
    )
    assert collect_tuples(frame_predictions_df.select("predicted", "confidence")) == [
        (probs.argmax(), pytest.approx(probs.max(), abs=1e-4))
    ]
