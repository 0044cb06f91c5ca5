"""Tests for TFRecord ingestion, using synthetic shards with deliberate corruption."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from classmill.plans.pictures import flowers
from classmill.sources.records import scan_tfrecord
from classmill.streaming import intake
from tests.made_up import (
    masked_crc32c,
    encode_example,
    field,
    encode_jpeg,
    encode_png,
    encode_tfrecord,
)
from tests.support import append_input_file, rows, collect_tuples, write_tree

COLOUR = encode_jpeg([[[76, 85, 255], [200, 128, 128]]])
GRAY = encode_jpeg([[[60]]])
FIRST = encode_tfrecord(b"first")
SECOND = encode_tfrecord(b"second record")
OVERSIZED_LENGTH = (2**63).to_bytes(8, "little")


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


SHARDS = {
    "train/clean.tfrec": (FIRST + SECOND + encode_tfrecord(b""), (3, 0, 18, "clean")),
    "train/empty + small.tfrec": (b"", (0, 0, 0, "clean")),
    "val/cut_header.tfrec": (FIRST + SECOND[:11], (1, 0, 5, "truncated")),
    "val/cut_checksum.tfrec": (FIRST + SECOND[:-1], (1, 0, 5, "truncated")),
    "val/huge_length.tfrec": (
        OVERSIZED_LENGTH + masked_crc32c(OVERSIZED_LENGTH) + FIRST,
        (0, 0, 0, "truncated"),
    ),
    "test/bad_length.tfrec": (
        FIRST + flip_bit(SECOND, 0) + FIRST,
        (1, 0, 5, "bad_length"),
    ),
    "test/bad payload%20.tfrec": (flip_bit(FIRST, 13) + SECOND, (2, 1, 18, "clean")),
    "test/stray.tfrec.tmp": (FIRST, None),
    "test/shouting.TFREC": (FIRST, None),
}
RECORDS = [
    (
        encode_tfrecord(
            encode_example({"id": [b"x"], "class": [103], "image": [COLOUR]})
        ),
        "ok",
        "ok",
    ),
    (encode_tfrecord(encode_example({"image": [GRAY], "class": [0]})), "ok", "ok"),
    (
        encode_tfrecord(encode_example({"image": [COLOUR[:-2]], "class": [0]})),
        "ok",
        "ok",
    ),
    (
        encode_tfrecord(
            encode_example(
                {"image": [encode_png(np.zeros((8, 8), np.uint8))], "class": [0]}
            )
        ),
        "ok",
        "ok",
    ),
    (
        encode_tfrecord(encode_example({"image": [b""], "class": [0]}) + field(9, 1)),
        "ok",
        "ok",
    ),
    (
        flip_bit(encode_tfrecord(encode_example({"image": [GRAY], "class": [0]})), 40),
        "bad_checksum",
        "bad_checksum",
    ),
    (
        encode_tfrecord(encode_example({"image": [GRAY], "class": [0]})[:-1]),
        "unparsable",
        "unparsable",
    ),
    (encode_tfrecord(b""), "no_image", "no_image"),
    (
        encode_tfrecord(encode_example({"image": [GRAY, GRAY], "class": [0]})),
        "no_image",
        "no_image",
    ),
    (
        encode_tfrecord(encode_example({"image": [5], "class": [0]})),
        "no_image",
        "no_image",
    ),
    *[
        (
            encode_tfrecord(encode_example({"image": [b"?"], "class": invalid_class})),
            "bad_class",
            "ok",
        )
        for invalid_class in ([], [104], [-1], [1, 2], [2**32], [b"1"])
    ],
]


@pytest.fixture
def record_dir(spark, tmp_path):
    content = b"".join(data for data, *_ in RECORDS)
    append_input_file(
        tmp_path / "in",
        "class_names",
        [("flowers", 0, "zero"), ("pets", 103, "other task")],
    )
    return append_input_file(
        tmp_path / "in",
        "flower_shards",
        [("train/a.tfrec", content), ("test/a.tfrec", content)],
    )


def test_shard_scan_reports_same_corruption_for_table_and_file_sources(spark, tmp_path):
    append_input_file(
        tmp_path,
        "flower_shards",
        [(path, content) for path, (content, _) in SHARDS.items()],
    )
    root = tmp_path / "shard files"
    for path, (content, _) in SHARDS.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    expected = sorted(
        (path, path.split("/")[0], *report)
        for path, (_, report) in SHARDS.items()
        if report
    )
    assert (
        collect_tuples(flowers.flower_shard_scan(spark, str(tmp_path)), "path")
        == expected
    )
    assert (
        collect_tuples(
            flowers.flower_shard_scan(spark, "unused", files_dir=str(root)), "path"
        )
        == expected
    )
    assert collect_tuples(
        scan_tfrecord(spark, str(root / "train")), "record_index"
    ) == [
        ("clean.tfrec", index, payload, True)
        for index, payload in enumerate([b"first", b"second record", b""])
    ]


def test_each_record_gets_the_first_matching_status(spark, record_dir, tmp_path):
    actual = rows(
        flowers.flower_record_parse(spark, record_dir, tmp_path / "out"),
        "path",
        "record_index",
    )
    test_rows = actual[: len(RECORDS)]
    train_rows = actual[len(RECORDS) :]
    assert [(a["status"], b["status"]) for a, b in zip(train_rows, test_rows)] == [
        tuple(statuses) for _, *statuses in RECORDS
    ]
    valid_records = [
        (row["label"], row["image"])
        for row in (train_rows[0], test_rows[0], train_rows[4])
    ]
    assert valid_records == [(103, COLOUR), (None, COLOUR), (0, b"")]
    invalid_records = [row for row in actual if row["status"] != "ok"]
    assert {(row["label"], row["image"]) for row in invalid_records} == {(None, None)}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == len(
        invalid_records
    )


def test_decodes_only_complete_jpegs_and_expands_grayscale_to_rgb(
    spark, record_dir, tmp_path
):
    decoded_df = flowers.flower_decode_images(spark, record_dir, tmp_path / "out")
    actual = rows(decoded_df.filter("split_name = 'train'"), "record_index")
    assert [(row["record_index"], row["height"], row["width"]) for row in actual] == [
        (0, 8, 16),
        (1, 8, 8),
    ]
    np.testing.assert_allclose(
        actual[0]["pixels"], ([254, 0, 0] * 8 + [200] * 24) * 8, atol=1
    )
    assert actual[1]["pixels"] == [60] * 192
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").filter(
        "path like 'train%' and reason = 'undecodable'"
    )
    assert [row["record_index"] for row in rows(quarantine_df, "record_index")] == [
        2,
        3,
        4,
    ]


def test_class_weights_include_undecodable_training_records(spark, record_dir):
    weights_df = flowers.flower_class_weights(spark, record_dir)
    assert collect_tuples(weights_df, "label") == [
        (0, "zero", 4, 0.625),
        (103, None, 1, 2.5),
    ]


def test_undersized_image_is_quarantined_instead_of_upscaled(spark, tiny_dir, tmp_path):
    shard = b"".join(
        encode_tfrecord(encode_example({"image": [image]}))
        for image in (COLOUR, encode_jpeg([[[60], [9]], [[9], [60]]]))
    )
    (tmp_path / "shards" / "test").mkdir(parents=True)
    Path(tmp_path, "shards/test/a.tfrec").write_bytes(shard)
    predictions_df = flowers.flower_predict_unlabelled(
        spark, tiny_dir, f"{tmp_path}/shards", onnx=False
    )
    assert collect_tuples(
        predictions_df.selectExpr("record_index", "predicted is null"), "record_index"
    ) == [(0, True), (1, False)]
    assert (
        flowers.flower_embeddings(
            spark, tiny_dir, tmp_path / "out", f"{tmp_path}/shards"
        ).count()
        == 1
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("test/a.tfrec", 0, "too_small")
    ]


@pytest.mark.parametrize("on_disk", [False, True])
def test_intake_counts_records_exactly_once_across_restarts_and_failure(
    spark, tmp_path, monkeypatch, on_disk
):
    def ingest_shards(shards):
        append_input_file(tmp_path, "flower_shards", list(shards.items()))
        files_dir = (
            write_tree(tmp_path / "arriving shards", shards) if on_disk else None
        )
        return intake.stream_flower_shard_intake(
            spark, str(tmp_path), tmp_path / "out", files_dir=files_dir
        )

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    content = b"".join(data for data, *_ in RECORDS)
    original_upsert = intake.upsert
    ingest_shards(
        {
            "train/a 100%.tfrec": content + b"cut",
            "val/empty.tfrec": b"",
            "val/stray.tmp": content,
        }
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(intake, "upsert", upsert_then_fail)
        ingest_shards(
            {
                "train/b.tfrec": RECORDS[0][0] * 2 + flip_bit(FIRST, 0),
                "test/c.tfrec": RECORDS[1][0],
            }
        )
    assert sorted(collect_tuples(ingest_shards({}))) == [
        ("test", "ok", -1, 1, 1, 64),
        ("train", "bad_checksum", -1, 1, 1, 0),
        ("train", "bad_class", -1, 6, 1, 0),
        ("train", "bad_image", -1, 3, 1, 0),
        ("train", "no_image", -1, 3, 1, 0),
        ("train", "ok", 0, 1, 1, 64),
        ("train", "ok", 103, 3, 2, 3 * 128),
        ("train", "unparsable", -1, 1, 1, 0),
    ]
    tables = ("pictures", "quarantine", "damaged_shards")
    images_df, quarantine_df, corrupt_shards_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}").drop("batch") for name in tables
    )
    assert (
        images_df.filter("split_name = 'train'").count(),
        quarantine_df.count(),
    ) == (4, 14)
    assert sorted(collect_tuples(corrupt_shards_df)) == [
        ("train/a 100%.tfrec", 16, "truncated"),
        ("train/b.tfrec", 2, "bad_length"),
    ]
