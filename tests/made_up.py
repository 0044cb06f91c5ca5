"""Synthetic test data: employees, CSV exports, trial files, images and TFRecord shards."""

from __future__ import annotations

import json
import random
import struct
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np

from classmill.sources.tables import EMPLOYEE_COLUMNS
from tests.support import NAN, append_input_file

HEADER = ",".join(EMPLOYEE_COLUMNS)


def make_timestamp(milliseconds):
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(milliseconds=milliseconds)


def make_employee(employee_id, **changes):
    values = (
        employee_id,
        "Sales",
        "north",
        "degree",
        "f",
        "direct",
        1,
        30,
        3.0,
        4,
        0,
        60.0,
        0,
    )
    return dict(zip(EMPLOYEE_COLUMNS, values)) | changes


def make_employees(count, seed=0):
    """Generate employees with missing values, outliers, near-identical categories, extreme IDs and duplicate rows."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, -7, *range(0, 3 * count, 3)][:count]
    rows = [
        make_employee(
            employee_id,
            department=rng.choice(["Sales", "sales", " Sales", "Café", "Café", ""]),
            region=rng.choice(["north"] * 8 + [f"rare {employee_id}"]),
            education=rng.choice(["degree", "diploma", None]),
            gender=rng.choice("ffm"),
            no_of_trainings=rng.choice([1, 1, 1, 2, 40]),
            age=rng.choice([-1, 99, *range(20, 60)]),
            previous_year_rating=rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, None, NAN]),
            length_of_service=rng.choice([-1, 0, 1, 1, 2, 3, 5, 8, 30]),
            awards_won=int(rng.random() < 0.2),
            avg_training_score=rng.choice([None, NAN, *range(40, 100, 3)]),
            is_promoted=int(rng.random() < 0.25),
        )
        for employee_id in ids
    ]
    return rows + rows[::7] + rows[:1] * 20


def export_line(employee_id, **changes):
    return ",".join(map(str, (make_employee(employee_id) | changes).values()))


def make_trial_save(
    save_id,
    search_name,
    trial_id,
    *,
    attempt=0,
    saved=0,
    max_epochs=30,
    score=0.3,
    status="COMPLETED",
    **values,
):
    schedule = {"bracket": 2, "round": 0, "initial_epoch": 0, "epochs": 4}
    schedule |= {key: values.pop(key) for key in schedule if key in values}
    if "parent" in values:
        schedule["trial_id"] = values.pop("parent")
    observations = [{"value": [0.1], "step": 0}, {"value": [0.25, 9], "step": 1}]
    body = {
        "trial_id": trial_id,
        "status": status,
        "score": score,
        "best_step": 1,
        "message": 'a "quoted} note',
        "hyperparameters": {
            "space": [],
            "values": {f"tuner/{key}": v for key, v in schedule.items()} | values,
        },
        "metrics": {
            "metrics": {
                "val loss": {"direction": "min", "observations": observations},
                "unseen": {"direction": "max", "observations": []},
            }
        },
    }
    return {
        "save_id": save_id,
        "search_name": search_name,
        "started_at": make_timestamp(attempt),
        "max_epochs": max_epochs,
        "trial_id": trial_id,
        "saved_at": make_timestamp(saved),
        "body": json.dumps(body),
    }


def make_trial_saves():
    save_to_truncate = make_trial_save(4, "año / 1", "0001", saved=9, score=0.99)
    lineage = [
        make_trial_save(
            20 + step,
            "deep",
            f"{step:04}",
            max_epochs=729,
            bracket=6,
            round=step,
            parent=f"{step - 1:04}",
        )
        for step in range(7)
    ]
    return [
        make_trial_save(1, "año / 1", "0001", status="RUNNING", score=None, lr=0.01),
        make_trial_save(
            2, "año / 1", "0001", saved=5, lr=1e-05, optimizer="adam", n_layers=2
        ),
        make_trial_save(3, "año / 1", "0002", saved=5),
        make_trial_save(3, "año / 1", "0002", saved=5),
        save_to_truncate | {"body": save_to_truncate["body"][:-1]},
        make_trial_save(
            5, "año / 1", "0003", round=1, initial_epoch=4, epochs=10, parent="0001"
        ),
        make_trial_save(
            6, "año / 1", "0004", round=1, parent="0003", status="FAILED", score=None
        ),
        make_trial_save(7, "007", "0001", saved=99),
        make_trial_save(8, "007", "0001", attempt=1, max_epochs=27) | {"body": None},
        make_trial_save(9, "", "0001", max_epochs=1, bracket=0),
        make_trial_save(10, "", "0001", max_epochs=1, bracket=0, score=0.5),
        make_trial_save(11, "", "0002", max_epochs=1) | {"body": "[{}]"},
        *lineage,
    ]


def make_camera_frame(
    frame_id, camera_id, captured_ms, app="pets", size=(6, 9), **changes
):
    pixels = np.random.default_rng(frame_id).integers(0, 256, (*size, 4), np.uint8)
    row = {"frame_id": frame_id, "camera_id": camera_id, "app": app, "requested": True}
    row |= {
        "captured_at": make_timestamp(captured_ms),
        "received_at": make_timestamp(-frame_id),
    }
    return (
        row
        | {"height": size[0], "width": size[1], "pixels": pixels.tobytes()}
        | changes
    )


def write_edge_case_tables(data_dir):
    """Write small employee, score, training run and trial tables that cover edge cases."""
    rng = random.Random(1)
    employees = make_employees(120)
    append_input_file(data_dir, "employees", employees)

    ids = [*{row["employee_id"]: None for row in employees}, 1_000_001]
    choices = {
        1: [0.0, 0.29, 0.5, 0.57, 1.0, 7 / 199, None, NAN],
        2: [0.5],
        3: [NAN],
        4: [0.01, 0.05],
    }
    scores = [
        (run, i, rng.choice(["val", "test"]), rng.choice(values))
        for run, values in choices.items()
        for i in ids
    ]
    scores += [
        (run, i, split, rng.random())
        for run, split in enumerate(["val", "test", "Test"], 5)
        for i in ids
    ]
    scores += [
        (8, row["employee_id"], "test", 0.7)
        for row in employees
        if not row["is_promoted"]
    ]
    append_input_file(data_dir, "promotion_scores", scores + scores[::5])

    vectors = [
        [0.2, 0.4, 0.4],
        [1.0, 0.0, 0.0],
        [0.0, 0.0, 0.0],
        [0.5, NAN, 0.1],
        [0.5, None, 0.1],
        [],
        None,
    ]
    examples = [
        (
            i % 3,
            i,
            rng.choice(["digits", "Digits"]),
            rng.choice([0, 2, 2, 3, -1, None]),
            rng.choice(vectors),
        )
        for i in range(150)
    ]
    append_input_file(
        data_dir,
        "class_scores",
        [*examples, *examples[::4], (9, 0, "digits", None, None)],
    )
    append_input_file(
        data_dir, "class_names", [("digits", 0, "zero"), ("digits", 1, "one")]
    )

    curves = [
        [5, 4, 4, 6, 5, 4, 7, 1],
        [NAN] * 6,
        [None, 1.0, NAN, 2.0],
        [1.0] * 6,
        [],
        None,
    ]
    runs = [
        (
            i // 2,
            ["fit", "fine_tune"][i % 2],
            rng.choice(["promotion", "pets"]),
            i,
            *rng.choices(curves, k=6),
        )
        for i in range(40)
    ]
    append_input_file(data_dir, "training_runs", runs + runs[::3])
    return append_input_file(data_dir, "trial_files", make_trial_saves())


def encode_png(image):
    """Encode an image as an 8-bit grayscale or RGB PNG."""

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(
        ">IIBBBBB", image.shape[1], image.shape[0], 8, 2 * (image.ndim == 3), 0, 0, 0
    )
    data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in image))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", data)
        + encode_chunk(b"IEND", b"")
    )


def encode_jpeg(blocks):
    """Encode a baseline JPEG from uniform 8x8 blocks, given as rows x columns x channels (Y or YCbCr)."""

    def encode_segment(marker, data):
        return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data

    blocks = np.array(blocks)
    rows, columns, channels = blocks.shape
    bits = ""
    for dc_diff in (
        np.diff(blocks.reshape(-1, channels), axis=0, prepend=128).ravel().tolist()
    ):
        size = abs(dc_diff).bit_length()
        bits += (
            f"{size:04b}"
            + (
                f"{dc_diff % (2**size - 1) if dc_diff < 0 else dc_diff:0{size}b}"
                if size
                else ""
            )
            + "0"
        )
    bits += "1" * (-len(bits) % 8)
    components = range(1, channels + 1)
    frame = struct.pack(">BHHB", 8, 8 * rows, 8 * columns, channels) + b"".join(
        bytes([c, 0x11, 0]) for c in components
    )
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
            encode_segment(0xDB, bytes([0] + [8] * 64)),
            encode_segment(0xC0, frame),
            encode_segment(
                0xC4, bytes([0x00, 0, 0, 0, 12] + [0] * 12 + list(range(12)))
            ),
            encode_segment(0xC4, bytes([0x10, 1] + [0] * 15 + [0])),
            encode_segment(
                0xDA,
                bytes([channels])
                + b"".join(bytes([c, 0]) for c in components)
                + b"\0\x3f\0",
            ),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )


def field(number, value):
    """Encode a protobuf field: varint for integers, length-delimited otherwise."""
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def varint(value):
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def encode_example(features):
    """Serialize an `Example` message from features given as lists of bytes or integers."""

    def encode_feature(values):
        if values and isinstance(values[0], bytes):
            return field(1, b"".join(field(1, value) for value in values))
        return field(3, field(1, b"".join(map(varint, values))))

    return field(
        1,
        b"".join(
            field(1, field(1, name) + field(2, encode_feature(values)))
            for name, values in features.items()
        ),
    )


def encode_tfrecord(payload):
    length = struct.pack("<Q", len(payload))
    return length + masked_crc32c(length) + payload + masked_crc32c(payload)


def masked_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)
