"""Split a byte stream into TFRecord frames and extract features from each `Example` payload.

A record consists of a length (8 bytes), the length's checksum (4), the payload and the payload's checksum (4).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, lru_cache
from typing import BinaryIO, NamedTuple

import pyarrow as pa

# The reversed CRC-32C polynomial, and the constant TFRecord adds to a rotated checksum to mask it.
CRC32C_POLYNOMIAL = 0x82F63B78
CRC_MASK_DELTA = 0xA282EAD8
HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")

BYTES_PER_BATCH = 16 << 20
ROWS_PER_BATCH = 1 << 14
FRAME_TYPES = {
    "path": pa.string(),
    "record_index": pa.int64(),
    "offset": pa.int64(),
    "payload": pa.binary(),
    "crc": pa.int64(),
    "ending": pa.string(),
}
# A binary feature is returned as its [1-based position, length] in the payload, so its bytes go to the JVM only once.
FEATURE_TYPES = {
    "binary": pa.list_(pa.int32()),
    "float": pa.float32(),
    "bigint": pa.int64(),
}

EXAMPLE_MESSAGES = """
name: "example.proto" syntax: "proto3"
message_type { name: "BytesList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "FloatList" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Int64List" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes_list" number: 1 type_name: ".BytesList" oneof_index: 0 }
  field { name: "float_list" number: 2 type_name: ".FloatList" oneof_index: 0 }
  field { name: "int64_list" number: 3 type_name: ".Int64List" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "name" number: 1 type: TYPE_BYTES }
  field { name: "feature" number: 2 type_name: ".Feature" }
}
message_type { name: "Features" field { name: "entry" number: 1 label: LABEL_REPEATED type_name: ".Entry" } }
message_type { name: "Example" field { name: "features" number: 1 type_name: ".Features" } }
"""
FEATURE_LISTS = {"binary": "bytes_list", "float": "float_list", "bigint": "int64_list"}


class ShardSpan(NamedTuple):
    """The byte range [`start`, `stop`) of a shard of `size` bytes. `first` is the index of the record at `start`."""

    path: str
    size: int
    start: int = 0
    first: int = 0
    stop: int | None = None


def frame_schema(fields: Mapping[str, str]) -> pa.Schema:
    """Return the Arrow schema of the batches produced by `batch_frames`."""
    parsed_types = {
        "parsable": pa.bool_(),
        **{name: FEATURE_TYPES[dtype] for name, dtype in fields.items()},
    }
    return pa.schema(FRAME_TYPES | parsed_types if fields else FRAME_TYPES)


def iter_frames(
    stream: BinaryIO, span: ShardSpan, payloads: bool = True
) -> Iterator[tuple]:
    """Yield a frame per complete record, then a sentinel frame with the shard's `ending` unless `span.stop` is reached.

    `ending` is 'clean', 'truncated' or 'bad_length'. Only one record is held in memory at a time, and payloads are
    skipped entirely if `payloads` is false.
    """
    index = span.first
    offset = stream.seek(span.start)
    ending = "truncated"
    while offset != span.stop and span.size - offset >= HEADER.size:
        length, checksum = HEADER.unpack(stream.read(HEADER.size))
        end = offset + HEADER.size + length + FOOTER.size
        if _unmask_crc(checksum) != _length_crc(length):
            ending = "bad_length"
            break
        if end > span.size:
            break
        if payloads:
            payload, (checksum,) = stream.read(length), FOOTER.unpack(
                stream.read(FOOTER.size)
            )
            yield span.path, index, offset, payload, _unmask_crc(checksum), None
        else:
            yield span.path, index, offset, None, None, None
            stream.seek(end)
        index, offset = index + 1, end
    if offset != span.stop:
        yield span.path, index, offset, None, None, (
            "clean" if offset == span.size else ending
        )


def batch_frames(
    frames: Iterable[tuple], fields: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Group frames into size-limited Arrow batches, parsing `fields` (binary, float or bigint) from each payload."""
    schema = frame_schema(fields)
    rows = []
    batch_bytes = 0
    for frame in frames:
        rows.append((*frame, *_parse_payload(frame[3], fields)) if fields else frame)
        batch_bytes += len(frame[3] or b"")
        if batch_bytes >= BYTES_PER_BATCH or len(rows) == ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _parse_payload(payload: bytes | None, fields: Mapping[str, str]) -> tuple:
    example = None if payload is None else _parse_features(payload)
    values = [
        _get_single_value((example or {}).get(name.encode()), FEATURE_LISTS[dtype])
        for name, dtype in fields.items()
    ]
    return example is not None, *[
        [payload.find(v) + 1, len(v)] if isinstance(v, bytes) else v for v in values
    ]


def _unmask_crc(checksum: int) -> int:
    rotated = (checksum - CRC_MASK_DELTA) & 0xFFFFFFFF
    return (rotated << 15 | rotated >> 17) & 0xFFFFFFFF


@lru_cache(maxsize=1 << 16)
def _length_crc(length: int) -> int:
    """Compute the CRC-32C of a length field, which must be verified before reading further.

    Payload checksums are verified in the JVM.
    """
    crc = length ^ 0xFFFFFFFF
    for _ in range(64):
        crc = crc >> 1 ^ (CRC32C_POLYNOMIAL if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@cache
def _build_example_parser():
    try:
        from google.protobuf import (
            descriptor_pb2,
            message,
            message_factory,
            text_format,
        )
    except ImportError as exc:
        raise ImportError(
            "parsing Example records needs the protobuf package on every executor"
        ) from exc
    file_proto = text_format.Parse(
        EXAMPLE_MESSAGES, descriptor_pb2.FileDescriptorProto()
    )
    return (
        message_factory.GetMessages([file_proto])["Example"].FromString,
        message.DecodeError,
    )


def _parse_features(payload: bytes) -> dict | None:
    parse, decode_error = _build_example_parser()
    try:
        return {entry.name: entry.feature for entry in parse(payload).features.entry}
    except decode_error:
        return None


def _get_single_value(feature, list_name: str) -> object:
    values = () if feature is None else getattr(feature, list_name).value
    return values[0] if len(values) == 1 else None
