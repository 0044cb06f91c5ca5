"""Parse WARC records at arbitrary offsets in archives that are uncompressed or have one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

WARC_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
FIELD_LINE = re.compile(rb"([!-9;-~]+):(.*)\n")
READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A parsed WARC record. `fields` is None for an empty gzip member, which continues the chain but has no record."""

    successor: int
    fields: dict[str, str] | None
    block: bytes


class Archive:
    """An open WARC archive on any file system supported by Arrow."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
        )
        self._file = io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
        self._size = self._file.raw.size()
        self._compressed = self._file.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def close(self) -> None:
        self._file.close()

    def magic_offsets(self, start: int, stop: int) -> Iterator[int]:
        """Return every offset in [`start`, `stop`) at which a record's magic bytes (gzip or WARC) occur."""
        magic = GZIP_MAGIC if self._compressed else WARC_MAGIC
        self._file.seek(start)
        content = self._file.read(stop - start + len(magic) - 1)
        return (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        )

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at `offset`, or return None if no complete, well-formed record starts there."""
        self._file.seek(offset)
        if not self._compressed:
            return _read_uncompressed_record(self._file, self._size, with_block)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._file.read(READ_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not WARC_MAGIC.startswith(content[: len(WARC_MAGIC)]):
                return None
        record = (
            _read_uncompressed_record(io.BytesIO(content), len(content), with_block)
            if content
            else Record(0, None, b"")
        )
        is_valid = record is not None and record.successor == len(content)
        return (
            record._replace(successor=self._file.tell() - len(decompressor.unused_data))
            if is_valid
            else None
        )


def split_http(record: Record) -> tuple[dict[str, str] | None, bytes]:
    """Split a record's block into HTTP headers and payload. For a non-HTTP block, return None and the whole block."""
    if record.fields.get("content-type", "").startswith("application/http"):
        message = io.BytesIO(record.block)
        message.readline()
        if (fields := _parse_header_fields(message)) is not None:
            return fields, message.read()
    return None, record.block


def _read_uncompressed_record(
    source: BinaryIO, size: int, with_block: bool
) -> Record | None:
    fields = (
        _parse_header_fields(source)
        if VERSION_LINE.fullmatch(source.readline(16))
        else None
    )
    if not fields or not re.fullmatch("[0-9]{1,19}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    end = source.tell() + length
    if end + len(RECORD_END) > size:
        return None
    block = source.read(length) if with_block else b""
    source.seek(end)
    return (
        Record(end + len(RECORD_END), fields, block)
        if source.read(len(RECORD_END)) == RECORD_END
        else None
    )


def _parse_header_fields(source: BinaryIO) -> dict[str, str] | None:
    """Parse header fields up to the first blank line, lowercasing their names. Return None if a line is malformed."""
    fields, name = {}, None
    while (line := source.readline()) not in (b"\r\n", b"\n"):
        if name and line[:1] in (b" ", b"\t"):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := FIELD_LINE.fullmatch(line):
            name = match[1].decode().lower()
            value = match[2].strip().decode(errors="replace")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        else:
            return None
    return fields
