"""A Spark data source that reads TFRecord shards incrementally, so it supports shards of any size.

    spark.dataSource.register(TFRecordDataSource)
    frames = spark.read.format("record_shards").load("s3://bucket/flowers/train")

Small shards are packed into shared partitions. Large shards are split at the record boundaries in the `cuts` option,
which a read with `findCuts` computes by scanning only the record headers. `records.ShardFiles` runs both reads. Files
are opened through Arrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from classmill.sources.record_frames import (
    ShardSpan,
    batch_frames,
    frame_schema,
    iter_frames,
)

PARTITION_BYTES = 128 << 20
BUFFER_BYTES = 1 << 20
# Estimated cost of opening a shard, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10


class TFRecordDataSource(DataSource):
    """Reads the shards under a directory as `record_frames.iter_frames` frames, with paths relative to it.

    Options (all JSON-encoded except `glob`):
        glob: File name pattern of the shards.
        files: Mapping of path to size. If set, only these shards are read.
        fields: Mapping of name to type for the features to parse.
        partitionBytes: Target partition size in bytes.
        cuts: Mapping of path to the (offset, record index) pairs at which to split the shard.
        findCuts: If true, return only the frames at split points, without payloads.
    """

    @classmethod
    def name(cls) -> str:
        return "record_shards"

    def schema(self) -> StructType:
        return from_arrow_schema(frame_schema(self._option("fields", {})))

    def reader(self, schema: StructType) -> DataSourceReader:
        defaults = {
            "files": None,
            "fields": {},
            "cuts": {},
            "findCuts": False,
            "partitionBytes": PARTITION_BYTES,
        }
        option_values = [
            self._option(name, default) for name, default in defaults.items()
        ]
        return _TFRecordReader(
            self.options["path"], self.options.get("glob", "*.tfrec"), *option_values
        )

    def _option(self, name: str, default: object):
        return json.loads(self.options[name]) if name in self.options else default


@dataclass
class _SpanPartition(InputPartition):
    spans: list[ShardSpan]


@dataclass
class _TFRecordReader(DataSourceReader):
    root: str
    glob: str
    files: dict[str, int] | None
    fields: dict[str, str]
    cuts: dict[str, list[list[int]]]
    finds_cuts: bool
    partition_bytes: int

    def partitions(self) -> list[_SpanPartition]:
        groups = [[]]
        remaining_bytes = self.partition_bytes
        for span in self._spans():
            cost = (span.stop or span.size) - span.start + OPENING_BYTES
            if cost > remaining_bytes and groups[-1]:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(span)
            remaining_bytes -= cost
        return list(map(_SpanPartition, groups))

    def read(self, partition: _SpanPartition) -> Iterator[pa.RecordBatch]:
        return batch_frames(self._frames(partition.spans), self.fields)

    def _spans(self) -> Iterator[ShardSpan]:
        for path, size in sorted(
            self._listed() if self.files is None else self.files.items()
        ):
            starts = [[0, 0], *sorted(self.cuts.get(path, []))]
            for (start, first_index), stop in zip(
                starts, [*[offset for offset, _ in starts[1:]], None]
            ):
                yield ShardSpan(path, size, start, first_index, stop)

    def _listed(self) -> Iterator[tuple[str, int]]:
        filesystem, root = resolve_arrow_path(self.root)
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
            path = file.path[len(root) :].lstrip("/")
            if (
                file.is_file
                and fnmatchcase(file.base_name, self.glob)
                and not re.search("(^|/)[._]", path)
            ):
                yield path, file.size

    def _frames(self, spans: Iterable[ShardSpan]) -> Iterator[tuple]:
        filesystem, root = resolve_arrow_path(self.root)
        for span in spans:
            file = filesystem.open_input_file(f"{root}/{span.path}")
            with io.BufferedReader(
                file, io.DEFAULT_BUFFER_SIZE if self.finds_cuts else BUFFER_BYTES
            ) as stream:
                frames = iter_frames(stream, span, payloads=not self.finds_cuts)
                yield from self._far_apart(frames) if self.finds_cuts else frames

    def _far_apart(self, frames: Iterable[tuple]) -> Iterator[tuple]:
        last_split_offset = 0
        for frame in frames:
            _, _, offset, _, _, ending = frame
            if offset - last_split_offset >= self.partition_bytes and ending is None:
                last_split_offset = offset
                yield frame


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow file system and path."""
    uri = (
        re.sub("^s3[an]:", "s3:", location)
        if re.match(r"[A-Za-z][\w+.-]*:", location)
        else f"file:{location}"
    )
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))
