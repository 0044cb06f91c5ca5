"""State snapshots that let a new application resume a long-running computation.

Bounded state is written alternately to two files, so a crash mid-write leaves the previous snapshot intact. Each file
is a NumPy archive, whose checksums detect partial writes. State of arbitrary size alternates between two tables instead.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from classmill.sources.sinks import write_table
from classmill.workspace import resolve_hadoop_path, list_folder, write_file

Arrays = Mapping[str, np.ndarray]


class ArraySnapshotStore:
    """Stores array snapshots in `folder`. `found` holds the latest complete snapshot from a previous run, if any."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.found = max(
            map(self._read, range(2)), key=lambda arrays: arrays.get("number", 0)
        )
        self.number = int(self.found.pop("number", 0))

    def save(self, arrays: Arrays) -> None:
        """Overwrite the older of the two snapshots with `arrays`."""
        self.number += 1
        buffer = io.BytesIO()
        np.savez(buffer, number=self.number, **arrays)
        filesystem, path = self._file(self.number % 2)
        stream = filesystem.create(path, True)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()

    def _read(self, slot: int) -> dict[str, np.ndarray]:
        filesystem, path = self._file(slot)
        if not filesystem.exists(path):
            return {}
        stream = filesystem.open(path)
        try:
            with zipfile.ZipFile(io.BytesIO(stream.readAllBytes())) as archive:
                members = {
                    name.removesuffix(".npy"): archive.read(name)
                    for name in archive.namelist()
                }
        except zipfile.BadZipFile:
            return {}
        finally:
            stream.close()
        return {name: np.load(io.BytesIO(content)) for name, content in members.items()}

    def _file(self, slot: int):
        filesystem, path = resolve_hadoop_path(
            self.spark, f"{self.folder}/snapshot-{slot}.npz"
        )
        # Bypass Hadoop's local checksum sidecar files, which would make reading a partially written file fail.
        return (
            filesystem.getRawFileSystem()
            if filesystem.getUri().getScheme() == "file"
            else filesystem
        ), path


class TableSnapshotStore:
    """Stores table snapshots for `computation_id` in `folder`, numbered from 1.

    `number` is the version of the latest complete snapshot, or 0 if there is none. A snapshot is complete once its
    directory contains a marker file.
    """

    def __init__(self, spark: SparkSession, folder: str, computation_id: str):
        self.spark = spark
        self.folder = folder
        self.marker = f"_{computation_id}-"
        self.number, self.slot = max((self._number_in(slot), slot) for slot in range(2))

    def newest(self) -> DataFrame:
        """Read the latest complete snapshot."""
        return self.spark.read.parquet(f"{self.folder}/{self.slot}")

    def save(self, df: DataFrame, number: int) -> DataFrame:
        """Overwrite the older snapshot with `df` and read it back. `df` may safely depend on the latest snapshot."""
        self.number, self.slot = number, 1 - self.slot
        written_df = write_table(df, f"{self.folder}/{self.slot}")
        write_file(self.spark, f"{self.folder}/{self.slot}/{self.marker}{number}")
        return written_df

    def _number_in(self, slot: int) -> int:
        names = list_folder(self.spark, f"{self.folder}/{slot}")
        return max(
            (
                int(name.removeprefix(self.marker))
                for name in names
                if name.startswith(self.marker)
            ),
            default=0,
        )
