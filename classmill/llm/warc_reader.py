"""Read WARC archives in parallel splits, verifying record boundaries by following the record chain.

A task that starts mid-file cannot distinguish a record from the same bytes inside a payload, such as a nested archive.
It therefore only emits *candidates*: each offset at which a record parses, along with its successor's offset. The real
records are exactly those reachable from the start of the file. Pointer jumping finds them in a logarithmic number of
steps: first within each split, which leaves one hop per split, then across splits using joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.llm.exchange import iter_block_rows, map_blocks
from classmill.llm.warc_records import Archive, split_http
from classmill.tasks import Batches, map_batches, compute_partition_count
from classmill.workspace import materialize, drop_scratch_tables

CANDIDATES_SCHEMA = """path string, size bigint, split bigint,
    offsets array<bigint>, successors array<bigint>, exits array<bigint>"""
RECORDS_SCHEMA = """path string, offset bigint, fields map<string, string>, http_fields map<string, string>, payload binary,
    damaged boolean"""


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives under `folder` as one row per record: `path`, `offset`, WARC `fields`, `http_fields`, `payload`.

    Header names are lowercased, and empty files yield no records. If the record chain breaks before the end of a file,
    the job fails when `strict` is set. Otherwise a row flagged `damaged` reports the offset of the break, after which
    no records can be verified.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    last_split = floor((col("length") - 1) / split_bytes)
    split_idx = explode(sequence(lit(0), last_split)).alias("split")
    splits = files.select("path", col("length").alias("size"), split_idx)
    num_splits, max_hops = splits.agg(
        count("*"), coalesce(F.max("split"), lit(0))
    ).first()
    num_tasks = max(1, min(num_splits, compute_partition_count(splits)))
    candidates = materialize(
        map_blocks(
            splits.repartition(num_tasks),
            partial(_scan_candidates, split_bytes),
            CANDIDATES_SCHEMA,
        )
    )

    entry_offsets = _find_entry_offsets(candidates, max_hops).withColumn(
        "split", floor(col("entry") / split_bytes)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_splits(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(list(_read_split_records(split, strict)), schema)
            for split in iter_block_rows(batches)
        )

    return map_batches(
        candidates.join(entry_offsets, ["path", "split"]).repartition(num_tasks),
        read_splits,
        RECORDS_SCHEMA,
    )


def _scan_candidates(split_bytes: int, split: dict) -> dict:
    """Scan a split for candidate records and return their offsets, successors and exits.

    An exit is the first offset in a candidate's chain that is not a candidate of this split, usually in a later split.
    """
    start = split["split"] * split_bytes
    with closing(Archive(split["path"])) as archive:
        magic_offsets = archive.magic_offsets(start, start + split_bytes)
        links = [
            (offset, record.successor)
            for offset in magic_offsets
            if (record := archive.record_at(offset, with_block=False))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    tail_idx = _successor_indices(offsets, successors)
    for _ in range(len(tail_idx).bit_length()):
        tail_idx = tail_idx[tail_idx]
    row = {
        **split,
        "offsets": offsets,
        "successors": successors,
        "exits": successors[tail_idx],
    }
    return {name: [value] for name, value in row.items()}


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor within the split, or its own index if there is none."""
    return np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )


def _find_entry_offsets(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return (`path`, `entry`) for each offset where the record chain from byte 0 enters a split or breaks."""
    hops = candidates.select(
        "path", "size", inline(arrays_zip("offsets", "exits"))
    ).where("exits < size")
    hops = hops.select(
        "path", col("offsets").alias("entry"), col("exits").alias("target")
    )
    reached = candidates.where(col("split") == 0).select(
        "path", lit(0).cast("bigint").alias("entry")
    )
    possible_entries = reached.union(hops.select("path", "target").distinct())
    jumps = materialize(hops.join(possible_entries, ["path", "entry"], "left_semi"))
    # After round r, `reached` holds the first 2^r entries and each jump spans 2^r hops.
    # Allow one extra hop, which may lead to a break in the chain.
    for rounds_left in reversed(range((max_hops + 1).bit_length())):
        previous_tables = reached, jumps
        reached = materialize(
            reached.union(
                reached.join(jumps, ["path", "entry"]).select("path", "target")
            )
        )
        if rounds_left:
            doubled = jumps.toDF("path", "entry", "via").join(
                jumps.toDF("path", "via", "target"), ["path", "via"]
            )
            jumps = materialize(doubled.select("path", "entry", "target"))
        drop_scratch_tables(*previous_tables)
    return reached


def _read_split_records(split: dict, strict: bool) -> Iterator[dict]:
    """Yield the records in a split that are reachable from its entry offset."""
    offsets = split["offsets"].to_numpy()
    reachable = offsets == split["entry"]
    jump_idx = _successor_indices(offsets, split["successors"].to_numpy())
    if not reachable.any():
        if strict:
            raise ValueError(
                f"{split['path']} is damaged: no WARC record starts at byte {split['entry']}"
            )
        yield {"path": split["path"], "offset": split["entry"], "damaged": True}
    for _ in range(len(offsets).bit_length()):
        reachable[jump_idx[reachable]] = True
        jump_idx = jump_idx[jump_idx]
    with closing(Archive(split["path"])) as archive:
        for offset in offsets[reachable].tolist():
            if (record := archive.record_at(offset)).fields is not None:
                http_fields, payload = split_http(record)
                columns = {
                    "fields": record.fields,
                    "http_fields": http_fields,
                    "payload": payload,
                }
                yield {
                    "path": split["path"],
                    "offset": offset,
                    **columns,
                    "damaged": False,
                }
