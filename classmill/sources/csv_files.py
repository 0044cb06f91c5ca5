"""Read and write single CSV files of any size whose quoted fields may contain line breaks (RFC 4180).

Spark reads a multiline CSV file in one task because a given line feed may or may not end a record. That depends only
on the parity of the preceding quote count (Ge et al. 2019), so this module reads the file in two parallel passes:

1. For each byte range, count quotes and line feeds, and speculatively find record starts for both initial parities.
2. Use a prefix sum over the ranges to resolve each range's parity and count the records and lines before it.
3. Re-read each range that contains a record start, from that record to the next range's first, and parse the fields.

No text is shuffled. Records end in LF or CRLF, empty lines between them are skipped, and empty fields and `NaN` are
treated as null. A task holds one range in memory, or one record if that is longer.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    lead,
    least,
    lit,
    make_valid_utf8,
    replace,
    row_number,
    transform,
    when,
    zeroifnull,
)

from classmill.functions.java import read_bytes
from classmill.operators.relational import evaluate_once
from classmill.sources.csv_exports import missing_to_null, strict_cast
from classmill.tasks import Batches, iter_rows, map_batches, map_to_rows
from classmill.workspace import (
    resolve_hadoop_path,
    materialize_with_metrics,
    qualify_path,
    short_lived_folder,
    eager_shuffle_cleanup,
    write_file,
)

RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16
QUOTE, COMMA, CR, LF = b'",\r\n'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
RANGE_STATS_SCHEMA = """path string, start bigint, quotes bigint, lines bigint,
    guesses array<struct<records: bigint, first: bigint, lines_before: bigint>>"""
RECORDS_SCHEMA = (
    "record bigint, first_line bigint, fields array<binary>, well_quoted boolean"
)


def read_csv_file(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read records as rows of `record_index` (0-based), `first_line` (1-based), the header's columns and `reason`.

    Columns are strings unless overridden in `types`. For invalid records, `reason` is 'bad_quotes', 'field_count' or
    'bad_number:<column>'. An unmatched quote also corrupts subsequent records, up to the next unmatched quote.
    """
    location = qualify_path(spark, str(path))
    spans, num_spans = _compute_record_spans(spark, location, range_bytes)
    header_df = _read_records(
        spans.filter(col("record") == 0).coalesce(1), location
    ).filter(col("record") == 0)
    header = next((row.fields for row in header_df.collect()), [])
    dtypes = dict.fromkeys(header, "string") | dict(types or {})
    if header and len(dtypes) != len(header):
        raise ValueError(
            f"the header of {path} repeats a name or lacks one of {list(types or {})}: {header}"
        )

    num_partitions = max(
        min(num_spans, spark.sparkContext.defaultParallelism),
        num_spans // RANGES_PER_TASK + 1,
    )
    records = _read_records(
        spans.repartitionById(num_partitions, "number"), location
    ).filter(col("record") > 0)
    records = evaluate_once(
        records,
        {
            f"text_{i}": missing_to_null(get("fields", i))
            for i in range(len(dtypes) or 1)
        },
    )
    reason = when(~col("well_quoted"), "bad_quotes").when(
        F.size("fields") != len(dtypes), "field_count"
    )
    values = []
    for i, (name, dtype) in enumerate(dtypes.items()):
        text = col(f"text_{i}")
        values.append(strict_cast(text, dtype).alias(name))
        reason = reason.when(
            text.isNotNull() & strict_cast(text, dtype).isNull(), f"bad_number:{name}"
        )
    return records.select(
        (col("record") - 1).alias("record_index"),
        "first_line",
        *values,
        reason.alias("reason"),
    )


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write `df` as one sorted CSV file with a header, quoting only fields that contain a comma, quote, CR or LF.

    Executors write part files to the shared folder. On a mounted file system, tasks then copy each part to its offset.
    On HDFS, parts are concatenated without copying. Other file systems cannot build a file in parallel and are rejected.
    """
    spark = df.sparkSession
    record = concat_ws(
        ",", *[_quote_field(df[f"`{name}`"].cast("string")) for name in df.columns]
    )
    header = [
        '"' + name.replace('"', '""') + '"' if re.search('[",\r\n]', name) else name
        for name in df.columns
    ]
    with short_lived_folder(spark) as parts_dir, eager_shuffle_cleanup(spark):
        if {
            qualify_path(spark, str(location)).split(":")[0]
            for location in (parts_dir, path)
        } not in ({"file"}, {"hdfs"}):
            raise ValueError(
                f"{path} and the shared folder must both be mounted, or both be on HDFS"
            )
        df.orderBy(*order_by).select(record).write.mode("append").options(
            compression="none", lineSep="\n"
        ).text(parts_dir)
        write_file(spark, f"{parts_dir}/header", f"{','.join(header)}\n".encode())
        _merge_part_files(spark, parts_dir, str(path))


def _quote_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def _merge_part_files(spark: SparkSession, folder: str, location: str) -> None:
    (source_fs, parts_dir), (target_fs, target) = resolve_hadoop_path(
        spark, folder
    ), resolve_hadoop_path(spark, location)
    statuses = {
        file.getPath().getName(): file
        for file in source_fs.listStatus(parts_dir)
        if file.getLen()
    }
    matches = {
        name: re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name) for name in statuses
    }
    part_names = sorted(
        (name for name in statuses if matches[name]),
        key=lambda name: [*map(int, matches[name].groups())],
    )
    files = [statuses[name] for name in ("header", *part_names)]
    if source_fs.getUri().getScheme() == "file":
        # Use the raw file system to avoid creating a checksum file that the tasks' writes would invalidate.
        target_fs.getRawFileSystem().create(target, True).close()
        sources = [str(source_fs.pathToFile(file.getPath())) for file in files]
        offsets = np.cumsum([0, *[file.getLen() for file in files[:-1]]])
        _write_parts_at_offsets(
            spark.createDataFrame(pa.table([sources, offsets], ["part", "offset"])),
            target_fs,
            target,
        )
        return
    hadoop, (first, *rest) = spark._jvm.org.apache.hadoop.fs, [
        file.getPath() for file in files
    ]
    if rest:
        source_fs.concat(first, _java_array(spark, hadoop.Path, rest))
    target_fs.mkdirs(target.getParent())
    target_fs.rename(
        first,
        target,
        _java_array(spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]),
    )


def _java_array(spark: SparkSession, java_class, values: Sequence):
    array = spark.sparkContext._gateway.new_array(java_class, len(values))
    array[:] = values
    return array


def _write_parts_at_offsets(parts: DataFrame, filesystem, target) -> None:
    """Copy each part file to its offset in `target`. Idempotent: retries write the same bytes at the same offsets."""
    path = filesystem.pathToFile(target).getAbsolutePath()

    def copy_parts(batches: Batches):
        for row in iter_rows(batches):
            with open(row["part"], "rb") as source, open(path, "r+b") as file:
                file.seek(row["offset"])
                shutil.copyfileobj(source, file)
            yield row

    map_to_rows(parts, copy_parts, "part string").write.format("noop").mode(
        "append"
    ).save()


def _compute_record_spans(
    spark: SparkSession, location: str, range_bytes: int
) -> tuple[DataFrame, int]:
    """Return record-aligned byte spans (`begin`, `end`, first `record`, `earlier_lines`) and the span count.

    The single window partition holds only a few numbers per range: several megabytes for a terabyte file.
    """
    filesystem, path = resolve_hadoop_path(spark, location)
    size = filesystem.getFileStatus(path).getLen()
    parallelism = spark.sparkContext.defaultParallelism
    stream = filesystem.open(path)
    try:
        data_start = len(BYTE_ORDER_MARK) * (
            bytes(stream.readNBytes(len(BYTE_ORDER_MARK))) == BYTE_ORDER_MARK
        )
    finally:
        stream.close()
    step = min(range_bytes, size // parallelism + 1)
    starts = spark.range(
        data_start,
        size,
        step,
        max(parallelism, size // (range_bytes * RANGES_PER_TASK)),
    ).toDF("start")

    def scan_ranges(batches: Batches):
        for row in iter_rows(batches):
            # Pad with a sentinel line feed before the first range and after the last.
            content = (
                b"\n" * (row["start"] == data_start)
                + row["content"]
                + b"\n" * (row["start"] + step >= size)
            )
            yield {
                "path": location,
                "start": row["start"],
                **_compute_range_stats(np.frombuffer(content, np.uint8)),
            }

    bounds = greatest(col("start") - 1, lit(data_start)), least(
        col("start") + step + 1, lit(size)
    )
    stats = map_to_rows(
        starts.withColumn("content", read_bytes(spark, lit(location), *bounds)),
        scan_ranges,
        RANGE_STATS_SCHEMA,
    )
    window = Window.partitionBy("path").orderBy("start")

    def sum_preceding(column: str) -> Column:
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    parity_match = get("guesses", (sum_preceding("quotes") % 2).cast("int"))
    resolved = stats.withColumns(
        {"found": parity_match, "lines": sum_preceding("lines")}
    ).filter(col("found.records") > 0)
    span_start = col("start") + col("found.first")
    spans = resolved.select(
        row_number().over(window).alias("number"),
        span_start.alias("begin"),
        coalesce(lead(span_start).over(window), lit(size)).alias("end"),
        sum_preceding("found.records").alias("record"),
        (col("lines") + col("found.lines_before")).alias("earlier_lines"),
    )
    return materialize_with_metrics(spans, count("*"))


def _compute_range_stats(padded: np.ndarray) -> dict:
    """Count quotes, lines and records per quote parity in a byte range padded with one extra byte on each side."""
    data = padded[1:-1]
    quotes = np.flatnonzero(data == QUOTE)
    newlines = np.flatnonzero(data == LF)
    line_starts = np.flatnonzero(padded[:-2] == LF)
    line_starts = line_starts[
        (data[line_starts] != LF)
        & ((data[line_starts] != CR) | (padded[line_starts + 2] != LF))
    ]
    candidates = []
    for parity in (0, 1):
        record_starts = line_starts[np.searchsorted(quotes, line_starts) % 2 == parity]
        first = record_starts[0] if len(record_starts) else 0
        candidates.append(
            {
                "records": len(record_starts),
                "first": first,
                "lines_before": np.searchsorted(newlines, first),
            }
        )
    return {"quotes": len(quotes), "lines": len(newlines), "guesses": candidates}


def _read_records(spans: DataFrame, location: str) -> DataFrame:
    def parse_spans(batches: Batches) -> Batches:
        return (
            _parse_span(row["content"], row["record"], row["earlier_lines"])
            for row in iter_rows(batches)
        )

    content = read_bytes(spans.sparkSession, lit(location), "begin", "end")
    records = map_batches(
        spans.withColumn("content", content), parse_spans, RECORDS_SCHEMA
    )
    return records.withColumn(
        "fields",
        transform("fields", lambda field: make_valid_utf8(field.cast("string"))),
    )


def _parse_span(content: bytes, record_offset: int, line_offset: int) -> pa.RecordBatch:
    """Parse a span into records. Sentinel line feeds at both ends avoid special-casing the first and last record."""
    data = np.frombuffer(b"\n" + content + b"\n", np.uint8)
    quotes = np.flatnonzero(data == QUOTE)
    delimiters = np.flatnonzero((data == COMMA) | (data == LF))
    newlines = delimiters[data[delimiters] == LF]
    delimiters = np.append(
        delimiters[:-1][np.searchsorted(quotes, delimiters[:-1]) % 2 == 0],
        delimiters[-1],
    )
    terminator_indices = np.flatnonzero(data[delimiters] == LF)
    ends = delimiters[terminator_indices]
    has_cr = data[ends[1:] - 1] == CR

    opening, closing = quotes[0::2], quotes[1::2]
    next_byte = data[closing + 1]
    is_valid_close = np.isin(next_byte, [COMMA, LF, QUOTE]) | (next_byte == CR) & (
        data.take(closing + 2, mode="clip") == LF
    )
    invalid_quotes = [
        opening[~np.isin(data[opening - 1], [COMMA, LF, QUOTE])],
        closing[~is_valid_close],
        opening[len(closing) :],
    ]
    well_quoted = ~np.isin(
        np.arange(1, len(ends)), np.searchsorted(ends, np.concatenate(invalid_quotes))
    )

    # In an escaped quote (""), the first quote closes the field and the second reopens it. Keep only the second.
    dropped = np.sort(
        np.concatenate(
            [
                delimiters,
                ends[1:][has_cr] - 1,
                closing,
                opening[data[opening - 1] != QUOTE],
            ]
        )
    )
    field_offsets = delimiters - np.searchsorted(dropped, delimiters)
    buffers = [
        None,
        pa.py_buffer(field_offsets.astype(np.int32)),
        pa.py_buffer(np.delete(data, dropped)),
    ]
    values = pa.Array.from_buffers(pa.binary(), len(delimiters) - 1, buffers)
    fields = pa.ListArray.from_arrays(terminator_indices.astype(np.int32), values)
    non_empty = np.flatnonzero(np.diff(ends) > 1 + has_cr)
    first_line = line_offset + 1 + np.searchsorted(newlines, ends[non_empty])
    columns = [
        record_offset + np.arange(len(non_empty)),
        first_line,
        fields.take(non_empty),
        well_quoted[non_empty],
    ]
    return pa.record_batch(columns, ["record", "first_line", "fields", "well_quoted"])
