"""Read and parse CSV exports that may have varying column order or malformed lines.

Spark's CSV reader applies one header to all files, so this module parses each file against its own header,
using only column expressions. Fields may be double-quoted, with embedded quotes escaped by doubling, but
cannot contain line breaks. Empty fields and `NaN` are treated as null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from classmill.functions.numeric import integer_divide
from classmill.operators.relational import attach, evaluate_once, nan_to_null
from classmill.tasks import extract_and_repartition
from classmill.workspace import materialize

FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NULL_VALUES = ("", "NaN")
INFERRED_TYPES = ["bigint", "double", "string"]

CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
LINES_PER_CHUNK = 1000


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files that share one header, inferring the schema if none is given.

    For quoted line breaks, see `csv_files.read_csv_file`.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return nan_to_null(
        spark.read.csv(path, schema=schema, inferSchema=schema is None, **options)
    )


def read_exports(
    spark: SparkSession, folder: str, whole_up_to: int = 128 << 20
) -> DataFrame:
    """Read the `*.csv` files under `folder` as (`path`, `content`) rows for the parsers in this module.

    Files larger than `whole_up_to` bytes are read in parallel and split into chunks, each starting with the header.
    """
    is_small = col("_metadata.file_size") <= whole_up_to
    small_files = spark.read.text(folder, wholetext=True, **CSV_FILE_OPTIONS).filter(
        is_small
    )
    large_file_lines = spark.read.text(folder, lineSep="\n", **CSV_FILE_OPTIONS).filter(
        ~is_small
    )
    return _to_file_rows(small_files).union(_chunk_lines(large_file_lines))


def stream_exports(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the `*.csv` files that arrive under `folder`, one row per file."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_file_rows(reader.text(folder, wholetext=True, **CSV_FILE_OPTIONS))


def parse_exports(
    files: DataFrame,
    types: Mapping[str, str],
    nullable: Collection[str] = (),
    flags: Collection[str] = (),
) -> DataFrame:
    """Parse each data line into a row with its `path`, raw `line`, typed values and a `reason` if it is invalid.

    Each header must contain exactly the columns in `types`. Only `nullable` columns may be null, and `flags`
    columns must be 0 or 1.
    """
    header = col("header")
    indices = array([array_position(header, name).cast("int") - 1 for name in types])
    lines = _split_lines(
        files, when(sort_array(header) == lit(sorted(types)), indices).alias("places")
    )
    raw_values = {
        name: missing_to_null(get("fields", col("places")[i]))
        for i, name in enumerate(types)
    }
    lines = evaluate_once(
        lines, {f"_{name}": raw_value for name, raw_value in raw_values.items()}
    )
    lines = evaluate_once(
        lines,
        {name: strict_cast(col(f"_{name}"), dtype) for name, dtype in types.items()},
    )

    reason = when(col("places").isNull(), "bad_header").when(
        size("fields") != len(types), "field_count"
    )
    for name in types:
        reason = reason.when(
            col(name).isNull() & col(f"_{name}").isNotNull(), f"bad_number:{name}"
        )
        if name not in nullable:
            reason = reason.when(col(name).isNull(), f"missing:{name}")
        if name in flags:
            reason = reason.when(~col(name).isin(0, 1), f"bad_flag:{name}")
    return lines.select("path", "line", *types, reason.alias("reason"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, counting lines that match the header and their non-null values."""
    lines = _split_lines(files, col("header"), posexplode_outer)
    valid_fields = when(array_size("fields") == array_size("header"), col("fields"))
    cells = lines.select(
        "path",
        valid_fields.alias("fields"),
        posexplode("header").alias("place", "column_name"),
    )

    value = missing_to_null(get("fields", "place"))
    type_rank = (
        when(strict_cast(value, "bigint").isNotNull(), 0)
        .when(value.rlike(DECIMAL_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    cells = cells.select(
        "path",
        "column_name",
        col("fields").isNotNull().alias("fits"),
        type_rank.alias("width"),
    )
    return cells.groupBy("path", "column_name").agg(
        count_if("fits").alias("line_count"),
        count("width").alias("filled_count"),
        get(lit(INFERRED_TYPES), F.max("width")).alias("inferred_type"),
    )


def _to_file_rows(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("path"), col("value").alias("content")
    )


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group the lines of large files into chunks, prepending the file's header to every chunk after the first."""
    numbered = lines.filter(~col("value").isin("", "\r")).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        "value",
    )
    text = array_join(sort_array(collect_list(struct("number", "value"))).value, "\n")
    chunk_key = struct(
        "block", integer_divide(col("number"), LINES_PER_CHUNK).alias("piece")
    )
    chunks = materialize(
        numbered.groupBy("path", chunk_key.alias("place")).agg(
            concat(text, lit("\n")).alias("text")
        )
    )
    headers = chunks.groupBy("path").agg(
        F.min("place").alias("first"),
        min_by(substring_index("text", "\n", 1), "place").alias("header"),
    )
    content = concat_ws("\n", when(col("place") != col("first"), col("header")), "text")
    return attach(chunks, materialize(headers), ["path"]).select(
        "path", content.alias("content")
    )


def _extract_header(files: DataFrame) -> DataFrame:
    """Split each file into its `header` column names and its remaining non-empty `lines`."""
    content = col("content")
    text = when(
        content.startswith("\N{BYTE ORDER MARK}"), substr(content, lit(2))
    ).otherwise(content)
    files = evaluate_once(files, {"all_lines": array_remove(split(text, "\r?\n"), "")})
    return files.select(
        "path",
        _split_fields(get("all_lines", 0)).alias("header"),
        F.slice("all_lines", 2, size("all_lines")).alias("lines"),
    )


def _split_lines(
    files: DataFrame, header_expr: Column, explode: Callable = posexplode
) -> DataFrame:
    """Return one row per data `line` with its `path`, `fields` and `header_expr`, which is evaluated once per file."""

    def explode_lines(df: DataFrame) -> DataFrame:
        per_file = _extract_header(df).select("path", header_expr, "lines")
        return per_file.select("*", explode("lines").alias("number", "line")).drop(
            "lines"
        )

    return evaluate_once(
        extract_and_repartition(files, explode_lines, "path", "number"),
        {"fields": _split_fields(col("line"))},
    )


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def missing_to_null(field: Column) -> Column:
    """Replace the missing-value markers in `NULL_VALUES` with null."""
    return when(~field.isin(*NULL_VALUES), field)


def strict_cast(text: Column, dtype: str) -> Column:
    """Cast `text` to `dtype`, returning null for invalid values. Accepts fewer formats than Spark's cast."""
    if dtype == "string":
        return text
    if dtype == "double":
        value = text.try_cast(dtype)
        return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
