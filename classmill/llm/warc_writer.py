"""Write web pages as WARC 1.1 archives (ISO 28500), deduplicating large payloads.

Each page becomes one record regardless of size. Extra columns are ignored, and empty input produces no records.
"""

from __future__ import annotations

import gzip
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    when,
)

from classmill.operators.relational import attach, salted_left_join
from classmill.tasks import Batches, map_batches
from classmill.workspace import materialize, drop_scratch_tables, eager_shuffle_cleanup

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to `output_dir`, which must not exist yet.

    With `compress`, each record is a separate gzip member. The payload is the UTF-8 encoded HTML, or empty if null.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the largest `page_id` become response
    records, and the rest become revisit records containing only the HTTP header. IDs are stored in the `Page-ID` and
    `Refers-To-Page-ID` fields. A null ID sorts lowest and its field is omitted; a null URL is written as about:blank.
    Duplicate rows each produce a record.
    """
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha1(payload).alias("digest")
    pages = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload"), digest
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        revisits = _find_revisits(pages.filter(length("payload") >= min_revisit_bytes))
        joined = attach(pages, revisits, ["page_id", "digest"], "left")
        records = joined.select(
            _format_record(date or datetime.now(UTC)).cast("binary").alias("record")
        )
        # Spark's text sink writes bytes unchanged, supports any file system, and commits only successful tasks. It
        # appends a separator to every row, so each record omits its trailing bytes and the separator restores them.
        rows, line_sep = (
            (map_batches(records, _compress_batches, records.schema), "\0")
            if compress
            else (records, 2 * CRLF)
        )
        rows.select(col("record").cast("string")).write.text(
            output_dir, compression="none", lineSep=line_sep
        )
        drop_scratch_tables(revisits)


def _find_revisits(large_pages: DataFrame) -> DataFrame:
    """Return (`page_id`, `digest`, `refers_to`) for each revisit, joining without payloads and salting skewed keys."""
    digests = materialize(large_pages.select("page_id", "digest"))
    responses = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("copies")
    )
    joined = salted_left_join(
        digests,
        responses.filter(col("copies") > 1).drop("copies"),
        "digest",
        ["page_id"],
    )
    is_revisit = col("refers_to").isNotNull() & ~col("page_id").eqNullSafe(
        col("refers_to")
    )
    revisits = materialize(joined.filter(is_revisit).distinct())
    drop_scratch_tables(digests)
    return revisits


def _format_record(date: datetime) -> Column:
    """Format a WARC record's header and content block, without the two trailing CRLFs."""
    is_revisit = col("refers_to").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    uri = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + length(body),
    }
    return concat(
        _format_header("WARC/1.1", warc_fields), http_header, body.cast("string")
    )


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format the header lines and the terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit record can reference its response record without a lookup."""
    hex_digest = md5(concat_ws(":", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_batches(batches: Batches) -> Batches:
    for batch in batches:
        members = (_to_gzip_member(record.as_py()) for record in batch["record"])
        yield pa.record_batch({"record": pa.array(members, pa.binary())})


def _to_gzip_member(record: bytes) -> bytes:
    """Terminate the record, compress it as a gzip member and strip the trailing zero byte.

    For records of 16 MiB or more the last byte is nonzero, so an empty member is appended to provide the zero.
    """
    member = gzip.compress(record + 2 * CRLF.encode(), GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
