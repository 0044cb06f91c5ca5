"""Import and export of free-text tables as a single large CSV file with multiline quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.sources.csv_files import read_csv_file, write_csv_file
from classmill.sources.sinks import write_validated
from classmill.sources.tables import SCHEMAS, read_table
from classmill.workspace import resolve_output_folder


def csv_multiline_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_file: str | None = None,
    columns: str = SCHEMAS["documents"],
) -> DataFrame:
    """Load a CSV file of any size in parallel, keeping multiline records intact and numbering records in file order.

    The header of `csv_file` must include every field in the `columns` schema; extra columns are loaded as strings.
    If `csv_file` is omitted, the `documents` table is first exported to `documents.csv` in ID order, as a
    round-trip check of the export.

    Writes valid records to `records/usable=true`, and the index and line of each malformed record to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "csv_multiline_load")
    if not csv_file:
        csv_file = f"{out_dir}/documents.csv"
        write_csv_file(
            read_table(spark, data_dir, "documents"), csv_file, order_by=["doc_id"]
        )
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(columns)
    }
    return write_validated(
        read_csv_file(spark, csv_file, types),
        out_dir,
        "records",
        ["record_index", "first_line"],
    )
