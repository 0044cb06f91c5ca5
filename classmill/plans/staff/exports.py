"""Jobs that ingest staff data from CSV exports.

Every job reads the `employee_files` table, or the `*.csv` files under `files_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from classmill.sources.csv_exports import (
    infer_column_types,
    parse_exports,
    read_exports,
)
from classmill.sources.sinks import write_validated
from classmill.sources.tables import EMPLOYEE_COLUMNS, read_table
from classmill.workspace import resolve_output_folder


def read_staff_exports(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports as (`path`, `content`) rows."""
    return (
        read_exports(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "employee_files")
    )


def validate_staff_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, with a `reason` if it is not a valid employee record."""
    nullable_columns = ("education", "previous_year_rating", "avg_training_score")
    return parse_exports(
        files, EMPLOYEE_COLUMNS, nullable_columns, flags=("awards_won", "is_promoted")
    )


def employee_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports into a typed table: one row per valid line, with its source file path.

    Writes `employees/usable=true`, and invalid lines to `quarantine` with their raw text and rejection reason.
    """
    out_dir = resolve_output_folder(spark, out_dir, "employee_csv_ingest")
    lines = validate_staff_lines(read_staff_exports(spark, data_dir, files_dir))
    lines = lines.withColumn("line", when(col("reason").isNotNull(), col("line")))
    return write_validated(lines, out_dir, "employees", ["path", "line"]).drop("line")


def employee_csv_column_types(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Infer column types separately for each export to detect schema drift between files."""
    return infer_column_types(read_staff_exports(spark, data_dir, files_dir))
