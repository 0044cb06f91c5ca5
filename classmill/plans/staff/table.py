"""Column definitions for the staff table, and the stratified split shared by all staff jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.relational import cast_columns, nan_to_null, select_columns
from classmill.operators.sampling import stratified_split
from classmill.sources.tables import read_table
from classmill.workspace import materialize

ID = "employee_id"
LABEL = "is_promoted"
NUMERIC = [
    "no_of_trainings",
    "age",
    "previous_year_rating",
    "length_of_service",
    "avg_training_score",
]
CATEGORIES = [
    "department",
    "region",
    "education",
    "gender",
    "recruitment_channel",
    "awards_won",
]


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw staff table, including duplicates, and tag the integer columns that are not numeric features."""
    column_kinds = {ID: "id", LABEL: "label", "awards_won": "category"}
    return cast_columns(read_table(spark, data_dir, "employees"), column_kinds)


def deduplicate_staff(staff: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ID and `columns`, replace NaN with null and deduplicate. The result is materialized for reuse."""
    return materialize(
        nan_to_null(select_columns(staff, keep=[ID, *columns])).distinct()
    )


def split_staff(staff: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated staff with the label and `split_name`, a cheap comparison that need not be materialized."""
    return stratified_split(
        deduplicate_staff(staff, [*columns, LABEL]), ID, LABEL, few_classes=True
    )
