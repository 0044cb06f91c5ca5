"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.workspace import exists

EMPLOYEE_COLUMNS = {
    "employee_id": "bigint",
    "department": "string",
    "region": "string",
    "education": "string",
    "gender": "string",
    "recruitment_channel": "string",
    "no_of_trainings": "int",
    "age": "int",
    "previous_year_rating": "double",
    "length_of_service": "int",
    "awards_won": "int",
    "avg_training_score": "double",
    "is_promoted": "int",
}

SCHEMAS = {
    "employees": ", ".join(
        f"{name} {dtype}" for name, dtype in EMPLOYEE_COLUMNS.items()
    ),
    "employee_files": "path string, content string",
    "promotion_scores": "run_id bigint, employee_id bigint, split_name string, score double",
    "class_scores": "run_id bigint, example_id bigint, task string, label int, probs array<float>",
    "training_runs": """
        run_id bigint, phase string, task string, first_epoch int,
        loss array<double>, val_loss array<double>, accuracy array<double>, val_accuracy array<double>,
        f1 array<double>, val_f1 array<double>""",
    "trial_files": """
        save_id bigint, search_name string, started_at timestamp, max_epochs int, trial_id string,
        saved_at timestamp, body string""",
    "flower_shards": "path string, content binary",
    "digit_files": "path string, content binary",
    "pet_photos": "photo_id bigint, label int, height int, width int, pixels binary",
    "camera_frames": """
        frame_id bigint, camera_id bigint, app string, requested boolean, captured_at timestamp,
        received_at timestamp, height int, width int, pixels binary""",
    "class_names": "task string, class_index int, class_name string",
    "stored_models": """
        model_name string, task string,
        features array<struct<name: string, fill: double, centre: double, spread: double>>,
        layers array<struct<kind: string, activation: string, rate: double, l2: double,
                            shape: array<int>, kernel: array<float>, bias: array<float>>>,
        onnx binary""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream requires a directory or a glob. The braces make the path a glob, so a single file also works.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read the `schema` columns of the table at `path`, or return an empty DataFrame if the path does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return spark.range(0).select(
            [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side parameters or results. Keys not in `schema` are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
