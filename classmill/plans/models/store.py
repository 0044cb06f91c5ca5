"""Jobs that save, load and summarise stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.sources.model_store import (
    describe_layers,
    load_models,
    explode_tensors,
    save_models,
)
from classmill.sources.tables import read_table
from classmill.workspace import resolve_output_folder

PICTURE_SHAPES = {
    "digits": (28, 28, 1),
    "pets": (100, 100, 1),
    "flowers": (224, 224, 3),
}


def model_store_save_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all stored models to the `models` store, then reload them and return their tensors."""
    store_path = (
        f"{resolve_output_folder(spark, out_dir, 'model_store_save_load')}/models"
    )
    save_models(read_table(spark, data_dir, "stored_models"), store_path)
    return explode_tensors(load_models(spark, store_path))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers of each stored model, with their output shapes and parameter counts."""
    return describe_layers(read_table(spark, data_dir, "stored_models"), PICTURE_SHAPES)
