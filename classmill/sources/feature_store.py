"""Persist fitted feature pipelines so that new data is transformed exactly like the training data.

Each save creates a numbered version folder that `PipelineModel.load` can read. Loading uses the latest complete
version, so a failed save does not affect readers, and a running stream keeps the version it started with.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from classmill.operators.pipelines import FittedFeatures
from classmill.sources.sinks import safe_folder_name
from classmill.workspace import exists, list_folder, write_file

SUCCESS_MARKER = "_SUCCESS"


def get_features_path(out_dir: str, model_name: str) -> str:
    """Return the model-specific path where a training job stores its fitted feature pipeline."""
    return f"{out_dir}/model_features/{safe_folder_name(model_name)}"


def save_features(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Save a fitted pipeline as a new version under `path`, superseding earlier versions."""
    folder = f"{path}/{max(_list_versions(spark, path), default=0) + 1}"
    pipeline.write().session(spark).save(folder)
    write_file(spark, f"{folder}/{SUCCESS_MARKER}")


def find_latest_features_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest version folder under `path` that has a success marker, or None if there is none."""
    folders = [
        f"{path}/{version}"
        for version in sorted(_list_versions(spark, path), reverse=True)
    ]
    return next(
        (folder for folder in folders if exists(spark, f"{folder}/{SUCCESS_MARKER}")),
        None,
    )


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """Load the latest pipeline written by `save_features`, for use on a batch or streaming DataFrame."""
    if not (folder := find_latest_features_path(spark, path)):
        raise LookupError(f"no fitted features were saved to {path}")
    return FittedFeatures(PipelineModel.read().session(spark).load(folder).stages)


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name) for name in list_folder(spark, str(path)) if name.isdigit()]
