"""Jobs that score the staff table with stored or newly trained promotion models. Employees are deduplicated first."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.functions.decisions import apply_threshold
from classmill.operators.model_tables import (
    MAX_BROADCAST_BYTES,
    input_columns,
    score_with_store,
)
from classmill.operators.sampling import in_split
from classmill.operators.scoring import evaluate, score_with_each
from classmill.plans.staff.features import RAW_INPUTS
from classmill.plans.staff.table import (
    ID,
    LABEL,
    deduplicate_staff,
    read_staff,
    split_staff,
)
from classmill.sources.feature_store import get_features_path, load_features
from classmill.sources.model_store import (
    validate_tensor_shapes,
    collect_models,
    load_models,
    compute_weight_penalties,
)
from classmill.sources.sinks import write_table
from classmill.sources.tables import read_table
from classmill.tasks import repartition_small_scan
from classmill.workspace import materialize, resolve_output_folder


def promotion_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    max_model_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the promotion probability and the prediction at a 0.5 threshold for each employee and stored model.

    Each model imputes and scales its inputs with its saved statistics. Any number of stored models is supported; a task
    holds about `max_model_bytes` of them. If `trained_dir` is set to a training job's output folder, that job's models
    are used instead, each with its own fitted feature pipeline. Writes `scores`, partitioned by model.
    """
    models = _load_saved_models(spark, data_dir, trained_dir, max_bytes=max_model_bytes)
    scores = models.score(
        repartition_small_scan(
            deduplicate_staff(read_staff(spark, data_dir), models.columns), ID
        ),
        keep=[ID],
    )
    predictions = scores.withColumn("predicted", apply_threshold(col("score")))
    return write_table(
        predictions,
        f"{resolve_output_folder(spark, out_dir, 'promotion_predict')}/scores",
        ["model_name"],
    )


def promotion_evaluate_models(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Evaluate each stored promotion model on the test split, returning its regularised loss and all training metrics.

    If `trained_dir` is set, use the models saved there by training or tuning jobs. `model` selects one by name.
    """
    models = _load_saved_models(spark, data_dir, trained_dir, model)
    test = in_split(
        split_staff(read_staff(spark, data_dir), models.columns), "test"
    ).withColumn("label", col(LABEL))
    return evaluate(
        materialize(models.score(test, keep=[ID, "label"])),
        compute_weight_penalties(models.table),
        order_by=[ID],
    )


@dataclass(frozen=True)
class _SavedModels:
    """A `table` of models, the staff `columns` they require, and their scoring function `score(employees, keep=...)`."""

    table: DataFrame
    columns: Sequence[str]
    score: Callable[..., DataFrame]


def _load_saved_models(
    spark: SparkSession,
    data_dir: str,
    trained_dir: str | None,
    model_name: str | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> _SavedModels:
    if trained_dir:
        table = load_models(spark, f"{trained_dir}/models")
    else:
        table = validate_tensor_shapes(read_table(spark, data_dir, "stored_models"))
    table = table.filter(
        (col("task") == "promotion")
        & (col("model_name") == model_name if model_name else lit(True))
    )
    if model_name and table.isEmpty():
        raise LookupError(f"there is no promotion model named {model_name!r}")
    if not trained_dir:
        columns = input_columns(table)
        return _SavedModels(
            table,
            columns,
            partial(
                score_with_store, models=table, columns=columns, max_bytes=max_bytes
            ),
        )
    models = collect_models(table)
    pipelines = {
        model.name: load_features(spark, get_features_path(trained_dir, model.name))
        for model in models
    }
    return _SavedModels(
        table,
        RAW_INPUTS,
        partial(score_with_each, models=models, preparations=pipelines),
    )
