"""Model inference on batch or streaming DataFrames. The model is broadcast, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from classmill.functions.numeric import present
from classmill.kernels.network import Network
from classmill.operators.binary_metrics import (
    batch_mean_f1,
    binary_losses,
    binary_metrics,
    pr_auc_binned,
)
from classmill.operators.inputs import Inputs, Vectors
from classmill.tasks import Batches, map_batches, matrix_to_list_array, rebatch

MAX_MODEL_BYTES = 1 << 30
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class OnnxModel:
    """A serialized ONNX model with a single float input, and the name of the output to use.

    If `side` is set, images must be resized to that side length. If `head` is set, the ONNX model acts as its
    backbone and the head produces the final outputs.
    """

    content: bytes = field(repr=False)
    output: str
    side: int | None = None
    head: Network | None = None


@dataclass(frozen=True)
class Model:
    """A named network. `features` lists a tabular model's inputs as (column, fill value, centre, scale)."""

    name: str
    task: str
    network: Network
    features: Sequence[tuple[str, float, float, float]] = ()
    onnx: bytes = field(default=b"", repr=False)

    def input_vector(self) -> Column:
        return array(
            [
                (coalesce(present(name), lit(fill)) - centre) / scale
                for name, fill, centre, scale in self.features
            ]
        )


def broadcast_model(
    spark: SparkSession, model: Network | OnnxModel | list[Network]
) -> Broadcast:
    """Broadcast a model or a list of networks for reuse across `predict` calls."""
    models = model if isinstance(model, list) else [model]
    size = sum(
        len(m.content) if isinstance(m, OnnxModel) else m.weights.nbytes for m in models
    )
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"every task holds the model, and {size} bytes are too many for that; see model_tables"
        )
    return spark.sparkContext.broadcast(model)


def predict(
    df: DataFrame,
    model: Network | OnnxModel | list[Network] | Broadcast,
    **outputs: Inputs,
) -> DataFrame:
    """Replace the input columns with the model's output vectors, one column per input reader in `outputs`.

    For example, `predict(df, network, probs=Pictures())` adds `probs`. Rows with missing input get null. Networks
    run in double precision with dropout disabled, and feature maps are reduced by global average pooling.
    A list of networks must contain one network per output.
    """
    model_bc = (
        model
        if isinstance(model, Broadcast)
        else broadcast_model(df.sparkSession, model)
    )
    passthrough_df = df.drop(
        *[name for inputs in outputs.values() for name in inputs.columns]
    )
    passthrough_cols = passthrough_df.columns

    def score_batches(batches: Batches) -> Batches:
        models = (
            model_bc.value
            if isinstance(model_bc.value, list)
            else [model_bc.value] * len(outputs)
        )
        scorers = [
            (name, reader, *_build_inference_fn(m))
            for (name, reader), m in zip(outputs.items(), models, strict=True)
        ]
        for batch in batches:
            for chunk in rebatch([batch], ROWS_PER_BATCH):
                scored = {
                    name: _outputs(run, reader.stacks(chunk, dtype), len(chunk))
                    for name, reader, run, dtype in scorers
                }
                yield pa.record_batch(
                    {name: chunk[name] for name in passthrough_cols} | scored
                )

    output_cols = dict.fromkeys(outputs, lit(None).cast("array<double>"))
    return map_batches(
        df, score_batches, passthrough_df.withColumns(output_cols).schema
    )


def predict_score(
    df: DataFrame, model: Network | Broadcast, inputs: Inputs = Vectors()
) -> DataFrame:
    """Run `predict` for a single-output model and return the result in a double `score` column."""
    return predict(df, model, score=inputs).withColumn("score", col("score")[0])


def extract_features(
    df: DataFrame, backbone: Network | OnnxModel, inputs: Inputs
) -> DataFrame:
    """Replace each image with its `embedding` from a frozen backbone."""
    embeddings_df = predict(df, backbone, embedding=inputs)
    return embeddings_df.withColumn("embedding", col("embedding").cast("array<float>"))


def score_with_each(
    df: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    preparations: Mapping[str, Callable] | None = None,
) -> DataFrame:
    """Score `df` with every tabular model in a single pass.

    Returns `model_name`, the `keep` columns and `score` for each model and input row. `preparations` maps model
    names to the fitted preprocessing steps that derive each model's inputs from the columns of `df`.
    """
    if not models:
        return df.select(
            lit("").alias("model_name"), *keep, lit(0.0).alias("score")
        ).limit(0)
    rows = df.select(struct("*").alias("_row"))
    names = [f"_model_{index}" for index in range(len(models))]
    for name, model in zip(names, models):
        preprocess = (preparations or {}).get(model.name, lambda x: x)
        rows = preprocess(rows.select("*", "_row.*")).select(
            *rows.columns, model.input_vector().alias(name)
        )
    inputs_df = rows.select(*[f"_row.{name}" for name in keep], *names)
    scored_df = predict(
        inputs_df,
        [model.network for model in models],
        **{name: Vectors(name) for name in names},
    )
    scores = map_from_arrays(
        lit([model.name for model in models]), array([col(name)[0] for name in names])
    )
    return scored_df.select(*keep, explode(scores).alias("model_name", "score")).select(
        "model_name", *keep, "score"
    )


def evaluate(
    cases: DataFrame,
    penalties: DataFrame,
    order_by: Sequence[str],
    batch_size: int = 32,
) -> DataFrame:
    """Compute all training metrics per `model_name` from labelled scores, scanning `cases` once per metric.

    `loss` is the cross-entropy plus the model's `penalty` from `penalties`.
    """
    keys = ["model_name"]
    metric_dfs = [
        binary_metrics(cases, keys),
        binary_losses(cases, keys),
        batch_mean_f1(cases, keys, order_by, batch_size),
        pr_auc_binned(cases, keys),
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, keys, "left"), metric_dfs, penalties
    )
    return joined_df.fillna(0, ["cases", "precision", "recall", "pr_area"]).select(
        *keys,
        "cases",
        "penalty",
        (col("penalty") + col("cross_entropy")).alias("loss"),
        *("accuracy", "precision", "recall", "batch_f1", "pr_area"),
    )


def _build_inference_fn(
    model: Network | OnnxModel,
) -> tuple[Callable[[np.ndarray], np.ndarray], type]:
    if isinstance(model, Network):
        float64_network = Network(model.layers, model.weights.astype(np.float64))
        return lambda x: float64_network.forward(x, rowwise=True), np.float64
    session = _onnx_session(model.content)
    head = _build_inference_fn(model.head)[0] if model.head else None

    def run_inference(x: np.ndarray) -> np.ndarray:
        (output,) = session.run([model.output], {session.get_inputs()[0].name: x})
        return head(_pool_spatial_dims(output).astype(np.float64)) if head else output

    return run_inference, np.float32


def _pool_spatial_dims(output: np.ndarray) -> np.ndarray:
    return output.mean(axis=(1, 2)) if output.ndim == 4 else output


@lru_cache(maxsize=1)
def _onnx_session(content: bytes):
    """Create an ONNX Runtime session, cached per worker and reused across tasks."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )


def _outputs(run: Callable[[np.ndarray], np.ndarray], stacks, count: int) -> pa.Array:
    row_indices, vectors = [], []
    for indices, x in stacks:
        row_indices.append(indices)
        vectors.append(_pool_spatial_dims(run(x)))
    if not row_indices:
        return pa.nulls(count, pa.list_(pa.float64()))
    take_idx = np.full(count, -1)
    take_idx[np.concatenate(row_indices)] = np.arange(sum(map(len, row_indices)))
    return matrix_to_list_array(np.concatenate(vectors, dtype=np.float64)).take(
        pa.array(take_idx, mask=take_idx < 0)
    )
