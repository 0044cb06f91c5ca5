"""Model tables: one row per model, with its input features, layer definitions and weights.

A model store is a model table partitioned by model name. Jobs load from a store and from the
`stored_models` input table in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    col,
    concat,
    element_at,
    forall,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from classmill.kernels.network import Layer, Network
from classmill.operators.scoring import MAX_MODEL_BYTES, Model
from classmill.sources.sinks import overwrite_partitions
from classmill.sources.tables import SCHEMAS, read_table, create_small_df

SCHEMA = SCHEMAS["stored_models"]


def save_models(models: DataFrame, path: str) -> None:
    """Write a model table to a store, overwriting only the models with matching names."""
    overwrite_partitions(models, path, ["model_name"])


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model store. Evaluating `layers` raises an error if a tensor does not match its declared shape."""
    return validate_tensor_shapes(
        spark.read.schema(SCHEMA)
        .parquet(path)
        .select(*StructType.fromDDL(SCHEMA).names)
    )


def load_model(
    spark: SparkSession, data_dir: str, name: str, store_path: str | None = None
) -> Model:
    """Load a model by name from `store_path`, or from the `stored_models` table if no store is given."""
    models = (
        load_models(spark, store_path)
        if store_path
        else read_table(spark, data_dir, "stored_models")
    )
    matches = collect_models(models.filter(col("model_name") == name))
    if len(matches) != 1:
        raise LookupError(f"expected one model named {name!r}, found {len(matches)}")
    return matches[0]


def collect_models(models: DataFrame) -> list[Model]:
    """Collect a model table to the driver as `Model` objects, after checking its total size."""
    total_bytes = (
        models.agg(F.sum(4 * _parameter_count() + length("onnx"))).first()[0] or 0
    )
    if total_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{total_bytes} bytes of models are too many to load at once; select fewer"
        )
    table = validate_tensor_shapes(models).toArrow().sort_by("model_name")
    return [_from_row(row) for row in table.to_struct_array()] if table.num_rows else []


def models_to_df(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Convert `Model` objects to a model table."""
    return create_small_df(spark, [_to_row(model) for model in models], SCHEMA)


def explode_tensors(models: DataFrame) -> DataFrame:
    """Return one row per kernel or bias tensor, with its `shape` and `weights`."""

    def build_tensor_struct(name: str, shape: Column) -> Column:
        return struct(
            lit(name).alias("tensor"),
            shape.alias("shape"),
            col("layer")[name].alias("weights"),
        )

    layers = models.select(
        "model_name", posexplode("layers").alias("layer_index", "layer")
    )
    tensors = array(
        build_tensor_struct("kernel", col("layer.shape")),
        build_tensor_struct("bias", array(size("layer.bias"))),
    )
    return layers.filter(_has_weights(col("layer"))).select(
        "model_name", "layer_index", inline(tensors)
    )


def describe_layers(
    models: DataFrame, image_shapes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return each layer's output shape and parameter count.

    Tasks missing from `image_shapes` use the model's feature count as the input shape.
    """
    input_shape = array(size("features"))
    for task, shape in image_shapes.items():
        input_shape = when(col("task") == task, lit(list(shape))).otherwise(input_shape)
    shapes = aggregate(
        "layers",
        array(input_shape).cast("array<array<int>>"),
        lambda acc, layer: array_append(acc, _output_shape(layer, element_at(acc, -1))),
    )
    layer_summaries = transform(
        "layers",
        lambda layer: struct(layer.kind.alias("kind"), _size(layer).alias("size")),
    )
    summary_df = models.select(
        "model_name",
        shapes.alias("shapes"),
        layer_summaries.alias("outlines"),
        _parameter_count().alias("model_parameters"),
    )
    return summary_df.select(
        "*", posexplode("outlines").alias("layer_index", "layer")
    ).select(
        "model_name",
        "layer_index",
        "layer.kind",
        col("shapes")[col("layer_index") + 1].alias("output_shape"),
        col("layer.size").alias("parameters"),
        "model_parameters",
    )


def compute_weight_penalties(models: DataFrame) -> DataFrame:
    """Compute each model's L2 `penalty`: `l2` times the sum of squared kernel weights, summed over its layers."""

    def compute_layer_penalty(layer: Column) -> Column:
        sum_of_squares = aggregate(
            layer.kernel, lit(0.0), lambda acc, weight: acc + weight.cast("double") ** 2
        )
        return zeroifnull(layer.l2 * sum_of_squares)

    total = aggregate(
        "layers", lit(0.0), lambda acc, layer: acc + compute_layer_penalty(layer)
    )
    return models.select("model_name", total.alias("penalty"))


def validate_tensor_shapes(models: DataFrame) -> DataFrame:
    """Add a lazy check that raises when `layers` is evaluated and a tensor does not match its declared shape."""

    def has_valid_shape(layer: Column) -> Column:
        kernel_matches = array_size(layer.kernel) == _product(layer["shape"])
        bias_matches = array_size(layer.bias) == try_element_at(layer["shape"], lit(-1))
        return ~_has_weights(layer) | (kernel_matches & bias_matches).eqNullSafe(True)

    error_message = concat(
        lit("a tensor does not fit its shape in model "), col("model_name")
    )
    layers = when(forall("layers", has_valid_shape), col("layers")).otherwise(
        raise_error(error_message)
    )
    return models.withColumn("layers", layers)


def _output_shape(layer: Column, shape: Column) -> Column:
    kernel = layer["shape"]
    return (
        when(
            layer.kind == "conv",
            array(shape[0] - kernel[0] + 1, shape[1] - kernel[1] + 1, kernel[3]),
        )
        .when(
            layer.kind == "max_pool",
            array((shape[0] / 2).cast("int"), (shape[1] / 2).cast("int"), shape[2]),
        )
        .when(layer.kind == "flatten", array(_product(shape).cast("int")))
        .when(layer.kind == "global_average", F.slice(shape, -1, 1))
        .when(layer.kind == "dense", F.slice(kernel, -1, 1))
        .otherwise(shape)
    )


def _has_weights(layer: Column) -> Column:
    return layer.kind.isin("dense", "conv")


def _product(shape: Column) -> Column:
    return aggregate(shape, lit(1).cast("long"), lambda acc, dim: acc * dim)


def _size(layer: Column) -> Column:
    return zeroifnull(array_size(layer.kernel)).cast("long") + zeroifnull(
        array_size(layer.bias)
    )


def _parameter_count() -> Column:
    return aggregate(
        "layers", lit(0).cast("long"), lambda acc, layer: acc + _size(layer)
    )


def _from_row(row: pa.StructScalar) -> Model:
    layers, tensors = [], [np.empty(0, np.float32)]
    for layer_struct in row["layers"]:
        layer = Layer(*[layer_struct[name].as_py() for name in Layer._fields])
        if layer.shape:
            tensors += [
                layer_struct[name].values.to_numpy() for name in ("kernel", "bias")
            ]
        layers.append(layer._replace(shape=tuple(layer.shape) if layer.shape else None))
    features = [tuple(feature.values()) for feature in row["features"].as_py()]
    network = Network(layers, np.concatenate(tensors))
    return Model(
        row["model_name"].as_py(),
        row["task"].as_py(),
        network,
        features,
        row["onnx"].as_py(),
    )


def _to_row(model: Model) -> dict:
    layers_with_tensors = zip(model.network.layers, model.network.tensors)
    layers = [
        {
            **layer._asdict(),
            "kernel": None if kernel is None else kernel.ravel(),
            "bias": bias,
        }
        for layer, (kernel, bias) in layers_with_tensors
    ]
    features = list(map(tuple, model.features))
    return {
        "model_name": model.name,
        "task": model.task,
        "features": features,
        "layers": layers,
        "onnx": model.onnx,
    }
