"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from classmill.operators.relational import salted_left_join
from classmill.tasks import Batches, map_batches, rebatch
from classmill.workspace import materialize, drop_scratch_tables

STAR_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return (`node`, `root`) for every non-root node in `edges`, where `root` is the smallest node in its component.

    `edges` has two bigint columns. Each iteration first contracts edges locally, in batches of `links_per_task`, and
    ends by materializing its result. The edge count never grows, and n nodes take at most log(n)^2 iterations.
    """

    def contract_edges(batches: Batches) -> Batches:
        return (
            star_forest(*[column.to_numpy() for column in batch.columns])
            for batch in rebatch(batches, links_per_task)
        )

    edges = materialize(edges.toDF("node", "root"))
    while True:
        partitioned = edges.repartition(edges.count() // links_per_task + 1)
        stars = materialize(
            map_batches(partitioned, contract_edges, STAR_SCHEMA).distinct()
        )
        drop_scratch_tables(edges)
        if _is_star_forest(stars):
            return stars
        large_star_edges = materialize(_large_star(stars))
        edges = materialize(_small_star(large_star_edges))
        drop_scratch_tables(stars, large_star_edges)


def star_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Compute connected components in memory, as edges from each non-root `node` to its component's smallest node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    indices = np.arange(len(nodes))
    root = indices.copy()
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return pa.record_batch(
        {"node": nodes[root != indices], "root": nodes[root[root != indices]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    has_conflict = (F.sum("roots") > 1) | (F.min("roots") < F.max("roots"))
    return (
        endpoints.groupBy("node")
        .agg(has_conflict.alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("least")
    )
    joined = salted_left_join(
        edges.withColumnRenamed("root", "centre"), min_neighbors, "centre", ["node"]
    )
    return joined.select("node", coalesce("least", "centre").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to its smallest neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_left_join(edges, min_neighbors, "node", ["root"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("least").alias("root"))
