"""Distributed k-means that scales to any number of centroids by storing them in a DataFrame, like the points.

Initialization partitions the points into cells and clusters each cell independently into its quota of centroids.
Global Lloyd iterations then refine the result across cell boundaries: each point is assigned to its nearest centroid
by an exact nearest-neighbour join, and each centroid is updated to the mean of its points.

Points and centroids have distinct, finite, low-dimensional `features` and a weight, `members`, which is the number of
input rows they represent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from classmill.functions.draws import SEED
from classmill.functions.numeric import is_finite, vector_hash
from classmill.kernels.geometry import nearest, weighted_k_means
from classmill.operators.cells import split_into_cells
from classmill.operators.neighbours import nearest_neighbours
from classmill.operators.ordering import cumulative_allocation, running_totals
from classmill.operators.relational import attach
from classmill.shipping import ship_package
from classmill.tasks import (
    Batches,
    map_batches,
    matrix_to_list_array,
    repartition_small_scan,
    compute_partition_count,
    to_matrix,
)
from classmill.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    scratch_scope,
)

CAPACITY = 2048


class Clustering(NamedTuple):
    """K-means result: the `centres`, their `count`, and the sum of squared distances at the start of each iteration."""

    centres: DataFrame
    count: int
    losses: list[float]


def k_means(
    df: DataFrame,
    dimensions: int,
    k: int,
    seed: int = SEED,
    capacity: int = CAPACITY,
    max_reduction: int = 16,
    max_steps: int = 50,
    max_rounds: int = 10,
) -> Clustering:
    """Fit at most `k` centroids to the rows with finite `features`.

    If there are no more than `k` distinct vectors, each becomes a centroid.

    `capacity`, `max_reduction` and `max_steps` affect the result only through the initialization of `lloyd_rounds`.
    Each cell holds at most `capacity` vectors and is clustered for up to `max_steps` iterations. While there are
    multiple cells, each stage reduces the vector count by a factor of at most `max_reduction`, and the next stage
    clusters the resulting centroids.
    """
    axes = {f"axis_{axis}": col("features")[axis] for axis in range(dimensions)}
    vector_counts = (
        df.filter(is_finite(col("features")) & lit(k > 0))
        .withColumns(axes)
        .groupBy(*axes)
        .count()
    )
    weighted_points = vector_counts.select(
        array(*axes).alias("features"), col("count").alias("members")
    )
    points, num_points = centroids, num_centroids = materialize_with_metrics(
        weighted_points, F.count("*")
    )
    while num_centroids > k:
        # Apply large reductions in stages, because a cell with only a few centroids would place them poorly.
        target_count = max(
            k, num_centroids // max_reduction if num_centroids > capacity else 0
        )
        reduced = _cluster_cells(
            centroids, dimensions, target_count, seed, capacity, max_steps
        )
        centroids, num_centroids = materialize_with_metrics(reduced, F.count("*"))
    # If all points fit in one cell, Lloyd iterations have already run locally on that cell.
    num_rounds = max_rounds if num_points > max(k, capacity) else 0
    return lloyd_rounds(
        points,
        Clustering(centroids, num_centroids, []),
        dimensions,
        num_rounds,
        capacity,
    )


def lloyd_rounds(
    points: DataFrame,
    initial: Clustering,
    dimensions: int,
    max_rounds: int,
    capacity: int = CAPACITY,
    tolerance: float = 0.005,
) -> Clustering:
    """Refine `initial` for up to `max_rounds` iterations, stopping once the relative loss decrease is within `tolerance`.

    The loss never increases, and empty clusters are dropped. If there are at most `capacity` centroids, they are
    broadcast instead of joined.
    """
    (centroids, num_centroids, losses), weight = initial, col("members")
    mean = array(
        [
            F.sum(weight * col("features")[axis]) / F.sum(weight)
            for axis in range(dimensions)
        ]
    )
    aggs = [
        mean.alias("features"),
        F.sum(weight).alias("members"),
        F.sum(weight * col("distance")).alias("loss"),
    ]
    for _ in range(max_rounds):
        keyed_centroids = centroids.select(
            vector_hash("features").alias("id"), "features"
        )
        with scratch_scope() as retained_tables:
            assignments = (
                _assign_centres_by_broadcast(points, keyed_centroids)
                if num_centroids <= capacity
                else _assign_centres_by_join(points, keyed_centroids, capacity)
            )
            cluster_stats = assignments.groupBy("centre").agg(*aggs)
            new_centroids, num_centroids, loss = materialize_with_metrics(
                cluster_stats, F.count("*"), F.sum("loss")
            )
            retained_tables.append(new_centroids)
        if centroids is not initial.centres:
            drop_scratch_tables(centroids)
        centroids, losses = new_centroids, [*losses, loss]
        if len(losses) > 1 and losses[-2] - loss <= tolerance * loss:
            break
    return Clustering(centroids.select("features", "members"), num_centroids, losses)


def _assign_centres_by_join(
    points: DataFrame, centroids: DataFrame, capacity: int
) -> DataFrame:
    keyed_points = points.withColumn("id", vector_hash("features"))
    neighbours = nearest_neighbours(
        keyed_points, ["id"], 1, decimals=None, capacity=capacity, among=centroids
    )
    nearest_centroid = col("neighbours")[0]
    return neighbours.withColumns(
        {
            "centre": nearest_centroid["id"],
            "distance": nearest_centroid["squared_distance"],
        }
    )


def _assign_centres_by_broadcast(points: DataFrame, centroids: DataFrame) -> DataFrame:
    centroid_matrix = to_matrix(centroids.toArrow().sort_by("id")["features"])

    def assign_centroids(batches: Batches) -> Batches:
        for batch in batches:
            _, indices, distances = nearest(
                to_matrix(batch["features"]),
                centroid_matrix,
                1,
                np.full(len(batch), np.inf),
                None,
            )
            yield batch.append_column("centre", pa.array(indices)).append_column(
                "distance", pa.array(distances)
            )

    output_cols = {
        "centre": lit(None).cast("bigint"),
        "distance": lit(None).cast("double"),
    }
    return map_batches(
        repartition_small_scan(points),
        assign_centroids,
        points.withColumns(output_cols).schema,
    )


def _cluster_cells(
    points: DataFrame,
    dimensions: int,
    target_count: int,
    seed: int,
    capacity: int,
    max_steps: int,
) -> DataFrame:
    """Reduce weighted points to `target_count` centroids, or to one per cell if there are more cells than that."""
    cell_points = split_into_cells(points, dimensions, capacity).points
    cell_sizes = cell_points.groupBy("cell").agg((F.count("*") - 1).alias("spare"))
    cell_sizes = running_totals(
        cell_sizes, [], ["cell"], {"cells": lit(1), "spare": col("spare")}
    )
    quota_start, quota_end = cumulative_allocation(
        "spare", greatest(target_count - col("cells_total"), lit(0))
    )
    quotas = materialize(
        cell_sizes.select("cell", (1 + quota_end - quota_start).alias("quota"))
    )

    def cluster_cell(cell: pa.Table) -> pa.Table:
        features = to_matrix(cell["features"])
        order = np.lexsort(features.T)
        weights = cell["members"].to_numpy()[order]
        quota = cell["quota"][0].as_py()
        centroids, cluster_sizes = weighted_k_means(
            features[order], weights, quota, np.random.default_rng(seed), max_steps
        )
        return pa.table(
            {"features": matrix_to_list_array(centroids), "members": cluster_sizes}
        )

    ship_package(points.sparkSession)
    cells = (
        attach(cell_points, quotas, ["cell"])
        .repartition(compute_partition_count(points), "cell")
        .groupBy("cell")
    )
    return cells.applyInArrow(cluster_cell, "features array<double>, members bigint")
