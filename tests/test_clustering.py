from itertools import pairwise

import numpy as np
import pytest

from classmill.operators.clustering import Clustering, k_means, lloyd_rounds
from classmill.plans.staff.rebalancing import employee_prototypes
from classmill.plans.staff.table import NUMERIC
from tests.support import create_df, rows, run_sql_statement, collect_tuples

WEIGHTED_POINTS_SCHEMA = "features array<double>, members bigint"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("capacity", [6, 2048], ids=["joined", "broadcast"])
def test_lloyd_rounds_match_numpy_reference(spark, capacity):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 2))
    weights = rng.integers(1, 9, 500)
    points_df = create_df(
        spark, list(zip(points.tolist(), weights.tolist())), WEIGHTED_POINTS_SCHEMA
    )
    initial_df = create_df(
        spark, [(point, 1) for point in points[:30].tolist()], WEIGHTED_POINTS_SCHEMA
    )
    result = lloyd_rounds(
        points_df, Clustering(initial_df, 30, []), 2, max_rounds=2, capacity=capacity
    )

    centroids, losses = points[:30], []
    for _ in range(2):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        losses.append(weights @ squared_distances(points, centroids).min(axis=1))
        centroids = np.array(
            [
                np.average(points[nearest == n], 0, weights[nearest == n])
                for n in range(30)
            ]
        )
    expected = sorted(
        (*centroid, size)
        for centroid, size in zip(centroids.tolist(), np.bincount(nearest, weights))
    )
    np.testing.assert_allclose(
        [
            (*centroid, size)
            for centroid, size in sorted(collect_tuples(result.centres))
        ],
        expected,
    )
    assert result.losses == pytest.approx(losses)


def test_partitioned_k_means_loss_decreases_monotonically(spark):
    points = np.random.default_rng(1).normal(size=(2000, 3))
    points_df = create_df(
        spark,
        [(point,) for point in [*points.tolist(), None]],
        "features array<double>",
    )
    centroids_df, count, losses = k_means(points_df, 3, 40, capacity=250)
    assert (
        count == 40
        and all(after <= before for before, after in pairwise(losses))
        and losses[-1] < 0.97 * losses[0]
    )
    assert (
        squared_distances(
            points, np.array([row["features"] for row in rows(centroids_df)])
        )
        .min(axis=1)
        .sum()
        <= losses[-1]
    )


def test_prototypes_represent_all_employees_without_null_features(
    spark, data_dir, tmp_path
):
    prototypes = employee_prototypes(spark, data_dir, tmp_path).toPandas()
    staff = (
        run_sql_statement("staff_rows", data_dir)
        .to_pandas()
        .drop_duplicates("employee_id")[NUMERIC]
        .dropna()
    )
    assert sorted(prototypes.prototype) == list(
        range(1, -(-len(staff) // 100) + 1)
    ) and prototypes.members.sum() == len(staff)
    np.testing.assert_allclose(prototypes.members @ prototypes[NUMERIC], staff.sum())
    losses = [
        loss
        for _, loss in collect_tuples(spark.read.parquet(f"{tmp_path}/losses"), "round")
    ]
    assert len(losses) > 1 and losses == sorted(losses, reverse=True)
