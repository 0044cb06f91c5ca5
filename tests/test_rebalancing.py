from collections import Counter

import numpy as np
import pytest
from classmill.plans.staff import rebalancing as jobs
from tests import brute_force
from tests.made_up import make_employees
from tests.support import (
    append_input_file,
    assert_matches_sql,
    create_df,
    rows,
    run_sql_statement,
    collect_tuples,
)

SORT_COLUMNS = ("synthetic", "row_id")


def examples(spark, num_negatives, num_positives):
    points = (
        np.random.default_rng(0)
        .normal(size=(num_negatives + num_positives, 2))
        .tolist()
    )
    values = [
        (7 * index, int(index >= num_negatives), point)
        for index, point in enumerate(points)
    ]
    return create_df(spark, values, "row_id long, label int, features array<double>")


def assert_interpolated_between_neighbours(result_rows, label):
    minority = [
        row for row in result_rows if not row["synthetic"] and row["label"] == label
    ]
    synthetic_rows = [row for row in result_rows if row["synthetic"]]
    index_by_id = {row["row_id"]: index for index, row in enumerate(minority)}
    points = np.array([row["features"] for row in minority])
    neighbours = brute_force.nearest_neighbours(points, 5)
    assert [row["row_id"] for row in synthetic_rows] == list(
        range(1, len(synthetic_rows) + 1)
    )
    for row in synthetic_rows:
        base, neighbour = index_by_id[row["base_id"]], index_by_id[row["neighbour_id"]]
        assert row["label"] == label and neighbour in [
            index for _, index in neighbours[base]
        ]
        np.testing.assert_allclose(
            row["features"],
            points[base] + row["gap"] * (points[neighbour] - points[base]),
        )
    return synthetic_rows


def assert_representative_centres(result_rows, majority):
    centroid_rows = [row for row in result_rows if row["synthetic"]]
    assert [row["row_id"] for row in centroid_rows] == list(
        range(1, len(result_rows) // 2 + 1)
    )
    centroids = np.array([row["features"] for row in centroid_rows])
    cluster_sizes = np.array([row["members"] for row in centroid_rows])
    assert cluster_sizes.sum() == len(majority)
    np.testing.assert_allclose(
        cluster_sizes @ centroids, majority.sum(axis=0), atol=1e-6
    )
    assert {tuple(centroid) for centroid in centroids} == {
        tuple(centroid) for centroid in centroids[cluster_sizes > 0]
    }

    def compute_inertia(centres):
        return ((majority[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()

    rng = np.random.default_rng(0)
    baseline_inertia = np.mean(
        [
            compute_inertia(rng.choice(majority, len(centroids), replace=False))
            for _ in range(10)
        ]
    )
    assert compute_inertia(centroids) <= 0.6 * baseline_inertia + 1e-6


def test_oversampling_reaches_a_third_of_the_majority(spark, tiny_dir):
    actual = rows(jobs.promotion_oversample(spark, tiny_dir), *SORT_COLUMNS)
    assert_interpolated_between_neighbours(actual, label=1)
    counts = Counter(row["label"] for row in actual)
    assert counts[1] == counts[0] // 3


def test_cleaning_evaluates_original_and_synthetic_rows_together(
    spark, tiny_dir, tmp_path
):
    actual = rows(
        jobs.promotion_oversample_and_clean(spark, tiny_dir, tmp_path), *SORT_COLUMNS
    )
    assert_interpolated_between_neighbours(actual, label=1)
    assert 2 * sum(row["label"] for row in actual) == len(actual)
    for row, neighbours in zip(
        actual, brute_force.nearest_neighbours([row["features"] for row in actual], 3)
    ):
        assert row["kept"] == all(
            actual[index]["label"] == row["label"] for _, index in neighbours
        )

    before = Counter(row["label"] for row in actual if not row["synthetic"])
    after = Counter(row["label"] for row in actual if row["kept"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/class_counts"), "label") == [
        (c, before[c], after[c]) for c in (0, 1)
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/training_rows/kept=true").count()
        == after.total()
    )


def test_centroid_job_balances_the_classes(spark, tiny_dir, tmp_path):
    actual = rows(
        jobs.promotion_cluster_centroids(spark, tiny_dir, tmp_path), *SORT_COLUMNS
    )
    feature_rows = [
        list(row.values())
        for row in run_sql_statement("promotion_features_six", tiny_dir).to_pylist()
    ]
    assert_representative_centres(
        actual, np.array([row[3:] for row in feature_rows if row[1:3] == ["train", 0]])
    )
    assert {
        row["rows_after"]
        for row in rows(spark.read.parquet(f"{tmp_path}/class_counts"))
    } == {len(actual) // 2}


def test_edited_neighbours_keeps_a_single_training_row(spark, tmp_path):
    result_df = jobs.promotion_edited_neighbours(
        spark, append_input_file(tmp_path, "employees", make_employees(3))
    )
    assert [row[2:] for row in collect_tuples(result_df)] == [(0, True)]
    assert_matches_sql(result_df, "promotion_edited_neighbours", tmp_path)
