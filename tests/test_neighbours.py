import numpy as np
import pyarrow as pa
import pytest

from classmill.operators import neighbour_graph
from classmill.plans.pictures.flowers import (
    flower_label_check,
    flower_nearest_train_pictures,
)
from classmill.plans.staff.rebalancing import embedding_nearest_neighbours_approx
from tests import brute_force
from tests.support import NAN, append_input_file, create_df, read_input_rows, rows

SCHEMA = "id long, features array<double>"


def create_points_df(spark, points):
    return create_df(spark, list(enumerate(np.asarray(points).tolist())), SCHEMA)


@pytest.fixture(scope="module")
def awkward_points():
    """Return grid points with ties, duplicates (a third of rows), near-duplicates, a Gaussian cluster and outliers."""
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 6, (400, 3)),
        np.full((400, 3), 2.0),
        4 + rng.normal(0, 2e-4, (100, 3)),
        rng.normal(0, 3, (300, 3)),
        [[1e4, 0, 0], [-1e4, 5, 5], [-1e4, 5, 6], [0.0, 0.0, -0.0]],
    ]
    return rng.permutation(np.vstack(parts))


def assert_exact_neighbours(result_df, points, k):
    for row, expected in zip(
        rows(result_df, "id"), brute_force.nearest_neighbours(points, k), strict=True
    ):
        assert [
            (neighbour["squared_distance"], neighbour["id"])
            for neighbour in row["neighbours"]
        ] == expected


def compute_recall(neighbours_by_id, vectors):
    hits = 0
    for query_id, neighbours in neighbours_by_id.items():
        distances = {
            vec_id: np.linalg.norm(vector - vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert len({vec_id for _, vec_id in neighbours}) == 5 and neighbours == sorted(
            neighbours
        )
        assert [distance for distance, _ in neighbours] == pytest.approx(
            [distances[vec_id] for _, vec_id in neighbours]
        )
        hits += sum(
            distance <= sorted(distances.values())[4] + 1e-9
            for distance, _ in neighbours
        )
    return hits / (5 * len(vectors))


def test_approximate_search_skips_invalid_embeddings_and_meets_recall_target(
    spark, data_dir, tmp_path
):
    valid_rows = read_input_rows(data_dir, "embeddings")
    valid_rows += [valid_rows[0] | {"vec_id": -i} for i in range(1, 10)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [NAN] * 64,
        [None] + [0.0] * 63,
        [float("inf")] * 64,
    ]
    append_input_file(
        tmp_path,
        "embeddings",
        [
            *valid_rows,
            *[(10**9 + i, vector, 0) for i, vector in enumerate(invalid_vectors)],
        ],
    )
    neighbours_by_id = {}
    for row in rows(
        embedding_nearest_neighbours_approx(spark, str(tmp_path)), "position"
    ):
        neighbours_by_id.setdefault(row["vec_id"], []).append(
            (row["distance"], row["neighbour_id"])
        )
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in valid_rows}
    assert neighbours_by_id.keys() == vectors.keys()
    assert compute_recall(neighbours_by_id, vectors) >= 0.9


def validate_and_compute_recall(result_df, points):
    """Assert that each row has five distinct neighbours, excluding itself, with correct distances; return recall@5."""
    squared_norms, hits = (points**2).sum(axis=1), 0
    for row in rows(result_df.drop("features")):
        distances = (
            squared_norms + squared_norms[row["id"]] - 2 * points @ points[row["id"]]
        )
        reported_distances, neighbour_ids = map(
            list, zip(*[neighbour.values() for neighbour in row["neighbours"]])
        )
        assert len(set(neighbour_ids) - {row["id"]}) == 5 and np.allclose(
            reported_distances, distances[neighbour_ids]
        )
        hits += (distances[neighbour_ids] <= np.partition(distances, 5)[5] + 1e-9).sum()
    return hits / (5 * len(points))


def make_manifold_points(count):
    """Generate high-dimensional vectors with low intrinsic dimensionality, like most embeddings."""
    rng = np.random.default_rng(6)
    return np.tanh((rng.normal(0, 0.3, (48, 10)) @ rng.normal(size=(10, count))).T)


def test_neighbour_graph_meets_recall_target_and_scales_linearly(spark):
    work_per_row = []
    for count in (2000, 8000):
        points = make_manifold_points(count)
        result_df, rounds = neighbour_graph.graph_neighbours(
            create_points_df(spark, points), ["id"], 5, calibration_rows=200
        )
        assert rounds[0].recall < 0.9 <= validate_and_compute_recall(result_df, points)
        work_per_row.append(sum(round_stats.members for round_stats in rounds) / count)
    assert work_per_row[1] <= 2 * work_per_row[0]


def test_vector_replication_is_bounded_regardless_of_candidate_set_count(
    spark, monkeypatch
):
    attach = neighbour_graph.attach
    replication_factors = []
    points = make_manifold_points(2000)

    def attach_spy(assignments_df, lookup_df, on):
        if "features" in lookup_df.columns:
            replication_factors.append(assignments_df.count() / len(points))
        return attach(assignments_df, lookup_df, on)

    monkeypatch.setattr(neighbour_graph, "attach", attach_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    result_df, _ = neighbour_graph.graph_neighbours(
        create_points_df(spark, points), ["id"], 5, calibration_rows=200
    )
    assert (
        len(replication_factors) > 1
        and max(replication_factors) < 7
        and validate_and_compute_recall(result_df, points) >= 0.9
    )


def test_replication_stays_low_when_input_far_exceeds_group_capacity(
    spark, monkeypatch
):
    attach = neighbour_graph.attach
    replication_factors = []
    max_group_sizes = []
    points = make_manifold_points(4000)

    def attach_spy(assignments_df, lookup_df, on):
        if "features" in lookup_df.columns:
            sizes = [
                row["count"] for row in rows(assignments_df.groupBy("group").count())
            ]
            replication_factors.append(sum(sizes) / len(points))
            max_group_sizes.append(max(sizes))
        return attach(assignments_df, lookup_df, on)

    monkeypatch.setattr(neighbour_graph, "attach", attach_spy)
    monkeypatch.setattr(neighbour_graph, "LINKS_PER_GROUP", 15 * 2000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    result_df, _ = neighbour_graph.graph_neighbours(
        create_points_df(spark, points), ["id"], 5, calibration_rows=200
    )
    assert (
        max(replication_factors) < 6.5
        and max(max_group_sizes[1:]) < 2400
        and validate_and_compute_recall(result_df, points) >= 0.9
    )


def test_incremental_edge_pruning_does_not_change_result(monkeypatch):
    points = make_manifold_points(200)
    rng = np.random.default_rng(0)
    columns = {
        "node": range(200),
        "features": points.tolist(),
        "bound": np.full(200, np.inf),
    }
    members = pa.table(
        columns
        | {
            name: rng.integers(40, size=(200, 3)).tolist()
            for name in ("meetings", "known")
        }
    )
    expected = neighbour_graph._new_links(5, members)
    monkeypatch.setattr(neighbour_graph, "LINKS_PER_GROUP", 50)
    monkeypatch.setattr(neighbour_graph, "VALUES_AT_ONCE", 1)
    assert neighbour_graph._new_links(5, members).to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_neighbour_graph_is_exact_for_small_inputs_with_duplicates(spark, count):
    points = np.repeat(
        2.0 ** np.arange(2 * count).reshape(-1, 2), [40, 1, 2][:count], axis=0
    )
    points_df = create_points_df(spark, points).union(
        create_df(spark, [(-1, [NAN, 0.0]), (-2, None)], SCHEMA)
    )
    result_df, _ = neighbour_graph.graph_neighbours(points_df, ["id"], 5)
    assert_exact_neighbours(
        result_df.filter("id >= 0 or size(neighbours) > 0"), points, 5
    )


def test_label_check_matches_exact_knn_for_most_images(spark, data_dir, tmp_path):
    results = rows(
        flower_label_check(spark, data_dir, tmp_path), "path", "record_index"
    )
    embeddings = rows(
        spark.read.parquet(f"{tmp_path}/embeddings/usable=true"), "path", "record_index"
    )
    matches = 0
    for row, nearest in zip(
        results,
        brute_force.nearest_neighbours([row["embedding"] for row in embeddings], 5),
        strict=True,
    ):
        labels = [
            embeddings[neighbour_index]["label"] for _, neighbour_index in nearest
        ]
        suggested = next(
            (
                label
                for label in labels
                if labels.count(label) >= 3 and row["label"] not in labels
            ),
            None,
        )
        matches += (row["agreeing"], row["suggested"]) == (
            labels.count(row["label"]),
            suggested,
        )
    assert matches >= 0.85 * len(results) and any(
        row["suggested"] is not None for row in results
    )


def test_nearest_train_images_meet_recall_target_for_held_out_flowers(
    spark, data_dir, tmp_path
):
    results = rows(flower_nearest_train_pictures(spark, data_dir, tmp_path))
    embeddings = rows(spark.read.parquet(f"{tmp_path}/embeddings/usable=true"))
    vectors = {
        (row["path"], row["record_index"]): np.array(row["embedding"])
        for row in embeddings
    }
    train_vectors = np.array(
        [row["embedding"] for row in embeddings if row["split_name"] == "train"]
    )
    assert len(results) == 5 * (len(embeddings) - len(train_vectors))
    hits = 0
    for row in results:
        query = vectors[row["path"], row["record_index"]]
        neighbour = vectors[row["neighbour_path"], row["neighbour_index"]]
        assert row["neighbour_path"].startswith("train/")
        assert row["distance"] == pytest.approx(np.linalg.norm(query - neighbour))
        hits += (
            row["distance"]
            <= np.sort(np.linalg.norm(train_vectors - query, axis=1))[4] + 1e-9
        )
    assert hits >= 0.8 * len(results)
