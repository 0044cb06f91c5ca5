import numpy as np
import pytest

from classmill.llm.jobs import embedding_neighbours
from classmill.llm.learned_partitions import TwoLevelRouter, balanced_partition
from classmill.llm.vector_search import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
    filter_valid_vectors,
)
from classmill.workspace import list_folder, get_shared_folder
from tests.llm.corpus import read_sample_rows
from tests.support import NAN, create_df, collect_tuples


def table(spark, vectors):
    schema = "vec_id bigint, embedding array<float>, partition string, score string"
    return create_df(spark, [(*row, "clash", "clash") for row in vectors], schema)


def exact_top_k(vectors, query_ids, k):
    """Yield (query_id, rank, vec_id, score) for each query's top k neighbours by brute-force inner product."""
    ids = np.array([n for n, _ in vectors])
    matrix = np.array([v for _, v in vectors], np.float32).astype(float)
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        yield from (
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        )


def recall(actual, expected):
    pairs = [
        {(query, neighbour, score) for query, _, neighbour, score in results}
        for results in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_graph_partitions_are_balanced_with_small_edge_cut():
    rng = np.random.default_rng(0)
    neighbours = rng.integers(100, size=(400, 10)) * 4 + np.arange(400)[:, None] % 4
    partition_ids = balanced_partition(neighbours, halvings=2)
    assert np.bincount(partition_ids).tolist() == [100] * 4
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.95


def test_clustered_vectors_need_few_probes_and_exhaustive_search_is_exact(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    points[1000:2000] = points[0]
    vectors = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    index = build_index(table(spark, vectors), sample_rows=1500)
    queries = filter_valid_vectors(table(spark, vectors[::50]))
    expected = list(exact_top_k(vectors, range(0, 3000, 50), 10))

    probes = 1 + int(np.argmax(recall_by_probes(index, queries, 10) >= 0.95))
    assert index.sizes.sum() == 3000 and probes <= len(index.sizes) / 8
    assert (
        recall(
            collect_tuples(search(index, queries, 10, probes, block_rows=200)), expected
        )
        >= 0.95
    )
    assert (
        collect_tuples(
            search(index, queries, 10, len(index.sizes), block_rows=200),
            "query_id",
            "rank",
        )
        == expected
    )


def test_two_level_router_scales_partition_count_beyond_sample_limit(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    points[:2000] = points[0]
    vectors = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    index = build_index(table(spark, vectors), sample_rows=256)
    queries = filter_valid_vectors(table(spark, vectors[::50]))
    assert (
        isinstance(index.router, TwoLevelRouter)
        and index.router.top.partitions == 256 // 16
    )
    assert len(index.sizes) >= 3 * 256 // 16 and index.sizes.sum() == 6000

    expected = list(exact_top_k(vectors, range(0, 6000, 50), 10))
    probes = 1 + int(
        np.argmax(
            recall_by_probes(
                index, filter_valid_vectors(table(spark, vectors[25::50])), 10
            )
            >= 0.95
        )
    )
    assert (
        probes <= len(index.sizes) / 8
        and recall(collect_tuples(search(index, queries, 10, probes)), expected) >= 0.9
    )
    assert (
        collect_tuples(
            search(index, queries, 10, len(index.sizes), block_rows=500),
            "query_id",
            "rank",
        )
        == expected
    )


def test_search_leaves_only_its_result_in_scratch_dir(spark):
    scratch_dir = f"{get_shared_folder(spark)}/classmill-scratch"
    vectors = table(spark, [(1, [1, 0]), (2, [2, 1])])
    initial_count = len(list_folder(spark, scratch_dir))
    result_df = nearest_neighbours(vectors, vectors)
    assert (
        len(list_folder(spark, scratch_dir)) == initial_count + 1
        and result_df.count() == 2
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [(1, [1, 0]), (2, [2, 0]), (3, [2, 0]), (-4, [-1, 1]), (5, [1e-30, 3e30])]
    invalid = [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [NAN, 1]),
        (10, [float("inf"), 1]),
        (11, []),
        (12, [1]),
    ]
    vectors = table(spark, [*valid, *invalid, valid[0], (None, [1, 1])])
    assert collect_tuples(
        nearest_neighbours(vectors, vectors), "query_id", "rank"
    ) == list(exact_top_k(valid, dict(valid), 20))


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = [(1, [1, 0]), (2, [2, 1]), (3, [0, 1])]
    vectors_3d = [(20, [1, 1, 1]), (21, [1, 2, 3])]
    vectors = table(spark, [*vectors_2d, *vectors_3d])
    expected = [
        *exact_top_k(vectors_2d, dict(vectors_2d), 20),
        *exact_top_k(vectors_3d, dict(vectors_3d), 20),
    ]
    assert (
        collect_tuples(nearest_neighbours(vectors, vectors), "query_id", "rank")
        == expected
    )


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, vectors):
    result_df = nearest_neighbours(table(spark, vectors), table(spark, vectors))
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_recall_on_sample_embeddings(spark, tiny_dir):
    vectors = read_sample_rows(tiny_dir, "embeddings", ("vec_id", "embedding"))
    actual = collect_tuples(embedding_neighbours(spark, tiny_dir))
    expected = list(exact_top_k(vectors, [n for n, _ in vectors if n % 20 == 0], 20))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
