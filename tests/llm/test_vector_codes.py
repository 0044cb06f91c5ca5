import hashlib
from collections import Counter

import numpy as np
import pytest

from classmill.llm import vector_codes
from classmill.llm.dual_tree import Codebook, KDTree
from classmill.llm.jobs import embedding_codes
from classmill.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    load_codebooks,
    save_codebooks,
    train_codebooks,
)
from tests.llm.corpus import read_sample_rows
from tests.support import NAN, append_input_file, create_df, rows, collect_tuples

VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<float>, code string, part string, `a.b` string"
)


def table(spark, vectors):
    return create_df(
        spark, [(*row, "clash", "clash", "clash") for row in vectors], VECTORS_SCHEMA
    ).repartition(3)


def distances(points, entries):
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def reference_lloyd(vectors, parts=4, entries=256, iterations=4):
    """Return codebooks, codes and squared errors from Lloyd's algorithm. Vectors must be sorted by ID."""
    by_part = np.split(
        np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64),
        parts,
        axis=1,
    )
    codebooks = [points[:entries].copy() for points in by_part]
    for points, codebook in zip(by_part, codebooks):
        for _ in range(iterations):
            nearest = distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
    final_distances = np.array(list(map(distances, by_part, codebooks)))
    codes = list(map(bytes, final_distances.argmin(axis=2).T.tolist()))
    return np.array(codebooks), codes, final_distances.min(axis=2).sum(axis=0).tolist()


@pytest.mark.parametrize(
    "count, entries, width, spread",
    [(1, 1, 1, 1), (700, 37, 2, 4), (900, 256, 16, 300), (5, 9, 3, 2)],
)
@pytest.mark.parametrize("leaf_points", [1, 64])
def test_dual_tree_assignment_matches_brute_force_including_ties(
    count, entries, width, spread, leaf_points
):
    rng = np.random.default_rng(count)
    points, codebook = np.split(
        rng.integers(-spread, spread, (count + entries, width)), [count]
    )
    actual = Codebook(codebook).assign(KDTree.over(points, leaf_points))
    nearest = distances(points, codebook).argmin(axis=1)
    assert actual.nearest.tolist() == nearest.tolist()
    assert actual.counts.tolist() == [
        (nearest == entry).sum() for entry in range(entries)
    ]
    assert actual.sums.tolist() == [
        points[nearest == entry].sum(axis=0).tolist() for entry in range(entries)
    ]


def test_pruning_skips_most_comparisons_and_all_for_identical_points():
    rng = np.random.default_rng(0)
    entries = rng.integers(-10_000, 10_000, (256, 3))
    points = entries[rng.integers(256, size=50_000)] + rng.integers(
        -50, 50, (50_000, 3)
    )
    assert Codebook(entries).assign(KDTree.over(points)).compared < 0.05 * len(
        points
    ) * len(entries)
    assert Codebook(entries).assign(KDTree.over(points[[7] * 5000])).compared == 0


def test_edge_case_vectors_across_blocks_match_reference_lloyd(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 600)
    rng = np.random.default_rng(1)
    valid = [(n, (rng.integers(-3, 4, 5) / 700).tolist()) for n in range(-5, 400)]
    valid = sorted(
        [
            *valid,
            valid[2],
            (-9, []),
            (0, [-1e-9]),
            *[(n, [0.5] * 5) for n in range(1000, 1200)],
        ]
    )
    valid.append((None, [-7.0] * 5))
    invalid = [
        (-20, None),
        (-21, [1.0, None]),
        (-22, [NAN] * 9),
        (-23, [float("-inf")]),
    ]
    codebooks, codes, errors = reference_lloyd(
        [vector + [0] * (6 - len(vector)) for _, vector in valid], 3, 16
    )

    vectors = table(spark, [*invalid, *valid])
    trained = train_codebooks(vectors, parts=3, entries=16)
    assert trained.entries.tolist() == codebooks.tolist()
    assert Counter(collect_tuples(encode_vectors(vectors, trained))) == Counter(
        zip([n for n, _ in valid], codes, errors)
    )


def test_decoding_is_lossless_with_one_entry_per_vector(spark):
    vectors = [(1, [0.25, -1.0, 0.0, 3.0]), (2, [0.5, 0.5, -0.125, 3.0])]
    codebooks = train_codebooks(table(spark, vectors))
    decoded = decode_vectors(
        encode_vectors(table(spark, vectors), codebooks), codebooks
    )
    assert collect_tuples(decoded, "vec_id") == [
        (1, bytes(4), 0, vectors[0][1]),
        (2, b"\1\1\1\0", 0, vectors[1][1]),
    ]


@pytest.mark.parametrize("count", [0, 9])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, count):
    vectors = table(
        spark,
        list(enumerate(np.random.default_rng(0).normal(size=(count, 6)).tolist())),
    )
    codebooks = train_codebooks(vectors, parts=3, entries=4, rounds=0, scale=100)
    path = f"{tmp_path}/codebooks"
    save_codebooks(spark, codebooks, path)
    loaded = load_codebooks(spark, path)
    assert loaded.scale == 100 and np.array_equal(loaded.entries, codebooks.entries)
    with pytest.raises(Exception, match="already exists"):
        save_codebooks(spark, codebooks, path)


def test_handles_empty_input_and_rejects_overflowing_components(spark):
    null_vector_df = table(spark, [(1, None)])
    assert rows(encode_vectors(null_vector_df, train_codebooks(null_vector_df))) == []
    assert train_codebooks(table(spark, [])).entries.size == 0
    with pytest.raises(ValueError, match="smaller scale"):
        train_codebooks(table(spark, [(1, [1e9] * 4)]))


def test_embedding_codes_job_on_sample_with_null_labels(spark, tiny_dir, tmp_path):
    sample = sorted(
        read_sample_rows(tiny_dir, "embeddings", ("vec_id", "embedding", "label"))
    )
    sample = [(n, vector, label or None) for n, vector, label in sample]
    (codebooks, codes, errors), error_by_label = (
        reference_lloyd([vector for _, vector, _ in sample]),
        Counter(),
    )
    for (_, _, label), error in zip(sample, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    encoded = zip(sample, codes, errors)
    expected = [
        (n, code.hex(), error, error_by_label[label], digest)
        for (n, _, label), code, error in encoded
    ]
    assert (
        collect_tuples(
            embedding_codes(spark, append_input_file(tmp_path, "embeddings", sample)),
            "vec_id",
        )
        == expected
    )
