"""Compress vectors to a few bytes using product quantisation (Jégou, Douze and Schmid 2011).

Each component x is converted to the integer floor(scale * x), and each vector is split into contiguous, equal-width
subvectors (parts). Each part has a codebook trained on all rows with Lloyd's algorithm, and a vector's code holds the
index of the nearest centroid (codebook entry) for each subvector. All arithmetic uses integers, so the result does not
depend on partitioning or row order.

Executors build k-d trees once over the subvectors of each bounded-size block. Each iteration runs a dual-tree search
against the codebooks (see `dual_tree`), and only per-centroid sums and counts are shuffled.

Input tables have `vec_id` and `embedding`. Null vectors and vectors with null or non-finite components are skipped.
Shorter vectors, including empty ones, are zero-padded to the maximum length, rounded up to a multiple of the number of
parts. Duplicate rows and rows with null ids are included in both training and encoding. Empty input yields empty
codebooks and no codes. Other columns are ignored unless requested.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    greatest,
    size,
    sort_array,
    struct,
)

from classmill.functions.numeric import is_finite
from classmill.llm.arrays import binary_column, byte_view, index_ranges
from classmill.llm.documents import make_arrow_udf
from classmill.llm.dual_tree import Codebook, KDTree
from classmill.llm.exchange import iter_block_rows, materialize_blocks
from classmill.sources.tables import create_small_df
from classmill.tasks import (
    Batches,
    map_batches,
    matrix_to_list_array,
    rebatch,
    to_matrix,
)
from classmill.workspace import drop_scratch_tables

CODEBOOK_SCHEMA = "part int, scale bigint, width int, entries array<bigint>"
BLOCK_VALUES = 1 << 19
MAX_ENTRIES = 256
MAX_CODEBOOK_BYTES = 128 << 20


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) of shape (parts, centroids, width), for components multiplied by `scale`."""

    entries: np.ndarray
    scale: int

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Return integer subvectors of shape (parts, vectors, width). Squared distances must fit in 64 bits."""
        (parts, _, width), lengths = (
            self.entries.shape,
            vectors.value_lengths().to_numpy(),
        )
        values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        if lengths.max(initial=0) > parts * width:
            raise ValueError(
                f"these codebooks are for vectors of at most {parts * width} components"
            )
        if np.abs(values).max(initial=0) >= (2**61 / (parts * width)) ** 0.5:
            raise ValueError(
                "squared distances of such large components overflow 64 bits; choose a smaller scale"
            )
        padded = np.zeros(len(vectors) * parts * width, np.int64)
        padded[index_ranges(np.arange(len(vectors)) * parts * width, lengths)] = values
        return padded.reshape(len(vectors), parts, width).swapaxes(0, 1)


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train one codebook per part with `rounds` iterations of Lloyd's algorithm.

    Centroids are seeded from the first `entries` vectors ordered by id (nulls last, ties broken by vector), or from all
    vectors if there are fewer. Each iteration sets a centroid to floor(sum / count) of its assigned subvectors.
    Centroids of empty clusters are left unchanged.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"a code needs at least one part, and a codebook 1 to {MAX_ENTRIES} entries"
        )
    valid_vectors = _filter_valid_vectors(vectors).select(
        col("vec_id").isNull().alias("anonymous"), "vec_id", "embedding"
    )
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    max_dim, sum_bound = valid_vectors.agg(
        F.max(size("embedding")), F.sum(max_abs.cast("double") * scale + 1)
    ).first()
    width = -(-(max_dim or 1) // parts)
    if 8 * parts * entries * width > MAX_CODEBOOK_BYTES:
        raise ValueError(
            f"every task holds the codebooks, and those for {max_dim} components are too large for that"
        )
    if (sum_bound or 0) >= 2**62:
        raise ValueError(
            "sums of such large components overflow 64 bits; choose a smaller scale"
        )

    seed_rows = valid_vectors.orderBy(*valid_vectors.columns).limit(entries)
    seeds = (
        seed_rows.agg(sort_array(collect_list(struct("*")))["embedding"])
        .toArrow()[0][0]
        .values
    )
    codebooks = Codebooks(
        Codebooks(np.zeros((parts, 0, width)), scale).parts_of(seeds), scale
    )
    if not (len(seeds) and rounds):
        return codebooks
    trees = materialize_blocks(
        _build_subvector_trees(valid_vectors.select("embedding"), codebooks)
    )
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(trees, codebooks)
    drop_scratch_tables(trees)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the `keep` columns, `code` (one byte per part) and `error` (squared distance in scaled integer units)."""

    def encode(embeddings: pa.ListArray) -> pa.StructArray:
        indexes, error = [], 0
        for subvectors, centroids in zip(
            codebooks.parts_of(embeddings), codebooks.entries
        ):
            indexes.append(Codebook(centroids).assign(KDTree.over(subvectors)).nearest)
            error += ((subvectors - centroids[indexes[-1]]) ** 2).sum(axis=1)
        codes = binary_column(
            np.stack(indexes, axis=1).astype(np.uint8),
            np.arange(len(embeddings) + 1) * len(indexes),
        )
        return pa.StructArray.from_arrays(
            [codes.cast(pa.binary()), pa.array(error)], ["code", "error"]
        )

    encoded = make_arrow_udf(vectors, encode, "code binary, error bigint")("embedding")
    return _filter_valid_vectors(vectors).select(
        *keep, encoded["code"].alias("code"), encoded["error"].alias("error")
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Set `embedding` to the vector reconstructed from each row's `code`, in the original units."""
    parts = len(codebooks.entries)

    def decode(code_array: pa.Array) -> pa.Array:
        indexes = byte_view(code_array)[0].reshape(len(code_array), parts)
        return matrix_to_list_array(
            codebooks.entries[np.arange(parts), indexes].reshape(len(code_array), -1)
            / codebooks.scale
        )

    return codes.withColumn(
        "embedding", make_arrow_udf(codes, decode, "array<double>")("code")
    )


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to Parquet, one row per part.

    Fails if `path` exists, because stored codes cannot be decoded without their original codebooks.
    """
    metadata = {"scale": codebooks.scale, "width": codebooks.entries.shape[2]}
    rows = [
        metadata | {"part": part, "entries": centroids.ravel()}
        for part, centroids in enumerate(codebooks.entries)
    ]
    create_small_df(spark, rows, CODEBOOK_SCHEMA).coalesce(1).write.parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by `save_codebooks`, to decode stored codes or give new vectors compatible codes."""
    table = spark.read.schema(CODEBOOK_SCHEMA).parquet(path).toArrow().sort_by("part")
    scale, width = (table[name][0].as_py() for name in ("scale", "width"))
    return Codebooks(
        to_matrix(table["entries"], np.int64).reshape(len(table), -1, width), scale
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_finite(col("embedding")) | (array_size("embedding") == 0))


def _build_subvector_trees(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Build one serialized k-d `tree` per block of vectors and `part`."""
    parts, _, width = codebooks.entries.shape

    def build_trees(batches: Batches) -> Batches:
        for batch in rebatch(batches, max(1, BLOCK_VALUES // (parts * width))):
            for part, subvectors in enumerate(codebooks.parts_of(batch["embedding"])):
                np.savez(buffer := io.BytesIO(), **vars(KDTree.over(subvectors)))
                yield pa.record_batch({"part": [part], "tree": [buffer.getvalue()]})

    return map_batches(vectors, build_trees, "part bigint, tree binary")


def _run_lloyd_iteration(trees: DataFrame, codebooks: Codebooks) -> Codebooks:
    parts, num_centroids, width = codebooks.entries.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        part_codebooks = list(map(Codebook, codebooks.entries))
        totals = np.zeros((parts, num_centroids, width + 1), np.int64)
        for block in iter_block_rows(batches):
            assignment = part_codebooks[block["part"]].assign(
                KDTree(**np.load(io.BytesIO(block["tree"])))
            )
            totals[block["part"]] += np.column_stack(
                [assignment.sums, assignment.counts]
            )
        totals = totals.reshape(parts * num_centroids, -1)
        nonempty_idx = np.flatnonzero(totals[:, -1])
        yield pa.record_batch(
            {
                "entry": nonempty_idx,
                "totals": matrix_to_list_array(totals[nonempty_idx]),
            }
        )

    sum_expr = array([F.sum(col("totals")[i]) for i in range(width + 1)]).alias(
        "totals"
    )
    aggregated = (
        map_batches(trees, compute_partial_sums, "entry bigint, totals array<bigint>")
        .groupBy("entry")
        .agg(sum_expr)
        .toArrow()
    )
    totals = to_matrix(aggregated["totals"], np.int64)
    centroids = codebooks.entries.reshape(parts * num_centroids, width).copy()
    centroids[aggregated["entry"].to_numpy()] = totals[:, :-1] // totals[:, -1:]
    return replace(codebooks, entries=centroids.reshape(parts, num_centroids, width))
