"""Approximate maximum inner product search over learned partitions.

Each row is indexed in its most probable partition (see `learned_partitions`). A query probes several of its most
probable partitions, and all candidates in them are reranked exactly. The number of probes is tuned by measuring recall
against brute-force search.

Partitions are concatenated and split into bounded-size blocks, so small partitions share a block and large ones span
many. A task holds one block in memory and streams the queries that probe it. Duplicate queries are searched once.

Input tables have `vec_id` and `embedding`; other columns are ignored. See `filter_valid_vectors` for which rows are
excluded. The result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from classmill.llm.arrays import (
    mark_run_starts,
    index_ranges,
    list_column,
    lengths_to_offsets,
    restore_order,
)
from classmill.llm.documents import make_arrow_udf
from classmill.llm.learned_partitions import (
    Router,
    TwoLevelRouter,
    l2_normalise,
    learn_router,
    nearest_others,
)
from classmill.operators.relational import salted_left_join
from classmill.sources.tables import create_small_df
from classmill.tasks import (
    Batches,
    map_batches,
    matrix_to_list_array,
    rebatch,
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

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
SAMPLE_ROWS = 16_384
MAX_SAMPLE_VALUES = 1 << 27
MAX_ROUTER_WEIGHTS = 1 << 27
QUERIES_PER_STEP = 256


@dataclass(frozen=True)
class VectorIndex:
    """The indexed `rows` (`vec_id`, `embedding`, `partition`), their router, and the row count of each partition."""

    rows: DataFrame
    router: Router | TwoLevelRouter
    sizes: np.ndarray


def filter_valid_vectors(vectors: DataFrame, dimension: int | None = None) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector whose length matches `dimension`, if given.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull()
    )
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = vectors.filter(all_finite & exists("embedding", lambda value: value != 0))
    if dimension is not None:
        vectors = vectors.filter(F.size("embedding") == dimension)
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> VectorIndex | None:
    """Index all valid vectors, which must have the same dimension. Return None if there are none.

    The index has about sqrt(rows) partitions, capped so that the router, which every task loads, stays within 512 MB. A
    classifier is trained on at most `sample_rows` rows and needs 16 per partition. If that yields too few partitions,
    executors subdivide each one using its own sample, which allows a million partitions with the default sample size.
    """
    dim_metrics = F.min(F.size("embedding")), F.max(F.size("embedding"))
    rows, row_count, min_dim, max_dim = materialize_with_metrics(
        filter_valid_vectors(vectors), count("*"), *dim_metrics
    )
    if not row_count:
        return None
    if min_dim != max_dim:
        raise ValueError(
            f"one index cannot hold vectors of {min_dim} and of {max_dim} components"
        )
    if min(row_count, sample_rows) * max_dim > MAX_SAMPLE_VALUES:
        raise ValueError(
            f"the sample is broadcast, so sample_rows can be {MAX_SAMPLE_VALUES // max_dim} at most here"
        )
    sample = to_matrix(_sample(rows, row_count, sample_rows)["embedding"])
    target_partitions = min(np.sqrt(2 * row_count), MAX_ROUTER_WEIGHTS / max_dim)
    index = _assign_partitions(
        rows,
        learn_router(
            sample, _neighbour_graph(rows, l2_normalise(sample)), target_partitions
        ),
    )
    if row_count > sample_rows and target_partitions >= 2 * index.router.partitions:
        return _assign_partitions(
            index.rows,
            _train_two_level_router(index, row_count / target_partitions, sample_rows),
        )
    return index


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_queries: int = 512
) -> np.ndarray:
    """Return an array whose element p is the recall@k from probing each query's top p + 1 partitions.

    Ground truth comes from a brute-force search of all rows, using at most `sample_queries` of the valid `queries`.
    """
    sample = _sample(queries, queries.count(), sample_queries)
    if not sample.num_rows:
        return np.ones(len(index.sizes))
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_matrix(sample["embedding"])

    def brute_force_search(batches: Batches) -> Batches:
        for batch in rebatch(batches, 16 * QUERIES_PER_STEP):
            row_ids = batch["vec_id"].to_numpy()
            rows = to_matrix(batch["embedding"])
            eligible = (query_ids[:, None] != row_ids) & _top_k_duplicates_mask(
                row_ids, rows, k + 1
            )
            approx_scores = np.where(eligible, query_vectors @ rows.T, -np.inf)
            query_idx, row_idx, scores = _rerank(
                approx_scores, query_vectors, row_ids, rows, k
            )
            matches = batch.select(["vec_id", "partition"]).take(row_idx)
            yield matches.append_column("query", pa.array(query_idx)).append_column(
                "score", pa.array(scores)
            )

    candidates = map_batches(
        index.rows,
        brute_force_search,
        "vec_id bigint, partition bigint, query bigint, score double",
    )
    ground_truth = (
        _top_k_per_query(candidates, "query", k).select("query", "partition").toArrow()
    )
    partition_ranks = np.argsort(index.router.ranking(query_vectors), axis=1)
    probe_idx = partition_ranks[
        ground_truth["query"].to_numpy(), ground_truth["partition"].to_numpy()
    ]
    missed = ground_truth.num_rows - np.cumsum(
        np.bincount(probe_idx, minlength=len(index.sizes))
    )
    return 1 - missed / max(ground_truth.num_rows, 1)


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, block_rows: int = 4096
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` neighbours, excluding self-matches.

    `queries` must contain only valid vectors. Each query searches `probes` partitions, or more if those contain too few
    rows. Ties go to the smaller `vec_id`.
    """
    keyed_queries = queries.withColumn(
        "query", unhex(sha2(col("embedding").cast("string"), 256))
    )
    bounds = lengths_to_offsets(index.sizes)
    start, size = (
        get(lit(values), col("partition").cast("int"))
        for values in (bounds, index.sizes)
    )
    block = floor((start + pmod(xxhash64("vec_id"), size)) / block_rows).cast("int")
    distinct_queries = keyed_queries.dropDuplicates(["query"]).select(
        "query", "embedding"
    )
    combined = index.rows.withColumn("block", block).unionByName(
        _route_queries(
            distinct_queries, index.router, bounds, probes, k + 1, block_rows
        ),
        allowMissingColumns=True,
    )
    num_tasks = min(
        compute_partition_count(combined), int(bounds[-1]) // block_rows + 1
    )
    sorted_rows = combined.repartitionById(num_tasks, "block").sortWithinPartitions(
        "block", col("query").isNotNull()
    )
    candidates = map_batches(
        sorted_rows,
        partial(_search_blocks, k=k + 1),
        "query binary, vec_id bigint, score double",
    )

    ranked = sort_array(collect_list(struct("rank", "vec_id", "score")))
    nearest = (
        _top_k_per_query(candidates, "query", k + 1)
        .groupBy("query")
        .agg(ranked.alias("nearest"))
    )
    joined = salted_left_join(
        keyed_queries.select(col("vec_id").alias("query_id"), "query"),
        nearest,
        "query",
        ["query_id"],
    )
    neighbours = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != col("query_id")), 1, k
    )
    exploded = joined.select("query_id", posexplode(neighbours))
    return exploded.select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Index `vectors` and `search` them with the fewest probes that reach the target `recall`.

    Queries are compared only with vectors of the same dimension. A separate index is built for each query dimension.
    """
    with scratch_scope() as retained_tables:
        queries, results = materialize(filter_valid_vectors(queries)), []
        for (dimension,) in queries.select(F.size("embedding")).distinct().collect():
            if index := build_index(
                vectors.filter(F.size("embedding") == dimension), sample_rows
            ):
                dim_queries = queries.filter(F.size("embedding") == dimension)
                results.append(
                    search(
                        index,
                        dim_queries,
                        k,
                        1
                        + int(
                            np.argmax(recall_by_probes(index, dim_queries, k) >= recall)
                        ),
                    )
                )
        retained_tables.append(
            materialize(
                reduce(
                    DataFrame.union,
                    results
                    or [create_small_df(vectors.sparkSession, [], NEIGHBOUR_SCHEMA)],
                )
            )
        )
    return retained_tables[0]


def _assign_partitions(rows: DataFrame, router: Router | TwoLevelRouter) -> VectorIndex:
    """Assign each row to a partition and return the index. Drops the scratch table backing `rows`."""
    partition_udf = make_arrow_udf(
        rows, lambda embeddings: pa.array(router.home(to_matrix(embeddings))), "bigint"
    )
    indexed = materialize(
        repartition_small_scan(rows).withColumn("partition", partition_udf("embedding"))
    )
    drop_scratch_tables(rows)
    partition_ids, sizes = (
        column.to_numpy()
        for column in indexed.groupBy("partition").count().toArrow().columns
    )
    return VectorIndex(
        indexed,
        router,
        np.bincount(partition_ids, sizes, router.partitions).astype(np.int64),
    )


def _train_two_level_router(
    index: VectorIndex, rows_per_partition: float, sample_rows: int
) -> TwoLevelRouter:
    """Train a router for each partition that splits it into subpartitions of about `rows_per_partition` rows.

    The routers are trained in parallel, and only sampled rows are shuffled.
    """
    sizes = index.sizes
    dimension = len(index.router.weights)

    def train_branch(group):
        sample = to_matrix(
            group.sort_by([("draw", "ascending"), ("vec_id", "ascending")])[
                :sample_rows
            ]["embedding"]
        )
        index_batches = np.array_split(
            np.arange(len(sample)), len(sample) // QUERIES_PER_STEP + 1
        )
        neighbours = np.vstack(
            list(map(partial(nearest_others, l2_normalise(sample)), index_batches))
        )
        branch = learn_router(
            sample,
            neighbours,
            sizes[group["partition"][0].as_py()] / rows_per_partition,
        )
        weights = np.vstack([branch.weights, branch.bias], dtype=np.float32)
        return pa.table(
            {"partition": group["partition"][:1], "weights": [weights.tobytes()]}
        )

    sampled = _prefilter_sample(
        index.rows, get(lit(sizes), col("partition").cast("int")), sample_rows
    )
    grouped = sampled.repartition(
        min(len(sizes), compute_partition_count(sampled)), "partition"
    ).groupBy("partition")
    branches = [
        Router(np.zeros((dimension, 1), np.float32), np.zeros(1, np.float32))
    ] * len(sizes)
    for partition, weight_bytes in grouped.applyInArrow(
        train_branch, "partition bigint, weights binary"
    ).collect():
        weights = np.frombuffer(weight_bytes, np.float32).reshape(dimension + 1, -1)
        branches[partition] = Router(weights[:-1], weights[-1])
    return TwoLevelRouter(index.router, branches)


def _prefilter_sample(
    rows: DataFrame, row_count: Column | int, limit: int
) -> DataFrame:
    """Add a hash-based sampling key, `draw`, and keep the rows likely to be among the `limit` smallest, with a margin."""
    sample_key = pmod(xxhash64("vec_id"), lit(1 << 52)) / (1 << 52)
    return rows.withColumn("draw", sample_key).filter(
        col("draw") * row_count < 2 * limit + 32
    )


def _sample(rows: DataFrame, row_count: int, limit: int) -> pa.Table:
    return (
        _prefilter_sample(rows, row_count, limit)
        .orderBy("draw", "vec_id")
        .limit(limit)
        .toArrow()
    )


def _neighbour_graph(rows: DataFrame, sample: np.ndarray) -> np.ndarray:
    """Build the nearest-neighbour graph of the normalised sample on the executors, in batches of a few hundred rows."""
    spark = rows.sparkSession
    if len(sample) == 1:
        return np.zeros((1, 0), np.int64)
    sample_broadcast = spark.sparkContext.broadcast(sample)

    def find_neighbours(batches: Batches) -> Batches:
        for batch in rebatch(batches, QUERIES_PER_STEP):
            yield batch.append_column(
                "nearest",
                matrix_to_list_array(
                    nearest_others(sample_broadcast.value, batch["id"].to_numpy())
                ),
            )

    nodes = spark.range(
        len(sample),
        numPartitions=min(
            compute_partition_count(rows), len(sample) // (4 * QUERIES_PER_STEP) + 1
        ),
    )
    graph = (
        map_batches(nodes, find_neighbours, "id bigint, nearest array<bigint>")
        .toArrow()
        .sort_by("id")
    )
    sample_broadcast.destroy()
    return to_matrix(graph["nearest"], np.int64)


def _route_queries(
    queries: DataFrame,
    router: Router | TwoLevelRouter,
    bounds: np.ndarray,
    probes: int,
    min_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return one row per query and target block, with `probed` listing the partitions to search in that block."""

    def route(batches: Batches) -> Batches:
        for batch in rebatch(batches, QUERIES_PER_STEP):
            ranking = router.ranking(to_matrix(batch["embedding"]))
            sizes = np.diff(bounds)[ranking]
            probed = (sizes > 0) & (
                (np.arange(sizes.shape[1]) < probes)
                | (sizes.cumsum(axis=1) - sizes < min_rows)
            )
            partitions = list_column(
                ranking[probed], lengths_to_offsets(probed.sum(axis=1))
            )
            yield batch.append_column("partitions", partitions)

    def get_block_range(partition):
        row_bounds = bounds[:-1], bounds[1:] - 1
        first, last = (
            get(lit(offsets // block_rows), partition.cast("int"))
            for offsets in row_bounds
        )
        return first.cast("int"), last.cast("int")

    routed = map_batches(
        queries,
        route,
        queries.withColumn("partitions", lit(None).cast("array<bigint>")).schema,
    )
    blocks = array_distinct(
        flatten(
            transform(
                "partitions", lambda partition: sequence(*get_block_range(partition))
            )
        )
    )
    block_partitions = F.filter(
        "partitions",
        lambda partition: col("block").between(*get_block_range(partition)),
    )
    return routed.withColumn("block", explode(blocks)).select(
        "block", "query", "embedding", block_partitions.alias("probed")
    )


def _search_blocks(batches: Batches, k: int) -> Batches:
    """Load each block's indexed rows into memory and stream its queries against them. Indexed rows must come first."""
    cached_block = None
    for (block, is_query), group in groupby(
        _split_by_block_and_role(batches), key=lambda item: item[0]
    ):
        group = (batch for _, batch in group)
        if not is_query:
            cached_block = block, _Block(pa.Table.from_batches(group), k)
        elif cached_block and cached_block[0] == block:
            yield from map(cached_block[1].search, rebatch(group, QUERIES_PER_STEP))


def _split_by_block_and_role(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        block = batch["block"].to_numpy()
        is_query = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        boundaries = np.append(
            np.flatnonzero(mark_run_starts(block, is_query)), len(block)
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield (block[start], is_query[start]), batch.slice(start, stop - start)


class _Block:
    """An in-memory block of indexed rows, sorted by partition."""

    def __init__(self, rows: pa.Table, k: int):
        candidate_mask = _top_k_duplicates_mask(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), k
        )
        rows = rows.filter(candidate_mask).sort_by("partition")
        self.k = k
        self.vectors = to_matrix(rows["embedding"])
        self.ids = rows["vec_id"].to_numpy()
        self.partitions = rows["partition"].to_numpy()

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = to_matrix(batch["embedding"])
        probed = batch["probed"].flatten().to_numpy()
        probe_to_query = np.repeat(
            np.arange(len(queries)), batch["probed"].value_lengths().to_numpy()
        )
        approx_scores = np.full((len(queries), len(self.ids)), -np.inf)
        for partition in np.unique(probed):
            probing_query_idx = probe_to_query[probed == partition]
            row_slice = slice(
                *np.searchsorted(self.partitions, [partition, partition + 1])
            )
            approx_scores[probing_query_idx, row_slice] = (
                queries[probing_query_idx] @ self.vectors[row_slice].T
            )
        query_idx, row_idx, scores = _rerank(
            approx_scores, queries, self.ids, self.vectors, self.k
        )
        return pa.record_batch(
            {
                "query": batch["query"].take(query_idx),
                "vec_id": self.ids[row_idx],
                "score": scores,
            }
        )


def _top_k_duplicates_mask(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the `k` smallest ids of each distinct vector.

    Any further duplicates lose the tie-break on id, so they can never be in the top `k`.
    """
    group_ids = np.unique(
        np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
    )[1]
    return restore_order(
        index_ranges(0, np.bincount(group_ids)) < k, np.lexsort([ids, group_ids])
    )


def _rerank(
    approx_scores: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query indices, row indices and scores for each query's top `k` among pairs with finite `approx_scores`.

    Rounding in a matrix product varies by position, so every potential top-k pair is rescored with a fixed summation
    order. Identical vectors then tie exactly, regardless of which task scores them.
    """
    k = min(k, len(rows))
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    )
    query_idx, row_idx = np.nonzero(
        approx_scores
        > (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
    )
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(queries.T, rows.T):
        scores += query_values[query_idx] * row_values[row_idx]
    top_k = np.lexsort([ids[row_idx], -scores, query_idx])[
        index_ranges(0, np.bincount(query_idx)) < k
    ]
    return [query_idx[top_k], row_idx[top_k], scores[top_k]]


def _top_k_per_query(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    """Return the top `k` rows per query with their `rank`. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
