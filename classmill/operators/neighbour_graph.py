"""Approximate k-NN graph with a per-row cost independent of table size (NN-Descent; Dong, Moses and Li 2011).

A neighbour's neighbour is likely to be a neighbour. Each distinct vector keeps links to its nearest candidates so far.
Each round compares all pairs in a vector's *neighbourhood* (identified by the `meeting` column), which holds its
neighbours and nearest reverse neighbours, and each member keeps its best links. The initial neighbourhoods come from
random hyperplane hashing. Neighbourhood size is bounded, so comparisons and shuffled rows per round scale linearly.

Neighbourhoods of nearby vectors overlap heavily, so they are processed in one *group*. A vector is shuffled once per
group rather than once per neighbourhood. Each group holds as many neighbourhoods as its distinct member limit allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    first,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
)

from classmill.functions.draws import SEED
from classmill.functions.numeric import integer_divide
from classmill.kernels.geometry import close_pairs
from classmill.operators.neighbours import (
    CELL_CAPACITY,
    CellSearch,
    approximate_neighbours,
    recall_to_aim_at,
)
from classmill.operators.pivots import split_by_pivots
from classmill.operators.relational import attach
from classmill.operators.sampling import assign_batches, sample_n
from classmill.tasks import Batches, map_batches, compute_partition_count, to_matrix
from classmill.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    scratch_scope,
    eager_shuffle_cleanup,
)

NUM_ORDERINGS = 3
NUM_HYPERPLANES = 62
INITIAL_NEIGHBOURHOOD_SIZE = 128
MAX_DEGREE = 128
PIVOT_SAMPLE_ROWS = 1 << 14
VALUES_AT_ONCE = 1 << 20
# Per-group limits on vector elements, links and neighbourhood memberships.
VALUES_PER_GROUP = 1 << 24
LINKS_PER_GROUP = 1 << 21
MEMBERSHIPS_PER_GROUP = 1 << 21


class RoundStats(NamedTuple):
    """Statistics for one round: links per vector (`degree`), maximum memberships (`members`) and resulting `recall`."""

    degree: int
    members: int
    recall: float


def graph_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
    recall: float = 0.9,
    calibration_rows: int = 1024,
    seed: int = SEED,
) -> tuple[DataFrame, list[RoundStats]]:
    """Return `rows` with their `neighbours`, in the format of `approximate_neighbours`, and per-round statistics.

    Iterates until recall, measured against the exact neighbours of `calibration_rows` sampled vectors, reaches `recall`
    with a margin for sampling error. The degree starts at 3k and doubles whenever progress stalls. If the data has too
    little structure for a degree of 128 to suffice, falls back to `approximate_neighbours`, which can reach any recall.
    """
    search = CellSearch(keys, carry, k + 1, None, CELL_CAPACITY)
    candidates, _, dimensions = search.candidates(rows)
    distinct_vectors = candidates.groupBy("vector").agg(
        first("features"), collect_list("row")
    )
    distinct_vectors = distinct_vectors.toDF("vector", "features", "rows")
    nodes, count = materialize_with_metrics(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), F.count("*")
    )
    if count < 2:
        return approximate_neighbours(rows, keys, k, carry=carry), []
    sample = sample_n(
        nodes.drop("rows"), "vector", calibration_rows, rows=count
    ).toArrow()
    ground_truth = search.true_nearest(
        candidates.filter("is_first"), to_matrix(sample["features"])
    )
    max_distances = dict(
        ground_truth.select("query", array_max("nearest.squared_distance")).collect()
    )
    thresholds = {
        node: max_distances[i] for i, node in enumerate(sample["node"].to_pylist())
    }
    drop_scratch_tables(candidates)

    target = recall_to_aim_at(recall, len(sample), count)
    degree = 3 * k
    rounds = []
    graph = nodes.select(
        "node",
        array().cast("array<struct<distance: double, other: bigint>>").alias("links"),
    )
    memberships, num_memberships = (
        _initial_neighbourhoods(nodes, to_matrix(sample["features"]), seed),
        NUM_ORDERINGS * count,
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    buckets = None
    num_groups = max(parallelism, num_memberships * dimensions // VALUES_AT_ONCE)
    members = memberships.withColumn("group", pmod(F.hash("meeting"), lit(num_groups)))
    while degree <= max(MAX_DEGREE, 3 * k):
        with eager_shuffle_cleanup(rows.sparkSession):
            previous_graph, graph = graph, materialize(
                _refine_graph(nodes, graph, members, degree)
            )
        drop_scratch_tables(previous_graph, memberships)
        rounds.append(
            RoundStats(
                degree, num_memberships, _recall(graph, thresholds, min(k, count - 1))
            )
        )
        if rounds[-1].recall >= target:
            result = search.hand_out(rows, materialize(_nearest_rows(nodes, graph, k)))
            drop_scratch_tables(nodes, graph, buckets or nodes)
            return result, rounds
        buckets = buckets or _assign_locality_buckets(nodes, count)
        memberships, num_memberships = (
            _build_neighbourhoods(graph, degree).join(buckets, "meeting"),
            (2 * degree + 1) * count,
        )
        degree *= 2 if _has_stalled(rounds, target) else 1
        max_members = min(VALUES_PER_GROUP / dimensions, LINKS_PER_GROUP / degree)
        safe_span, span = (
            math.ceil(count / max(parallelism, num_memberships / limit))
            for limit in (max_members, MEMBERSHIPS_PER_GROUP)
        )
        if count > max_members and span > safe_span:
            span = _max_buckets_per_group(
                memberships := materialize(memberships), safe_span, span, max_members
            )
        members = memberships.withColumn("group", integer_divide(col("place"), span))
    drop_scratch_tables(nodes, graph, buckets or nodes)
    return (
        approximate_neighbours(
            rows, keys, k, carry=carry, recall=recall, calibration_rows=calibration_rows
        ),
        rounds,
    )


def _has_stalled(rounds: Sequence[RoundStats], target: float) -> bool:
    """Return whether recall gains at the current degree are shrinking too quickly to reach `target`."""
    gains = np.diff(
        [stats.recall for stats in rounds if stats.degree == rounds[-1].degree]
    )
    return len(gains) > 1 and gains[-1] <= min(
        gains[-2] / 2, target - rounds[-1].recall
    )


def _initial_neighbourhoods(
    nodes: DataFrame, sample: np.ndarray, seed: int
) -> DataFrame:
    """Hash vectors with hyperplanes that bisect sampled pairs, then sort by hash and split into neighbourhoods."""
    pairs = sample[
        np.random.default_rng(seed).integers(
            len(sample), size=(2, NUM_ORDERINGS * NUM_HYPERPLANES)
        )
    ]
    normals = pairs[0] - pairs[1]
    offsets = (normals * pairs.mean(axis=0)).sum(axis=1)

    def hash_vectors(batches: Batches) -> Batches:
        for batch in batches:
            bits = (to_matrix(batch["features"]) @ normals.T > offsets).reshape(
                len(batch), NUM_ORDERINGS, NUM_HYPERPLANES
            )
            for ordering, codes in enumerate(
                (bits @ (1 << np.arange(NUM_HYPERPLANES))).T
            ):
                columns = [
                    np.full(len(codes), ordering),
                    codes,
                    batch["vector"],
                    batch["node"],
                ]
                yield pa.record_batch(columns, ["ordering", "code", "vector", "node"])

    hashed_df = map_batches(
        nodes.drop("rows"),
        hash_vectors,
        "ordering bigint, code bigint, vector string, node bigint",
    )
    batched_df = assign_batches(
        hashed_df, ["code", "vector"], INITIAL_NEIGHBOURHOOD_SIZE, by=["ordering"]
    )
    # Merge a trailing single-row batch into the previous one, so every vector gets a link.
    batch = col("batch") - (col("batch_size") == 1).cast("int")
    return batched_df.select(
        (batch * NUM_ORDERINGS + col("ordering")).alias("meeting"), "node"
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Build each node's neighbourhood from the node itself, its neighbours and its reverse neighbours.

    Hub nodes keep only their `degree` nearest reverse neighbours; each task applies this limit before the shuffle.
    """
    forward_links = graph.select(
        col("node").alias("meeting"), explode(array_append("links.other", col("node")))
    )
    rank = row_number().over(Window.partitionBy("other").orderBy("distance", "node"))
    reverse_links = (
        graph.select("node", inline("links"))
        .withColumn("turn", rank)
        .filter(col("turn") <= degree)
    )
    return forward_links.union(reverse_links.select("other", "node")).toDF(
        "meeting", "node"
    )


def _assign_locality_buckets(nodes: DataFrame, count: int) -> DataFrame:
    """Assign each neighbourhood a bucket ID (`place`) below `count`, so nearby vectors tend to get nearby IDs."""
    points = nodes.select(
        "vector", "features", col("node").alias("row"), lit(True).alias("is_first")
    )
    with scratch_scope() as retained_tables:
        partitioned_df = split_by_pivots(points, count, 1, PIVOT_SAMPLE_ROWS).points
        retained_tables.append(
            buckets := materialize(
                partitioned_df.select("row", "cell").toDF("meeting", "place")
            )
        )
    return buckets


def _max_buckets_per_group(
    memberships: DataFrame, safe: int, max_span: int, max_members: float
) -> int:
    """Return the largest candidate span (buckets per group) that keeps all groups within `max_members` distinct nodes.

    Falls back to `safe`, which fits even if the neighbourhoods share no members.
    """
    spans = [
        max_span >> shift
        for shift in range(max_span.bit_length())
        if max_span >> shift > safe
    ]
    candidates = memberships.withColumn("span", explode(lit(spans)))
    groups = candidates.groupBy("span", floor(col("place") / col("span")))
    max_group_sizes = (
        groups.agg(approx_count_distinct("node").alias("members"))
        .groupBy("span")
        .max("members")
    )
    return max(
        (span for span, members in max_group_sizes.collect() if members <= max_members),
        default=safe,
    )


def _refine_graph(
    nodes: DataFrame, graph: DataFrame, members: DataFrame, degree: int
) -> DataFrame:
    distance_bound = coalesce(
        get("links", degree - 1)["distance"], lit(float("inf"))
    ).alias("bound")
    node_state = nodes.join(graph, "node").select(
        "node", "features", col("links.other").alias("known"), distance_bound
    )
    memberships = members.groupBy("group", "node").agg(
        collect_set("meeting").alias("meetings")
    )
    joined_df = attach(memberships, node_state, ["node"]).withColumn(
        "group", col("group").cast("int")
    )
    grouped = joined_df.repartitionById(
        compute_partition_count(nodes), "group"
    ).groupBy("group")
    new_links = grouped.applyInArrow(
        partial(_new_links, degree), "node bigint, distance double, other bigint"
    )
    rank = dense_rank().over(Window.partitionBy("node").orderBy("distance", "other"))
    top_links = (
        new_links.union(graph.select("node", inline("links")))
        .withColumn("place", rank)
        .filter(col("place") <= degree)
    )
    return top_links.groupBy("node").agg(
        sort_array(collect_set(struct("distance", "other"))).alias("links")
    )


def _new_links(degree, members):
    """Run the local join for one group and return each node's top new links that improve on its farthest link."""
    members = members.sort_by("node").combine_chunks()
    features, neighbourhoods, neighbours = (
        members[name].chunk(0) for name in ("features", "meetings", "known")
    )
    node_ids = members["node"].to_numpy()
    distance_bounds = members["bound"].to_numpy()
    memberships = pa.table(
        {
            "meeting": neighbourhoods.flatten(),
            "member": neighbourhoods.value_parent_indices(),
        }
    ).sort_by("meeting")
    neighbourhood_ids, member_indices = (
        column.to_numpy() for column in memberships.columns
    )
    existing_links = pa.table(
        {
            "node": node_ids[neighbours.value_parent_indices()],
            "other": neighbours.flatten(),
        }
    )
    chunk_size = max(1, VALUES_AT_ONCE // max(len(features[0]), degree))
    link_tables = []
    split_points = np.unique(
        np.searchsorted(neighbourhood_ids, neighbourhood_ids[::chunk_size])
    )[1:]
    for chunk_neighbourhoods, rows in zip(
        np.split(neighbourhood_ids, split_points),
        np.split(member_indices, split_points),
    ):
        if sum(map(len, link_tables[1:])) > LINKS_PER_GROUP:
            link_tables = [_top_links_per_node(link_tables, existing_links, degree)]
        src, dst, distances = close_pairs(
            to_matrix(features.take(rows)),
            chunk_neighbourhoods,
            distance_bounds[rows],
            degree,
        )
        link_tables.append(
            pa.table(
                {
                    "node": node_ids[rows[src]],
                    "distance": distances,
                    "other": node_ids[rows[dst]],
                }
            )
        )
    return _top_links_per_node(link_tables, existing_links, degree)


def _top_links_per_node(
    found: Sequence[pa.Table], existing_links: pa.Table, degree: int
) -> pa.Table:
    columns = found[0].column_names
    distinct_links = (
        pa.concat_tables(found).group_by(columns, use_threads=False).aggregate([])
    )
    new_links = distinct_links.join(
        existing_links, ["node", "other"], join_type="left anti", use_threads=False
    )
    sorted_links = new_links.sort_by([(name, "ascending") for name in columns])
    node_ids = sorted_links["node"].to_numpy()
    return sorted_links.filter(
        np.arange(len(node_ids)) - np.searchsorted(node_ids, node_ids) < degree
    )


def _recall(graph: DataFrame, thresholds: dict[int, float], k: int) -> float:
    sample_rows = (
        graph.filter(f"node IN ({', '.join(map(str, thresholds))})")
        .select("node", "links.distance")
        .collect()
    )
    return sum(
        distance <= thresholds[node]
        for node, distances in sample_rows
        for distance in distances[:k]
    ) / (k * len(thresholds))


def _nearest_rows(nodes: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Return the `nearest` rows for each `vector`, among the rows with that vector or one of its graph neighbours."""
    links = graph.select("node", inline(F.slice("links", 1, k))).union(
        nodes.select("node", lit(0.0), "node")
    )
    joined_df = attach(
        links, nodes.select(col("node").alias("other"), "rows"), ["other"]
    )
    exploded_df = joined_df.select(
        "node", col("distance").alias("squared_distance"), explode("rows").alias("row")
    )
    matches = exploded_df.select(
        "node", struct("squared_distance", "row.*").alias("match")
    ).groupBy("node")
    nearest = matches.agg(
        F.slice(sort_array(collect_list("match")), 1, k + 1).alias("nearest")
    )
    return nearest.join(nodes.select("node", "vector"), "node")
