"""Hamming distance self-join of 64-bit fingerprints using a binary trie.

Nodes at the same depth are traversed in pairs. Descending to children with different bits adds one to the distance,
and a pair is pruned once it exceeds the maximum. The top of the trie is traversed as a DataFrame of node pairs, four
levels at a time. A pair is assigned to a task only once both subtrees are small, so skewed branches are split further.
The task then continues the same traversal down to the leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from classmill.tasks import Batches, map_batches, compute_partition_count
from classmill.workspace import materialize

BITS = 64
STRIDE = 4
PAIRS_PER_STEP = 1 << 16


def _to_link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": left, "right": right})


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_subtree_size: int = 1 << 15,
    condense: Callable[[np.ndarray, np.ndarray], pa.RecordBatch] = _to_link_batch,
) -> DataFrame:
    """Return each fingerprint pair (`left`, `right`) within Hamming distance `max_distance` exactly once.

    The input must be a materialized table of distinct `fingerprint` values. A task processes two subtrees at a time,
    each with at most `max_subtree_size` leaves (clamped to a minimum of 16), and passes its pairs through `condense`.
    """
    pairs, depths = _find_subtree_pairs(
        fingerprints, max_distance, max(max_subtree_size, 1 << STRIDE)
    )
    subtree_roots = materialize(
        pairs.select(explode(array("left", "right")).alias("node")).distinct()
    )
    ancestors = fingerprints.select(
        "fingerprint", explode(array(*map(_ancestor, depths))).alias("node")
    )
    leaves = (
        ancestors.join(subtree_roots, "node")
        .groupBy("node")
        .agg(collect_list("fingerprint").alias("leaves"))
    )

    def traverse(batches: Batches) -> Batches:
        for batch in batches:
            for left, right, left_leaves, right_leaves in zip(*batch.columns):
                depth = left.as_py().bit_length() - 1
                budget = max_distance - (left.as_py() ^ right.as_py()).bit_count()
                for matches in _traverse_subtrees(
                    _sort_leaves(left_leaves),
                    _sort_leaves(right_leaves),
                    left == right,
                    depth,
                    budget,
                ):
                    yield condense(*matches.view(np.int64)).rename_columns(
                        ["left", "right"]
                    )

    joined = _join_both_sides(pairs, materialize(leaves), "leaves").select(
        "left", "right", "left_leaves", "right_leaves"
    )
    return map_batches(
        joined.repartition(compute_partition_count(joined), "left", "right"),
        traverse,
        "left bigint, right bigint",
    )


def _ancestor(depth: int) -> Column:
    """Return the id of the fingerprint's ancestor at `depth`: a leading 1 bit followed by the path from the root."""
    # Shift twice because the JVM treats a single shift by 64 as a no-op.
    return shiftrightunsigned(
        shiftrightunsigned("fingerprint", 1), BITS - 1 - depth
    ) + (1 << depth)


def _join_both_sides(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(nodes.toDF(side, f"{side}_{column}"), side)
    return pairs


def _find_subtree_pairs(
    fingerprints: DataFrame, max_distance: int, max_subtree_size: int
) -> tuple[DataFrame, list[int]]:
    """Return the node pairs within `max_distance` whose subtrees both fit the size limit, and the depths visited."""
    pairs = (
        fingerprints.sparkSession.range(1, 2, numPartitions=1)
        .select("id", "id")
        .toDF("left", "right")
    )
    is_small = greatest("left_size", "right_size") <= max_subtree_size
    levels = {}
    for depth in range(0, BITS, STRIDE):
        sizes = fingerprints.groupBy(_ancestor(depth).alias("node")).count()
        levels[depth] = materialize(_join_both_sides(pairs, sizes, "size"))
        pairs = levels[depth].filter(~is_small).select("left", "right")
        if pairs.isEmpty():
            break
        for side in ("left", "right"):
            first_child = shiftleft(side, STRIDE)
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + (1 << STRIDE) - 1))
            )
        distance = bit_count(col("left").bitwiseXOR(col("right")))
        pairs = pairs.filter((col("left") <= col("right")) & (distance <= max_distance))
    return reduce(DataFrame.unionByName, levels.values()).filter(is_small).select(
        "left", "right"
    ), list(levels)


def _sort_leaves(leaves: pa.ListScalar) -> np.ndarray:
    return np.sort(leaves.values.to_numpy().view(np.uint64))


def _bit_prefix_sums(leaves: np.ndarray, bit: int) -> np.ndarray:
    return np.cumulative_sum(leaves >> bit & 1, dtype=np.int32, include_initial=True)


def _traverse_subtrees(
    left: np.ndarray,
    right: np.ndarray,
    is_self_join: bool,
    depth: int,
    initial_budget: int,
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs of two subtrees that differ in at most `initial_budget` bits below `depth`.

    Each node is represented as a range of sorted leaves, and node pairs are expanded in vectorised batches.
    """
    left_sums = cache(partial(_bit_prefix_sums, left))
    right_sums = cache(partial(_bit_prefix_sums, right))
    stack = [
        (
            BITS - depth,
            np.array([[0], [len(left)], [0], [len(right)], [initial_budget]], np.int32),
        )
    ]
    while stack:
        remaining_bits, frontier = stack.pop()
        # When both nodes contain a single leaf, compare all their remaining bits in one step.
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        leaf_pairs = np.stack(
            [left[frontier[0][is_leaf_pair]], right[frontier[2][is_leaf_pair]]]
        )
        is_close = (
            np.bitwise_count(
                (leaf_pairs[0] ^ leaf_pairs[1]) & (1 << remaining_bits) - 1
            )
            <= frontier[4][is_leaf_pair]
        )
        if (matches := leaf_pairs[:, is_close & (leaf_pairs[0] != leaf_pairs[1])]).size:
            yield matches
        if is_leaf_pair.all():
            continue

        *bounds, budget = frontier.compress(~is_leaf_pair, axis=1)
        children = []
        for left_bit, (a, a_end) in enumerate(
            _child_ranges(left_sums(remaining_bits - 1), *bounds[:2])
        ):
            for right_bit, (b, b_end) in enumerate(
                _child_ranges(right_sums(remaining_bits - 1), *bounds[2:])
            ):
                child_budget = budget - (left_bit != right_bit)
                valid_idx = np.flatnonzero(
                    (a < a_end)
                    & (b < b_end)
                    & (child_budget >= 0)
                    & ((a <= b) | (not is_self_join))
                )
                children.append(
                    np.stack(
                        [row[valid_idx] for row in (a, a_end, b, b_end, child_budget)]
                    )
                )
        children = np.concatenate(children, axis=1)
        batch_starts = range(0, children.shape[1], PAIRS_PER_STEP)
        stack += [
            (remaining_bits - 1, children[:, start : start + PAIRS_PER_STEP])
            for start in batch_starts
        ]


def _child_ranges(
    prefix_sums: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    split = end - (prefix_sums[end] - prefix_sums[start])
    return [(start, split), (split, end)]
