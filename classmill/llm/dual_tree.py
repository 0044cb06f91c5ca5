"""Exact nearest-neighbor search for a block of integer points using dual k-d tree traversal (Curtin, 2017).

The query tree holds the points and the reference tree holds the codebook entries. The traversal tracks pairs of query
and reference nodes, pruning a pair when the distance between its bounding boxes exceeds an upper bound on the query
node's nearest-neighbor distances. A query node with one remaining candidate is assigned in bulk using its cached sum.
Only leaves with multiple candidates are compared point by point. All bounds and distances are 64-bit integers, so ties
are exact and resolve to the lower index.

Both trees are balanced and traversed level by level, so each step is vectorized across all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classmill.llm.arrays import (
    mark_run_starts,
    index_ranges,
    reduce_over_runs,
    restore_order,
)

LEAF_POINTS = 64


@dataclass(frozen=True)
class KDTree:
    """An array-backed k-d tree. Node n (1-based) has children 2n and 2n + 1 and spans `size` points from `start`.

    Each node stores its bounding box (`low`, `high`) and coordinate `sums`. `order` holds each point's original index.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> KDTree:
        """Build a tree by median splits on the widest axis until no leaf has more than `leaf_points` points.

        `points` must not be empty.
        """
        order = np.arange(len(points))
        bounds = np.array([0, len(points)])
        levels = []
        while True:
            start, size = bounds[:-1], np.diff(bounds)
            low, high, sums = (
                ufunc.reduceat(points, start)
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            levels.append((start, size, low, high, sums))
            if size.max() <= leaf_points:
                return cls(points, order, *map(np.concatenate, zip(levels[0], *levels)))
            node = np.repeat(np.arange(len(size)), size)
            split_order = np.lexsort(
                [
                    points[np.arange(len(points)), (high - low).argmax(axis=1)[node]],
                    node,
                ]
            )
            points, order = points[split_order], order[split_order]
            bounds = np.append(
                np.stack([start, start + size // 2], axis=1), len(points)
            )

    @property
    def depth(self) -> int:
        return len(self.size).bit_length() - 2


class Assignment(NamedTuple):
    """The `nearest` entry per point, `counts` and `sums` per entry, and number of distances computed (`compared`)."""

    nearest: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    compared: int


class Codebook:
    """Entries indexed in a k-d tree, one per leaf. Only the first of any duplicates is indexed, since it wins ties."""

    def __init__(self, entries: np.ndarray):
        unique_entries, first_indices = np.unique(entries, axis=0, return_index=True)
        self.entries = entries
        self.tree = KDTree.over(unique_entries, leaf_points=1)
        self.index_at = first_indices[self.tree.order]

    def assign(self, query_tree: KDTree) -> Assignment:
        """Assign each point to its nearest entry by squared Euclidean distance."""
        nearest = np.empty(len(query_tree.order), np.int64)
        sums = np.zeros_like(self.entries)
        num_distances = 0
        query_nodes = np.ones(1, np.int64)
        ref_nodes = np.ones(1, np.int64)
        for level in range(max(query_tree.depth, self.tree.depth) + 1):
            if 0 < level <= query_tree.depth:
                query_nodes, ref_nodes = _expand_children(
                    query_nodes, ref_nodes, query_tree
                )
            if 0 < level <= self.tree.depth:
                ref_nodes, query_nodes = _expand_children(
                    ref_nodes, query_nodes, self.tree
                )
            query_nodes, ref_nodes = self._pruned(query_tree, query_nodes, ref_nodes)

            is_resolved = (
                reduce_over_runs(
                    np.add, self.tree.size[ref_nodes], mark_run_starts(query_nodes)
                )
                == 1
            )
            resolved = query_nodes[is_resolved]
            entry_ids = self.index_at[self.tree.start[ref_nodes[is_resolved]]]
            np.add.at(sums, entry_ids, query_tree.sums[resolved])
            nearest[
                index_ranges(query_tree.start[resolved], query_tree.size[resolved])
            ] = entry_ids.repeat(query_tree.size[resolved])
            query_nodes = query_nodes[~is_resolved]
            ref_nodes = ref_nodes[~is_resolved]

        run_starts = np.flatnonzero(mark_run_starts(query_nodes))
        leaves = query_nodes[run_starts]
        squared_norms = (self.entries**2).sum(axis=1)
        for leaf, candidates in zip(
            leaves, np.split(self.index_at[self.tree.start[ref_nodes]], run_starts[1:])
        ):
            leaf_slice = slice(
                query_tree.start[leaf], query_tree.start[leaf] + query_tree.size[leaf]
            )
            candidates = np.sort(candidates)
            # Omit the point's squared norm, which is the same for all of its candidates.
            distances = squared_norms[candidates] - 2 * np.einsum(
                "pd,ed->pe", query_tree.points[leaf_slice], self.entries[candidates]
            )
            nearest[leaf_slice], num_distances = (
                candidates[distances.argmin(axis=1)],
                num_distances + distances.size,
            )
        point_indices = index_ranges(query_tree.start[leaves], query_tree.size[leaves])
        for axis, values in enumerate(query_tree.points[point_indices].T):
            np.add.at(sums[:, axis], nearest[point_indices], values)
        return Assignment(
            restore_order(nearest, query_tree.order),
            np.bincount(nearest, minlength=len(sums)),
            sums,
            num_distances,
        )

    def _pruned(
        self, query_tree: KDTree, query_nodes: np.ndarray, ref_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose reference node may contain a query point's nearest entry, sorted by query node."""
        order = np.argsort(query_nodes, kind="stable")
        query_nodes = query_nodes[order]
        ref_nodes = ref_nodes[order]
        low = query_tree.low[query_nodes]
        high = query_tree.high[query_nodes]
        ref_points = self.tree.points[self.tree.start[ref_nodes]]
        min_delta = np.maximum(
            np.maximum(
                low - self.tree.high[ref_nodes], self.tree.low[ref_nodes] - high
            ),
            0,
        )
        max_delta = np.maximum(ref_points - low, high - ref_points)
        lower_bound, upper_bound = (
            np.einsum("pd,pd->p", delta, delta) for delta in (min_delta, max_delta)
        )
        is_candidate = lower_bound <= reduce_over_runs(
            np.minimum, upper_bound, mark_run_starts(query_nodes)
        )
        return query_nodes[is_candidate], ref_nodes[is_candidate]


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, tree: KDTree
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each node with its non-empty children, each inheriting its parent's paired node."""
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    paired_nodes = np.tile(paired_nodes, 2)
    is_nonempty = tree.size[children] > 0
    return children[is_nonempty], paired_nodes[is_nonempty]
