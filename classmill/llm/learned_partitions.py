"""Learn a partitioning of vector space from a k-NN graph (Dong, Indyk, Razenshteyn and Wagner 2020).

The k-NN graph of a bounded sample is split into balanced partitions with few edges between them. A softmax classifier
is then trained to predict which partitions hold a vector's neighbours, extending the partitioning to the whole space.
If a table needs more partitions than one sample supports, each partition is subdivided by its own classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
SAMPLE_ROWS_PER_PARTITION = 16
SMOOTHING_STEPS = 40
REFINING_STEPS = 12
TRAINING_STEPS = 600
BATCH_ROWS = 512
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that assigns vectors to partitions after L2 normalisation."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalise(vectors) @ self.weights + self.bias

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = self.logits(vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition."""
        return self.logits(vectors).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


@dataclass(frozen=True)
class TwoLevelRouter:
    """A `top` router whose partitions are each subdivided by one of `branches`. Leaf partition ids are consecutive."""

    top: Router
    branches: Sequence[Router]

    @property
    def partitions(self) -> int:
        return sum(branch.partitions for branch in self.branches)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition in its most probable branch, evaluating only two classifiers."""
        branch_ids = self.top.home(vectors)
        partition_ids = np.cumsum(
            [0, *[branch.partitions for branch in self.branches]]
        )[branch_ids]
        for branch_id in np.unique(branch_ids):
            partition_ids[branch_ids == branch_id] += self.branches[branch_id].home(
                vectors[branch_ids == branch_id]
            )
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending P(branch) * P(partition | branch)."""
        branch_log_probs = self.top.log_chances(vectors)
        log_probs = [
            branch_log_probs[:, [i]] + branch.log_chances(vectors)
            for i, branch in enumerate(self.branches)
        ]
        return np.argsort(-np.hstack(log_probs), axis=1, kind="stable")


def learn_router(
    sample: np.ndarray, neighbours: np.ndarray, max_partitions: float
) -> Router:
    """Fit a router with the largest power-of-two partition count that `max_partitions` and the sample size allow."""
    halvings = int(
        np.log2(max(1, min(max_partitions, len(sample) / SAMPLE_ROWS_PER_PARTITION)))
    )
    return train_router(sample, neighbours, balanced_partition(neighbours, halvings))


def nearest_others(unit_vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the nearest neighbours of `nodes` among `unit_vectors` (see `l2_normalise`), excluding self-matches."""
    degree = min(GRAPH_DEGREE, len(unit_vectors) - 1)
    similarity = unit_vectors[nodes] @ unit_vectors.T
    similarity[np.arange(len(nodes)), nodes] = -np.inf
    return np.argpartition(similarity, -degree)[:, len(unit_vectors) - degree :].copy()


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def balanced_partition(
    neighbours: np.ndarray, halvings: int, seed: int = 0
) -> np.ndarray:
    """Split the graph with adjacency lists `neighbours` into 2^halvings partitions whose sizes differ by at most 1.

    Each partition is bisected at the median of an approximate Fiedler vector, found by averaging over internal edges.
    The cut is then refined by swapping the nodes most strongly connected to the opposite side.
    """
    n_nodes = len(neighbours)
    rng = np.random.default_rng(seed)
    edges = np.stack(
        [np.repeat(np.arange(n_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(n_nodes, np.int64)
    for _ in range(halvings):
        source, target = edges = edges[
            :, partition_ids[edges[0]] == partition_ids[edges[1]]
        ]
        degree = np.bincount(source, minlength=n_nodes) + 1
        sizes = np.bincount(partition_ids)
        scores = rng.normal(size=n_nodes)
        for _ in range(SMOOTHING_STEPS):
            scores = (scores + np.bincount(source, scores[target], n_nodes)) / degree
            scores -= (np.bincount(partition_ids, scores) / sizes)[partition_ids]
            scores /= (
                np.sqrt(np.bincount(partition_ids, scores**2))[partition_ids]
                + np.finfo(float).tiny
            )
        is_upper = _upper_half_mask(scores, partition_ids)
        for _ in range(REFINING_STEPS):
            side = 2.0 * is_upper - 1
            scores = scores / 2 + side + np.bincount(source, side[target], n_nodes)
            is_upper = _upper_half_mask(scores, partition_ids)
        partition_ids = 2 * partition_ids + is_upper
    return partition_ids


def train_router(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    partition_ids: np.ndarray,
    seed: int = 0,
) -> Router:
    """Fit the classifier with Adam, using soft labels from the partitions of each vector and its neighbours."""
    rng = np.random.default_rng(seed)
    n_partitions = partition_ids.max() + 1
    inputs = np.hstack([l2_normalise(vectors), np.ones((len(vectors), 1), np.float32)])
    labels = np.column_stack([partition_ids, partition_ids[neighbours]])
    theta = np.zeros((inputs.shape[1], n_partitions), np.float32)
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, TRAINING_STEPS + 1):
        rows = rng.integers(len(inputs), size=min(BATCH_ROWS, len(inputs)))
        logits = inputs[rows] @ theta
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        np.subtract.at(
            error,
            (np.arange(len(rows))[:, None], labels[rows]),
            np.float32(1 / labels.shape[1]),
        )
        gradient = inputs[rows].T @ error
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        theta -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
    return Router(theta[:-1], theta[-1])


def _upper_half_mask(scores: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.argsort(np.lexsort([scores, partition_ids]))
    return ranks >= (np.cumsum(sizes) - sizes // 2)[partition_ids]
