"""Task-local training for one network and one round: mini-batch updates and metric counters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from classmill.functions.decisions import EPSILON, smoothed_f1
from classmill.kernels.network import Network
from classmill.kernels.optimizers import OPTIMIZERS
from classmill.kernels.perceptron import (
    Perceptron,
    aligned_copy,
    is_perceptron,
    perceptron_outputs,
)

METRIC_COUNTERS = ("rows", "loss", "hits", "tp", "fp", "fn", "batches", "batch_f1")
# These counters are followed by two score histograms (all rows, then positives) with 200 evenly spaced bin edges.
INNER_THRESHOLDS = np.arange(1, 199) / 199
NUM_INTERVALS = len(INNER_THRESHOLDS) + 1
COUNTER_VECTOR_SIZE = len(METRIC_COUNTERS) + 2 * NUM_INTERVALS
# Too small to affect an output, and roughly where the square of the weight's L2 gradient becomes subnormal.
NEGLIGIBLE_WEIGHT = 1e-14
# An optimizer makes about a dozen passes over its vectors, so process them in chunks that fit in the CPU cache.
WEIGHTS_AT_ONCE = 1 << 15


class TrainingState(NamedTuple):
    """Network and optimizer state after `steps` updates. The first `frozen_layers` layers are never updated."""

    network: Network
    optimizer: str
    learning_rate: float
    frozen_layers: int
    moments: np.ndarray
    steps: int = 0


class LocalTrainer:
    """Trains a task-local copy of a `TrainingState`."""

    def __init__(self, start: TrainingState, seed: Sequence[int]):
        layers = start.network.layers
        trainable = slice(-start.moments.shape[1], None)
        self.start = start
        self.steps = start.steps
        self.moments = [aligned_copy(moment) for moment in start.moments]
        self.rng = np.random.default_rng(seed)
        self.network = Network(layers, aligned_copy(start.network.weights))
        self.gradient, decay = (
            Network(layers, aligned_copy(np.zeros_like(start.network.weights)))
            for _ in range(2)
        )
        for layer, (kernel, _) in zip(layers, decay.tensors):
            if layer.l2:
                kernel[:] = 2 * layer.l2
        self.weights, self.slope = (
            self.network.weights[trainable],
            self.gradient.weights[trainable],
        )
        self.decay, self.scratch = decay.weights[trainable], aligned_copy(self.weights)
        chunks = (
            slice(offset, offset + WEIGHTS_AT_ONCE)
            for offset in range(0, len(self.weights), WEIGHTS_AT_ONCE)
        )
        vectors = self.weights, self.slope, self.scratch, *self.moments
        self.bands = [[vector[chunk] for vector in vectors] for chunk in chunks]
        # Gradients are not backpropagated into the frozen layers, so they run without a tape.
        self.frozen = Network(layers[: start.frozen_layers], self.network.weights)
        self.top, self.top_gradient = (
            Network(layers[start.frozen_layers :], v)
            for v in (self.weights, self.slope)
        )
        self.is_perceptron = is_perceptron(layers) and not start.frozen_layers
        self.perceptron = None

    def step(
        self, sub_batches: Sequence[tuple], labels: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        """Train on one mini-batch, weighting each row's loss by `shares`, and return the pre-update outputs."""
        start, (row_indices, x) = self.start, (
            sub_batches[0] if sub_batches else ((), None)
        )
        if (
            self.is_perceptron
            and len(row_indices) == len(labels)
            and x.dtype == shares.dtype == self.slope.dtype == "f"
        ):
            if not self.perceptron or self.perceptron.rows != len(x):
                self.perceptron = Perceptron(self.network, self.gradient, len(x))
            outputs = self.perceptron.differentiate(x, labels, shares, self.rng)
            self.slope += np.multiply(self.weights, self.decay, self.scratch)
        else:
            outputs = self._differentiate(sub_batches, labels, shares)
        self.steps += 1
        for weights, gradient, scratch, *moments in self.bands:
            OPTIMIZERS[start.optimizer](
                weights, gradient, moments, start.learning_rate, self.steps, scratch
            )
        if self.steps % 128 == 0:
            # Flush to zero: dead units' moments and L2-penalised weights decay into subnormals, which are slow on CPUs.
            for moment in self.moments:
                moment[np.abs(moment) < 1e-30] = 0
            self.weights[
                (np.abs(self.weights) < NEGLIGIBLE_WEIGHT) & (self.decay > 0)
            ] = 0
        return outputs

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Run inference with this trainer's initial weights and dropout disabled."""
        return (
            perceptron_outputs(self.start.network, x)
            if self.is_perceptron
            else self.start.network.forward(x)
        )

    def state(self) -> np.ndarray:
        """Return the trainable weights and both optimizer moments as one vector."""
        return np.concatenate([self.weights, *self.moments])

    def _differentiate(
        self, sub_batches: Sequence[tuple], labels: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        """Write the gradient of the L2-penalised loss to `slope` and return the outputs. Supports all layer types."""
        start = self.start
        units = self.network.layers[-1].shape[-1]
        outputs = np.empty((len(labels), units), np.float32)
        targets = labels[:, None] == (np.arange(units) if units > 1 else 1)
        np.multiply(self.weights, self.decay, out=self.slope)
        for row_indices, x in sub_batches:
            tape = []
            x = (
                self.frozen.forward(self.network.cropped(x), self.rng)
                if start.frozen_layers
                else x
            )
            outputs[row_indices] = output = self.top.forward(x, self.rng, tape)
            delta = (output - targets[row_indices]) * shares[row_indices, None]
            self.top.backward(tape, delta, self.top_gradient)
        return outputs


def tally(
    outputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, batch_size: int
) -> np.ndarray:
    """Compute the `METRIC_COUNTERS` and score histograms for consecutive mini-batches.

    The resulting vectors can be summed across shards.
    """
    probs = outputs.astype(np.float64)
    if probs.shape[1] == 1:
        probs = np.hstack([1 - probs, probs])
    predicted = probs.argmax(axis=1)
    label_probs = probs[np.arange(len(labels)), labels]
    loss = -(sample_weights * np.log(label_probs.clip(EPSILON, 1 - EPSILON))).sum()
    pred_pos, actual_pos = predicted == 1, labels == 1
    outcomes = np.array(
        [pred_pos & actual_pos, pred_pos & ~actual_pos, ~pred_pos & actual_pos],
        np.int64,
    )
    f1 = smoothed_f1(
        *np.add.reduceat(outcomes, range(0, len(labels), batch_size), axis=1)
    )
    counts = [
        len(labels),
        loss,
        (predicted == labels).sum(),
        *outcomes.sum(axis=1),
        len(f1),
        f1.sum(),
    ]
    bin_indices = np.searchsorted(INNER_THRESHOLDS, probs[:, 1])
    histograms = [
        np.bincount(indices, minlength=NUM_INTERVALS)
        for indices in (bin_indices, bin_indices[actual_pos])
    ]
    return np.concatenate([counts, *histograms])


def compute_counters_per_network(
    outputs: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    batch_size: int,
) -> np.ndarray:
    """Compute `tally` for several networks on the same rows, with a vectorized path for float32 binary scores."""
    if (
        any(output.shape[1] > 1 or output.dtype != np.float32 for output in outputs)
        or ((labels != 0) & (labels != 1)).any()
    ):
        return np.array(
            [tally(output, labels, sample_weights, batch_size) for output in outputs]
        )
    scores = np.array(outputs, np.float64)[..., 0]
    actual_pos = labels == 1
    num_networks = len(outputs)
    # Probability of the true label: score for positive rows, 1 - score otherwise.
    label_probs = np.abs(scores - ~actual_pos)
    loss = -(sample_weights * np.log(label_probs.clip(EPSILON, 1 - EPSILON))).sum(
        axis=1
    )
    pred_pos = scores > 0.5
    batch_starts = np.arange(0, len(labels), batch_size)
    tp, num_pred_pos, num_actual_pos = (
        np.add.reduceat(mask, batch_starts, -1, int)
        for mask in (pred_pos & actual_pos, pred_pos, actual_pos)
    )
    outcomes = np.array([tp, num_pred_pos - tp, num_actual_pos - tp])
    (tp, fp, fn), f1 = outcomes.sum(axis=2), smoothed_f1(*outcomes).sum(axis=1)
    counts = np.broadcast_arrays(
        len(labels), loss, len(labels) - fp - fn, tp, fp, fn, len(batch_starts), f1
    )
    # The product is exact and no float32 score equals an inner threshold, so truncating gives the bin index.
    bin_indices = np.fmin(scores * NUM_INTERVALS, NUM_INTERVALS - 1).astype(int)
    bin_indices += NUM_INTERVALS * (2 * np.arange(num_networks)[:, None] + actual_pos)
    label_histograms = np.bincount(
        bin_indices.ravel(), minlength=2 * num_networks * NUM_INTERVALS
    ).reshape(num_networks, 2, -1)
    return np.column_stack(
        [*counts, label_histograms.sum(axis=1), label_histograms[:, 1]]
    )


def metrics_from_counters(
    counters: np.ndarray, network: Network, with_batches: bool
) -> dict[str, float]:
    """Compute metrics from summed counters, or return an empty dict if no rows were counted."""
    counts = dict(zip(METRIC_COUNTERS, counters.tolist()))
    if not counts["rows"]:
        return {}
    loss = counts["loss"] / counts["rows"] + l2_penalty(network)
    metrics = {"loss": loss, "accuracy": counts["hits"] / counts["rows"]}
    if network.layers[-1].activation == "sigmoid":
        tp = counts["tp"]
        fp = counts["fp"]
        fn = counts["fn"]
        metrics["precision"], metrics["recall"] = tp / (tp + fp or 1), tp / (
            tp + fn or 1
        )
        metrics["f1"] = 2 * tp / (2 * tp + fp + fn or 1)
        metrics["pr_area"] = _pr_auc(
            *counters[len(METRIC_COUNTERS) :].reshape(2, -1)[:, ::-1]
        )
    if with_batches:
        metrics["batch_f1"] = counts["batch_f1"] / counts["batches"]
    return metrics


def l2_penalty(network: Network) -> float:
    """Return the total L2 penalty: each layer's `l2` times its sum of squared kernel weights."""
    penalised_kernels = [
        (layer.l2, kernel)
        for layer, (kernel, _) in zip(network.layers, network.tensors)
        if layer.l2
    ]
    return float(
        sum(
            l2 * np.square(kernel, dtype=np.float64).sum()
            for l2, kernel in penalised_kernels
        )
    )


def _pr_auc(totals: np.ndarray, positives: np.ndarray) -> float:
    """Compute PR AUC from bin counts in descending score order, using Davis and Goadrich (2006) interpolation."""
    totals_above = np.cumsum(totals) - totals
    positives_above = np.cumsum(positives) - positives
    slope = positives / np.maximum(totals, 1)
    log_ratio = np.log1p(totals / np.maximum(totals_above, 1)) * (totals_above > 0)
    return float(
        slope
        @ (positives + (positives_above - slope * totals_above) * log_ratio)
        / max(positives.sum(), 1)
    )
