"""Fast gradients for a small binary multilayer perceptron, where NumPy call overhead outweighs the arithmetic.

Results match `Network.forward` and `Network.backward`, using as few calls as possible: ReLU and dropout are fused
into one mask, dropout is sampled once per step for all layers, and layer buffers are reused across steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from classmill.kernels.memory import aligned_empty
from classmill.kernels.network import Layer, Network

ZERO = np.zeros((), np.float32)
# NumPy starts an inner loop per matrix row, so merge up to this many short rows to reduce the overhead.
ROWS_PER_LOOP = 64


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy of `values`."""
    copy = aligned_empty(values.shape, values.dtype)
    copy[...] = values
    return copy


def is_perceptron(layers: Sequence[Layer]) -> bool:
    """Check whether `layers` consists of dense ReLU and dropout pairs followed by a single sigmoid unit."""
    pattern = [("dense", "relu"), ("dropout", None)] * (len(layers) // 2) + [
        ("dense", "sigmoid")
    ]
    return [layer[:2] for layer in layers] == pattern and layers[-1].shape[-1] == 1


def perceptron_outputs(network: Network, x: np.ndarray) -> np.ndarray:
    """Run a forward pass on a batch of rows with dropout disabled."""
    rows_per_loop = math.gcd(len(x), ROWS_PER_LOOP)
    for kernel, bias in network.tensors[:-1:2]:
        x = x @ kernel
        activations = x.reshape(-1, rows_per_loop * len(bias))
        activations += bias[None].repeat(rows_per_loop, axis=0).ravel()
        np.maximum(
            activations,
            np.zeros(activations.shape[1], activations.dtype),
            out=activations,
        )
    kernel, bias = network.tensors[-1]
    return np.exp(-np.logaddexp(ZERO, -(x @ kernel + bias)))


class Perceptron:
    """Computes `gradient` in place for mini-batches of exactly `rows` rows, using the current weights of `network`."""

    def __init__(self, network: Network, gradient: Network, rows: int):
        self.rows = rows
        self.ones = np.ones(rows, np.float32)
        self.hidden = []
        self.last = *network.tensors[-1], *gradient.tensors[-1]
        sizes = [rows * layer.shape[-1] for layer in network.layers[:-1:2]]
        # Each 64-bit random word yields four 16-bit samples, so pad each layer to start on a word boundary.
        padded_sizes = [-(-size // 4) * 4 for size in sizes]
        dropout_rates = [layer.rate for layer in network.layers[1::2]]
        self.limits = aligned_copy(
            np.repeat(
                [min(round(rate * 65536), 65535) for rate in dropout_rates],
                padded_sizes,
            ).astype(np.uint16)
        )
        self.kept = aligned_copy(np.zeros(len(self.limits), bool))
        for depth, (size, rate) in enumerate(zip(sizes, dropout_rates)):
            keep_mask = self.kept[sum(padded_sizes[:depth]) :][:size].reshape(rows, -1)
            scale = np.array(1 / (1 - rate), np.float32)
            activations, scaled_mask = (
                aligned_copy(np.zeros(keep_mask.shape, np.float32)) for _ in range(2)
            )
            buffers = (
                activations,
                scaled_mask,
                aligned_copy(keep_mask),
                keep_mask,
                keep_mask.view(np.uint8),
                scale,
            )
            self.hidden.append(
                (*network.tensors[2 * depth], *gradient.tensors[2 * depth], *buffers)
            )

    def differentiate(
        self,
        x: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the sample-weighted cross-entropy in place and return the network outputs."""
        random_values = rng.bit_generator.random_raw(len(self.limits) // 4).view(
            np.uint16
        )
        tape = []
        np.greater_equal(random_values, self.limits, self.kept)
        for (
            kernel,
            bias,
            kernel_grad,
            bias_grad,
            activations,
            scaled_mask,
            relu_mask,
            keep_mask,
            keep_mask_bytes,
            scale,
        ) in self.hidden:
            x.dot(kernel, activations)
            # Stage the bias in the mask buffer: adding same-shape arrays beats broadcasting, even with the copy.
            scaled_mask[...] = bias
            activations += scaled_mask
            keep_mask &= np.greater(activations, ZERO, relu_mask)
            scaled_mask[...] = keep_mask_bytes
            scaled_mask *= scale
            activations *= scaled_mask
            tape.append((x, activations, scaled_mask, kernel, kernel_grad, bias_grad))
            x = activations
        next_kernel, bias, kernel_grad, bias_grad = self.last
        outputs = np.exp(-np.logaddexp(ZERO, -(x.dot(next_kernel) + bias)))
        delta = ((outputs[:, 0] - (labels == 1)) * sample_weights)[:, None]
        x.T.dot(delta, kernel_grad)
        self.ones.dot(delta, bias_grad)
        for x, scratch, scaled_mask, kernel, kernel_grad, bias_grad in reversed(tape):
            delta = delta.dot(next_kernel.T, scratch)
            next_kernel = kernel
            delta *= scaled_mask
            x.T.dot(delta, kernel_grad)
            self.ones.dot(delta, bias_grad)
        return outputs
