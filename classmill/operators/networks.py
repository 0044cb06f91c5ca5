"""Network builders: the architectures that the jobs train, and new heads for saved backbones."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from classmill.functions.draws import SEED
from classmill.kernels.network import Layer, Network

CONVOLUTION_FILTERS = (32, 64, 128)


def dense(inputs: int, units: int, activation: str, l2: float = 0.0) -> Layer:
    """Create a fully connected layer. `l2` is the L2 regularization strength for its kernel."""
    return Layer("dense", activation, l2=l2, shape=(inputs, units))


def dropout(rate: float) -> Layer:
    """Create a dropout layer that drops a fraction `rate` of its inputs during training."""
    return Layer("dropout", rate=rate)


def binary_perceptron(
    inputs: int, hidden_layers: Sequence[tuple[int, float, float]]
) -> list[Layer]:
    """Build a ReLU layer and dropout for each (units, l2, dropout rate) in `hidden_layers`, then a sigmoid output."""
    layers = []
    for units, l2, rate in hidden_layers:
        layers += [dense(inputs, units, "relu", l2), dropout(rate)]
        inputs = units
    return [*layers, dense(inputs, 1, "sigmoid")]


def convolution_blocks(image_size: int, channels: int = 1) -> tuple[list[Layer], int]:
    """Return three blocks of 3x3 convolution, ReLU and max pooling for square images, and the flattened output size."""
    layers = []
    for filters in CONVOLUTION_FILTERS:
        layers += [
            Layer("conv", "relu", l2=0.0, shape=(3, 3, channels, filters)),
            Layer("max_pool"),
        ]
        image_size = (image_size - 2) // 2
        channels = filters
    return layers, image_size * image_size * channels


def new_network(layers: Sequence[Layer], seed: int | Sequence[int] = SEED) -> Network:
    """Initialize a network with Glorot uniform kernels (Glorot and Bengio 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    network = Network(layers, np.zeros(sum(layer.size for layer in layers), np.float32))
    for layer, (kernel, _) in zip(layers, network.tensors):
        if kernel is not None:
            limit = math.sqrt(6 / (math.prod(layer.shape[:-2]) * sum(layer.shape[-2:])))
            kernel[:] = rng.uniform(-limit, limit, kernel.shape)
    return network


def split_network(network: Network, num_layers: int) -> tuple[Network, Network]:
    """Split a network in two after its first `num_layers` layers."""
    num_weights = sum(layer.size for layer in network.layers[:num_layers])
    return (
        Network(network.layers[:num_layers], network.weights[:num_weights]),
        Network(network.layers[num_layers:], network.weights[num_weights:]),
    )


def stack_networks(lower: Network, upper: Network) -> Network:
    """Combine two networks into one that feeds the output of `lower` to `upper`."""
    return Network(
        [*lower.layers, *upper.layers], np.concatenate([lower.weights, upper.weights])
    )


def backbone_of(network: Network) -> Network:
    """Return the network up to and including the global average pooling layer, which outputs the embedding."""
    return split_network(
        network, [layer.kind for layer in network.layers].index("global_average") + 1
    )[0]


def softmax_head(
    backbone: Network, num_classes: int, dropout_rate: float = 0.3, seed: int = SEED
) -> Network:
    """Create a linear classification head for the embeddings of `backbone`."""
    embedding_dim = next(
        layer.shape[-1] for layer in reversed(backbone.layers) if layer.shape
    )
    return new_network(
        [dropout(dropout_rate), dense(embedding_dim, num_classes, "softmax")], seed
    )
