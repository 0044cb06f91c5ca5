"""Fused 3x3 convolution, ReLU and max pooling for double-precision inference on large images.

The convolution outputs at the four positions of each pooling window are stored as four planes, so that pooling and
its gradient operate on contiguous memory. Layers with many input channels use Winograd convolution, which computes
4x4 outputs from a 6x6 tile in 36 multiplications instead of 144 (Lavin and Gray 2016). Results match the unfused
layers up to rounding error.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from classmill.kernels.memory import aligned_empty

# For smaller images or fewer channels, rearranging the data costs more than it saves.
MIN_SUMS = 1 << 15
MIN_TILED_CHANNELS = 16
# Sized so that a chunk's convolution outputs and their inputs fit in the CPU cache.
SUMS_PER_CHUNK = 1 << 16

# The three 1D Winograd transforms, for interpolation points 0, 1, -1, 2, -2 and infinity.
_INPUT_TRANSFORM = np.array(
    [
        [4, 0, -5, 0, 1, 0],
        [0, -4, -4, 1, 1, 0],
        [0, 4, -4, -1, 1, 0],
        [0, -2, -1, 2, 1, 0],
        [0, 2, -1, -2, 1, 0],
        [0, 4, 0, -5, 0, 1],
    ],
    np.float64,
)
_KERNEL_TRANSFORM = (
    np.array([[6, 0, 0], [-4, -4, -4], [-4, 4, -4], [1, 2, 4], [1, -2, 4], [0, 0, 24]])
    / 24
)
# Indexed by position within the pooling window, then by window.
_OUTPUT_TRANSFORM = np.array(
    [
        [[1, 1, 1, 1, 1, 0], [0, 1, 1, 4, 4, 0]],
        [[0, 1, -1, 2, -2, 0], [0, 1, -1, 8, -8, 1]],
    ]
)
_KERNEL_TRANSFORM_2D = np.kron(_KERNEL_TRANSFORM, _KERNEL_TRANSFORM)
_OUTPUT_TRANSFORM_2D = (
    np.kron(_OUTPUT_TRANSFORM[:, None, :, None], _OUTPUT_TRANSFORM[None, :, None])
    .reshape(16, 36)
    .astype(np.float64)
)
# The product at interpolation points (1, 1) contributes once to every output of a tile, so the bias is added there.
_BIAS_TILE_INDEX = 7


def should_use_tiling(x: np.ndarray, kernel_shape: tuple[int, ...]) -> bool:
    """Check whether `tiled_conv_relu_pool` supports this input and kernel shape and is the fastest option."""
    height = x.shape[1] - 2
    width = x.shape[2] - 2
    channels = x.shape[3]
    tile_size = 2 if channels == 1 else 4
    is_supported = (
        x.dtype == np.float64
        and kernel_shape[:3] == (3, 3, channels)
        and not height % tile_size
        and not width % tile_size
    )
    return (
        is_supported
        and height * width * kernel_shape[3] >= MIN_SUMS
        and not 1 < channels < MIN_TILED_CHANNELS
    )


def tiled_conv_relu_pool(
    x: np.ndarray, kernel: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Apply convolution, ReLU and max pooling.

    Images are processed one at a time, so each result is bitwise independent of the rest of the batch.
    """
    height = x.shape[1] // 2 - 1
    width = x.shape[2] // 2 - 1
    pooled = aligned_empty((len(x), height, width, len(bias)))
    conv_pool = _conv_pool_grayscale
    if x.shape[3] > 1:
        spatial_kernel = kernel.reshape(9, -1, len(bias))
        kernel = aligned_empty((36, x.shape[3], len(bias)))
        conv_pool = _conv_pool_winograd
        np.matmul(
            _KERNEL_TRANSFORM_2D,
            spatial_kernel.swapaxes(0, 1),
            out=kernel.swapaxes(0, 1),
        )
    chunk_height = 2 * math.ceil(
        height / 2 / math.ceil(4 * height * width * len(bias) / SUMS_PER_CHUNK)
    )
    for top in range(0, height, chunk_height):
        conv_pool(
            x[:, 2 * top : 2 * (top + chunk_height) + 2],
            kernel,
            bias,
            pooled[:, top : top + chunk_height],
        )
    return pooled


def _conv_pool_grayscale(
    x: np.ndarray, kernel: np.ndarray, bias: np.ndarray, pooled: np.ndarray
) -> None:
    batch_size, height, width, out_channels = pooled.shape
    windows = sliding_window_view(x[..., 0], (3, 3), (1, 2)).reshape(
        batch_size, height, 2, width, 2, 3, 3
    )
    # A tenth input fixed at 1 folds the bias into the matrix multiplication.
    inputs = np.ones((10, 4 * height * width))
    weights = np.vstack([kernel, bias])
    patches = inputs[:9].reshape(3, 3, 2, 2, height, width)
    planes = aligned_empty((4 * height * width, out_channels))
    zeros = np.zeros(pooled.shape[1:])
    for image_windows, output in zip(windows.transpose(0, 5, 6, 2, 4, 1, 3), pooled):
        patches[...] = image_windows
        _relu_max_pool(np.matmul(inputs.T, weights, out=planes), zeros, output)


def _conv_pool_winograd(
    x: np.ndarray, kernel: np.ndarray, bias: np.ndarray, pooled: np.ndarray
) -> None:
    """Apply Winograd convolution, ReLU and max pooling, writing the result to `pooled`.

    Tiles are read through views and transformed vertically, then horizontally, into buffers reused across images.
    """
    (batch_size, _, width, channels), tile_rows, tile_cols = (
        x.shape,
        pooled.shape[1] // 2,
        pooled.shape[2] // 2,
    )
    transformed_strips = aligned_empty((tile_rows, 6, width, channels))
    tiles = aligned_empty((36, tile_rows * tile_cols, channels))
    products = aligned_empty((36, tile_rows * tile_cols, len(bias)))
    planes = aligned_empty((16, tile_rows, tile_cols * len(bias)))
    strips = sliding_window_view(x.reshape(*x.shape[:2], width * channels), 6, 1)[
        :, ::4
    ].swapaxes(2, 3)
    horizontal_windows = sliding_window_view(transformed_strips, 6, 2)[
        :, :, ::4
    ].swapaxes(3, 4)
    tiles_view = tiles.reshape(6, 6, tile_rows, tile_cols, channels).transpose(
        2, 0, 3, 1, 4
    )
    pooled_view = pooled.reshape(
        batch_size, tile_rows, 2, tile_cols, 2, len(bias)
    ).transpose(0, 2, 4, 1, 3, 5)
    zeros = np.zeros(pooled_view.shape[1:])
    for image_strips, output in zip(strips, pooled_view):
        np.matmul(
            _INPUT_TRANSFORM,
            image_strips,
            out=transformed_strips.reshape(tile_rows, 6, -1),
        )
        np.matmul(_INPUT_TRANSFORM, horizontal_windows, out=tiles_view)
        np.matmul(tiles, kernel, out=products)
        products[_BIAS_TILE_INDEX] += bias
        np.matmul(
            _OUTPUT_TRANSFORM_2D,
            products.reshape(36, tile_rows, -1).swapaxes(0, 1),
            out=planes.swapaxes(0, 1),
        )
        _relu_max_pool(planes, zeros, output)


def _relu_max_pool(planes: np.ndarray, zeros: np.ndarray, output: np.ndarray) -> None:
    upper, lower = planes.reshape(2, 2, -1)
    left, right = np.maximum(upper, lower, out=upper)
    np.maximum(
        np.maximum(left, right, out=left).reshape(output.shape), zeros, out=output
    )
