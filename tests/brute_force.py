"""Brute-force reference implementations of the operators, independent of the library."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tests.support import read_input_rows


def sample(image, x, y, reflect=False):
    """Sample the image at each position (x, y) using bilinear interpolation."""

    def resolve_index(index, axis_size):
        if not reflect:
            return index.clip(0, axis_size - 1)
        wrapped = index % (2 * axis_size)
        return np.where(wrapped < axis_size, wrapped, 2 * axis_size - 1 - wrapped)

    total = 0
    for row in (np.floor(y).astype(int), np.floor(y).astype(int) + 1):
        for column in (np.floor(x).astype(int), np.floor(x).astype(int) + 1):
            weight = (1 - abs(y - row)) * (1 - abs(x - column))
            total = (
                total
                + weight[..., None]
                * image[
                    resolve_index(row, image.shape[0]),
                    resolve_index(column, image.shape[1]),
                ]
            )
    return total


def stretch(image, size):
    y, x = np.meshgrid(
        *[
            (np.arange(size) + 0.5) * axis_size / size - 0.5
            for axis_size in image.shape[:2]
        ],
        indexing="ij",
    )
    return sample(image, x, y)


def to_grayscale(image):
    return (
        (0.299 * image[..., 0] + 0.587 * image[..., 1] + 0.114 * image[..., 2]) / 255
    )[..., None]


def hermite(image, size=100):
    def compute_axis_taps(axis_size):
        ratio = Fraction(axis_size, size)
        return [
            [
                (
                    source,
                    float(
                        ((i + Fraction(1, 2)) * ratio - source - Fraction(1, 2))
                        / math.ceil(ratio / 2)
                    ),
                )
                for source in range(math.floor(i * ratio), math.ceil((i + 1) * ratio))
            ]
            for i in range(size)
        ]

    pixels = image.tolist()
    result = np.zeros((size, size, 4), np.uint8)
    row_taps = compute_axis_taps(image.shape[0])
    column_taps = compute_axis_taps(image.shape[1])
    for i, j in np.ndindex(size, size):
        taps = [
            (math.hypot(dy, dx), pixels[y][x])
            for y, dy in row_taps[i]
            for x, dx in column_taps[j]
        ]
        taps = [(2 * d**3 - 3 * d**2 + 1, pixel) for d, pixel in taps if d < 1]
        for channel in range(4):
            weights = [
                w * pixel[3] / 250 if channel < 3 and pixel[3] < 255 else w
                for w, pixel in taps
            ]
            if sum(weights):
                mean = sum(
                    w * pixel[channel] for w, (_, pixel) in zip(weights, taps)
                ) / sum(weights)
                result[i, j, channel] = round(round(mean, 9))
    return result


def row_to_image(row, channels):
    """Decode a row's pixel bytes into an image array, or return None if they do not match its dimensions."""
    height = row["height"]
    width = row["width"]
    pixels = row["pixels"]
    if (
        pixels is None
        or height <= 0
        or width <= 0
        or len(pixels) != channels * height * width
    ):
        return None
    return np.frombuffer(pixels, np.uint8).reshape(height, width, channels)


def read_stored_model(data_dir, name):
    return next(
        row
        for row in read_input_rows(data_dir, "stored_models")
        if row["model_name"] == name
    )


def class_names(data_dir, task):
    return {
        row["class_index"]: row["class_name"]
        for row in read_input_rows(data_dir, "class_names")
        if row["task"] == task
    }


def make_forward_fn(model, until=None):
    """Return a function that runs the forward pass of a model row's layers on a single example."""
    layers = [
        layer | {"kernel": np.reshape(layer["kernel"] or [], layer["shape"] or 0)}
        for layer in model["layers"]
    ]

    def forward(x):
        for layer in layers:
            kind, kernel = layer["kind"], layer["kernel"]
            if kind == "dense":
                x = x @ kernel + layer["bias"]
            elif kind == "conv":
                height, width = (
                    x.shape[0] - kernel.shape[0] + 1,
                    x.shape[1] - kernel.shape[1] + 1,
                )
                taps = np.ndindex(kernel.shape[:2])
                x = (
                    sum(
                        x[i : i + height, j : j + width] @ kernel[i, j] for i, j in taps
                    )
                    + layer["bias"]
                )
            elif kind == "max_pool":
                height, width = x.shape[0] // 2, x.shape[1] // 2
                x = (
                    x[: 2 * height, : 2 * width]
                    .reshape(height, 2, width, 2, -1)
                    .max(axis=(1, 3))
                )
            elif kind == "global_average":
                x = x.mean(axis=(0, 1))
            elif kind == "flatten":
                x = x.ravel()
            elif kind == "rescale":
                x = x * layer["rate"]
            if layer["activation"] == "relu":
                x = np.maximum(x, 0)
            elif layer["activation"] == "sigmoid":
                x = 1 / (1 + np.exp(-x))
            elif layer["activation"] == "softmax":
                x = np.exp(x) / np.exp(x).sum()
            if kind == until:
                break
        return x

    return forward


def make_employee_scorer(model):
    forward = make_forward_fn(model)

    def score(employee):
        raw = [(employee[feature["name"]], feature) for feature in model["features"]]
        imputed = [
            (f["fill"] if value is None or math.isnan(value) else value, f)
            for value, f in raw
        ]
        return forward(
            np.array([(value - f["centre"]) / f["spread"] for value, f in imputed])
        )[0]

    return score


def nearest_neighbours(points, k):
    """Return each point's k nearest neighbours as (rounded squared distance, index), breaking ties by lowest index."""
    points, neighbours = np.array(points, float), []
    for index, point in enumerate(points):
        distances = ((points - point) ** 2).sum(axis=1).round(6)
        order = [
            other
            for other in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if other != index
        ]
        neighbours.append([(distances[other], other) for other in order[:k]])
    return neighbours
