"""Convert table rows into network inputs for both training and scoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from classmill.operators.images import PICTURE_COLUMNS, PictureStep, read_pictures
from classmill.tasks import rebatch, to_matrix

VECTORS_PER_STACK = 1024
VALUES_PER_STACK = 1 << 16

# Row indices within a batch, and those rows' inputs stacked into one array.
Stack = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """Precomputed feature vectors read from an array column."""

    column: str = "features"
    steps = ()

    @property
    def columns(self) -> list[str]:
        return [self.column]

    def stacks(self, batch: pa.RecordBatch, dtype: type) -> Iterator[Stack]:
        row_indices = np.flatnonzero(batch[self.column].is_valid())
        matrix = (
            to_matrix(batch[self.column].drop_null(), dtype)
            if len(row_indices)
            else None
        )
        for start in range(0, len(row_indices), VECTORS_PER_STACK):
            yield row_indices[start : start + VECTORS_PER_STACK], matrix[
                start : start + VECTORS_PER_STACK
            ]

    def mini_batches(
        self, batch: pa.RecordBatch, batch_size: int
    ) -> Iterator[list[Stack]]:
        matrix = to_matrix(batch[self.column], np.float32)
        return (
            [(np.arange(len(chunk)), chunk)]
            for chunk in np.split(matrix, range(batch_size, len(matrix), batch_size))
        )


@dataclass(frozen=True)
class Pictures:
    """Image inputs, preprocessed by `steps` in the task that consumes them. Images may differ in size."""

    steps: Sequence[PictureStep] = ()
    columns = PICTURE_COLUMNS

    def stacks(self, batch: pa.RecordBatch, dtype: type) -> Iterator[Stack]:
        """Yield stacks of same-shape images, capping the stack size to limit activation memory."""
        buffers: dict[tuple, dict[int, np.ndarray]] = {}

        def flush_buffer(shape: tuple) -> Stack:
            images = buffers.pop(shape)
            return np.array(list(images)), np.array(list(images.values()), dtype)

        for row_index, image in enumerate(read_pictures(batch, self.steps)):
            if image is not None:
                buffers.setdefault(image.shape, {})[row_index] = image
                if len(buffers[image.shape]) * image.size >= VALUES_PER_STACK:
                    yield flush_buffer(image.shape)
        yield from map(flush_buffer, list(buffers))

    def mini_batches(
        self, batch: pa.RecordBatch, batch_size: int
    ) -> Iterator[list[Stack]]:
        return (
            list(self.stacks(chunk, np.float32))
            for chunk in rebatch([batch], batch_size)
        )


Inputs = Vectors | Pictures
