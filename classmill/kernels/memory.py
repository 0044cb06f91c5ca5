"""Cache-line-aligned arrays. SIMD instructions that cross a cache line boundary take about twice as long."""

from __future__ import annotations

import math

import numpy as np
from numpy.typing import DTypeLike

CACHE_LINE_BYTES = 64


def aligned_empty(shape: tuple[int, ...], dtype: DTypeLike = np.float64) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array."""
    buffer = np.empty(
        math.prod(shape) * np.dtype(dtype).itemsize + CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)
