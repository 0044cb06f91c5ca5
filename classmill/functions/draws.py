"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike `rand`, they do not depend on partitioning or row order, so they are reproducible across task retries
and across jobs. `salt` keeps values generated for different purposes independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)

SEED = 42


def shuffle_key(salt: Column | str, key: Column | str, seed: int = SEED) -> Column:
    """Return the hex MD5 of 'seed:salt:key'. Sorting by it gives a random order that other tools can reproduce."""
    return md5(concat_ws(":", lit(str(seed)), lit(salt), key))


def uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys, lit(f"{seed}:{salt}")), 11) / float(2**53)


def uniform_index(
    size: Column | int, salt: str, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return floor(uniform(salt, *keys, seed=seed) * size)
