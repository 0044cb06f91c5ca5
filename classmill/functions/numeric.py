"""Numeric column expressions with consistent handling of missing values and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    nanvl,
    skewness,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

ZERO_TOLERANCE = 1e-9


def present(value: Column | str) -> Column:
    """Cast `value` to double and replace NaN with null."""
    value = col(value) if isinstance(value, str) else value
    return nanvl(value.cast("double"), lit(None))


def number(value: float | None) -> Column:
    """Return a double literal that keeps its type even when null."""
    return lit(value).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", numerator, lit(denominator))


def ceil_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide positive integers, rounding up."""
    return integer_divide(numerator.cast("long") + denominator - 1, denominator)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip `value` to [low, high]. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_negligible(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks for more than one distinct non-null value.

    The check is exact, whereas a variance can be nonzero from rounding error alone.
    """
    return ~F.min(value).eqNullSafe(F.max(value))


def sample_skew(value: Column) -> Column:
    """Return an aggregate for bias-corrected skewness: null for fewer than three values, 0 for a constant column."""
    count = F.count(value).cast("double")
    adjusted_skew = skewness(value) * sqrt(count * (count - 1)) / (count - 2)
    return when(
        count >= 3, when(has_multiple_values(value), adjusted_skew).otherwise(0.0)
    )


def is_complete(vector: Column) -> Column:
    """Check that a numeric array is non-null and contains no null or NaN elements."""
    # array_contains returns true if it finds NaN, and null if it finds none but the array contains a null.
    return array_contains(vector, float("nan")).eqNullSafe(False)


def vector_hash(vector: Column | str) -> Column:
    """Hash a vector to a 128-bit grouping or join key, since grouping and joining on float arrays is slow."""
    return concat_ws(":", *[F.hex(xxhash64(lit(salt), vector)) for salt in (1, 2)])


def is_finite(vector: Column) -> Column:
    """Check that an array is non-empty and contains only finite numbers."""
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return is_complete(vector) & is_bounded.eqNullSafe(True)
