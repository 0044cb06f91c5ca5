"""Deterministic, exact-size splits, samples and shuffles that depend only on the row keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from classmill.functions.draws import SEED, shuffle_key
from classmill.functions.numeric import integer_divide
from classmill.operators.ordering import running_totals, with_row_number
from classmill.operators.relational import salted_left_join, evaluate_once, head
from classmill.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

DIGITS_PER_PASS = 3
BUCKETS = 16**DIGITS_PER_PASS
MAX_CLASSES = 256


@dataclass(frozen=True)
class _SplitBoundary:
    """The end of a split within a class: row `place` (1-based) of the `size` rows with shuffle key prefix `prefix`."""

    split_name: str
    label: object
    prefix: str
    place: int
    size: int

    def narrowed(self, buckets: Mapping[tuple, int]) -> _SplitBoundary:
        rank = self.place
        child_prefixes = [
            prefix
            for label, prefix in buckets
            if label == self.label and prefix.startswith(self.prefix)
        ]
        for prefix in sorted(child_prefixes):
            size = buckets[self.label, prefix]
            if rank <= size:
                return _SplitBoundary(self.split_name, self.label, prefix, rank, size)
            rank -= size
        raise ValueError("the table changed while it was being split")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str | Sequence[str],
    test: float = 0.2,
    val: float = 0.1,
    seed: int = SEED,
    few_classes: bool = False,
) -> DataFrame:
    """Add `split_name`: ceil(test*n) rows are 'test', ceil(val*rest) are 'val' and the others 'train'.

    Each distinct value of the `label` column or columns is a class, including null, with no limit on cardinality. Both
    split sizes are allocated across classes by largest remainder, with ties going to the smaller label. Within a class,
    rows are assigned in shuffle-key order. `key` must be unique, and `df` should be cheap to scan.

    `few_classes` requires one non-null label column with at most 256 values. It gives the same split without sorting
    or shuffling the rows: a few counting passes narrow down the cutoff key of each split.
    """
    keyed = evaluate_once(df, {"_draw": shuffle_key("split", key, seed)})
    sort_key = col("_draw")
    if not few_classes:
        with_class = keyed.withColumn("_class", struct(label))
        return _split_by_quotas(with_class, key, {"test": test, "val": val}).select(
            *df.columns, "split_name"
        )
    keys_df = keyed.select(
        col(label).alias("label"), sort_key.alias("draw"), col(key).alias("key")
    )
    split_name = lit("train")
    for boundary, cutoff in reversed(
        _find_split_cutoffs(keys_df, {"test": test, "val": val}).items()
    ):
        within_cutoff = (sort_key < cutoff.draw) | (
            (sort_key == cutoff.draw) & (col(key) <= cutoff.key)
        )
        split_name = when(
            (col(label) == boundary.label) & within_cutoff, boundary.split_name
        ).otherwise(split_name)
    return keyed.withColumn("split_name", split_name).drop("_draw")


def positional_split(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.85
) -> DataFrame:
    """Add a 1-based `position` and `split_name`: the first floor(train_fraction*n) rows are 'train', the rest 'val'."""
    fraction = Fraction(str(train_fraction))
    train_size = integer_divide(
        col("group_size") * fraction.numerator, fraction.denominator
    )
    split_name = when(col("position") <= train_size, "train").otherwise("val")
    return (
        with_row_number(df, order_by)
        .withColumn("split_name", split_name)
        .drop("group_size")
    )


def in_split(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows whose `split_name` is in `names`."""
    return df.filter(col("split_name").isin(*names))


def sample_n(
    df: DataFrame, key: str, n: int = 5000, seed: int = SEED, rows: int | None = None
) -> DataFrame:
    """Return up to `n` rows with the smallest shuffle keys. Pass the row count as `rows` to skip counting `df`.

    Taking the top `n` from every task would send too much data to the task that merges them. The keys are
    uniform, so rows are prefiltered to a key range holding about 2n, which is widened if it holds too few.
    """
    sort_key = shuffle_key("sample", key, seed)
    fraction = (2 * n + 100) / max(rows or df.count(), 1)
    while fraction < 1:
        candidates = materialize(df.filter(sort_key < f"{int(fraction * 16**16):016x}"))
        if candidates.count() >= n:
            return head(candidates, n, [sort_key, key])
        fraction *= 4
    return head(df, n, [sort_key, key])


def shuffle_epochs(df: DataFrame, key: str, epochs: int, seed: int = SEED) -> DataFrame:
    """Repeat the rows for each `epoch`, with a `shuffle_key` that gives every epoch its own order."""
    repeated = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    return repeated.withColumn("shuffle_key", shuffle_key(col("epoch"), key, seed))


def assign_batches(
    df: DataFrame, order_by: Sequence[str], size: int = 32, by: Sequence[str] = ()
) -> DataFrame:
    """Split each group into consecutive batches, adding 0-based `position` and `batch` columns and `batch_size`."""
    numbered = with_row_number(df, order_by, by).withColumn(
        "position", col("position") - 1
    )
    batch = integer_divide(col("position"), size)
    batch_size = least(lit(size), col("group_size") - batch * size).cast("int")
    return numbered.withColumns({"batch": batch, "batch_size": batch_size}).drop(
        "group_size"
    )


def apportion(places: int, sizes: Mapping) -> dict:
    """Allocate `places` in proportion to `sizes` by the largest remainder method. Ties go to the smaller key."""
    total = sum(sizes.values()) or 1
    shares = {name: places * size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(places * sizes[name] % total), name)
    )
    for name in by_remainder[: places - sum(shares.values())]:
        shares[name] += 1
    return shares


def apportion_table(
    sizes: DataFrame, size: Column, places: int, total: int, order: Sequence[str]
) -> DataFrame:
    """Add `share` using a distributed version of `apportion`. `size` must sum to `total`; `order` breaks ties."""
    product = size.cast("decimal(18,0)") * lit(places).cast("decimal(18,0)")
    quotas = sizes.withColumns(
        {
            "_floor": integer_divide(product, total or 1),
            "_remainder": product % (total or 1),
        }
    )
    ranked = running_totals(
        quotas,
        [],
        [desc("_remainder"), *order],
        {"turn": lit(1), "floors": col("_floor")},
    )
    rounds_up = col("turn_through") <= places - col("floors_total")
    return ranked.select(
        *sizes.columns, (col("_floor") + rounds_up.cast("long")).alias("share")
    )


def _split_by_quotas(
    rows: DataFrame, key: str, shares: Mapping[str, float]
) -> DataFrame:
    """Assign splits by comparing each row's rank within its `_class` to a table of split end positions."""
    class_sizes = rows.groupBy("_class").agg(
        count("*").alias("_size"), lit(0).cast("long").alias("_taken")
    )
    quotas, remaining = materialize_with_metrics(
        class_sizes, zeroifnull(F.sum("_size"))
    )
    for name, fraction in shares.items():
        size = math.ceil(Fraction(str(fraction)) * remaining)
        allocated = apportion_table(
            quotas, col("_size") - col("_taken"), size, remaining, ["_class"]
        )
        ends = dict.fromkeys(["_taken", f"_{name}_end"], col("_taken") + col("share"))
        previous = quotas
        quotas = materialize(allocated.withColumns(ends).drop("share"))
        remaining = remaining - size
        drop_scratch_tables(previous)
    split_name = coalesce(
        *[when(col("_rank_through") <= col(f"_{name}_end"), name) for name in shares]
    )
    ranked = running_totals(rows, ["_class"], ["_draw", key], {"_rank": lit(1)})
    with_quotas = salted_left_join(ranked, quotas, "_class", [key], counted_on=rows)
    return with_quotas.withColumn("split_name", coalesce(split_name, lit("train")))


def _find_split_cutoffs(keys_df: DataFrame, shares: Mapping[str, float]) -> dict:
    """Return the last row of each held-out split in each class, in the order the splits are assigned."""
    buckets = _bucket_sizes(keys_df, DIGITS_PER_PASS)
    class_sizes = Counter()
    for (label, _), size in buckets.items():
        class_sizes[label] += size

    boundaries, remaining = [], dict(class_sizes)
    for split_name, fraction in shares.items():
        split_size = math.ceil(Fraction(str(fraction)) * sum(remaining.values()))
        for label, quota in apportion(split_size, remaining).items():
            remaining[label] -= quota
            if quota:
                size = class_sizes[label]
                boundaries.append(
                    _SplitBoundary(
                        split_name, label, "", size - remaining[label], size
                    ).narrowed(buckets)
                )
    if not boundaries:
        return {}

    while max(boundary.size for boundary in boundaries) > BUCKETS:
        digits = len(boundaries[0].prefix) + DIGITS_PER_PASS
        if digits > 32:
            raise ValueError("the split key is not unique")
        buckets = _bucket_sizes(
            keys_df.filter(_in_boundary_buckets(boundaries)), digits
        )
        boundaries = [boundary.narrowed(buckets) for boundary in boundaries]

    candidates = sorted(keys_df.filter(_in_boundary_buckets(boundaries)).collect())
    return {
        b: [
            row
            for row in candidates
            if row.label == b.label and row.draw.startswith(b.prefix)
        ][b.place - 1]
        for b in boundaries
    }


def _bucket_sizes(keys_df: DataFrame, digits: int) -> dict[tuple, int]:
    limit = 2 * MAX_CLASSES * BUCKETS
    rows = (
        keys_df.groupBy("label", substring("draw", 1, digits))
        .count()
        .limit(limit + 1)
        .collect()
    )
    if len({label for label, _, _ in rows}) > MAX_CLASSES:
        raise ValueError(
            f"few_classes promised at most {MAX_CLASSES} classes; leave it out"
        )
    return {(label, prefix): size for label, prefix, size in rows}


def _in_boundary_buckets(boundaries: Sequence[_SplitBoundary]) -> Column:
    return reduce(
        or_,
        [
            (col("label") == b.label) & col("draw").startswith(b.prefix)
            for b in boundaries
        ],
    )
