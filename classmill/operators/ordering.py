"""Ranks and running sums over groups of any size.

A plain window sends a whole group to one task. Here the rows are first split into range partitions of
about equal size; windows run within a partition, and only the subtotals of groups that span a partition
boundary are exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from classmill.functions.numeric import integer_divide
from classmill.operators.relational import attach
from classmill.tasks import compute_partition_count
from classmill.workspace import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each amount, add its inclusive running sum `<name>_through` and its group total `<name>_total`.

    Sums are computed per `by` group, or over the whole table if `by` is empty. `order` must be unique
    within each group.
    """
    partitioned = df.repartitionByRange(*by, *order)
    partitioned = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_whole": lit(True)})
    )
    group_keys = list(by) or ["_whole"]
    segment_keys = [*group_keys, "_range"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spanning_totals = (
        partitioned.groupBy(*segment_keys)
        .agg(*[F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()])
        .select(
            *segment_keys,
            count("*").over(group_window).alias("_pieces"),
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ],
            *[
                F.sum(f"_{name}").over(group_window).alias(f"_{name}_total")
                for name in amounts
            ],
        )
        .filter(col("_pieces") > 1)
    )

    segment_window = Window.partitionBy(*segment_keys).orderBy(*order)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = []
    for name, amount in amounts.items():
        running_sum = coalesce(f"_{name}_before", lit(0)) + F.sum(amount).over(
            running_window
        )
        total = coalesce(f"_{name}_total", F.sum(amount).over(total_window))
        sum_cols += [running_sum.alias(f"{name}_through"), total.alias(f"{name}_total")]
    repartitioned = partitioned.repartitionById(compute_partition_count(df), "_range")
    # Safe to broadcast: at most one group spans each boundary, so there are fewer than two rows per partition.
    return attach(
        repartitioned, broadcast(spanning_totals), segment_keys, "left"
    ).select(*df.columns, *sum_cols)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`."""
    numbered = running_totals(df, by, order, {"rows": lit(1)})
    return numbered.withColumnsRenamed(
        {"rows_through": "position", "rows_total": "group_size"}
    )


def cumulative_allocation(amount: str, quota: Column) -> tuple[Column, Column]:
    """Return how much of `quota` is allocated before and through each row, in proportion to a running total."""

    def allocate(running_sum: Column) -> Column:
        total = greatest(f"{amount}_total", lit(1))
        return integer_divide(
            running_sum.cast("decimal(18,0)") * quota.cast("decimal(18,0)"), total
        )

    inclusive_sum = col(f"{amount}_through")
    return allocate(inclusive_sum - col(amount)), allocate(inclusive_sum)


def max_row_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the greatest `rank` per key, using partial aggregation. Null ranks are ignored."""
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(max_by(struct(*value_cols), rank).alias("_row"))
    return (
        max_rows.filter(col("_row").isNotNull())
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
