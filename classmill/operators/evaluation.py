"""Evaluate multiple network checkpoints, such as one per epoch, in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.kernels.network import Network
from classmill.kernels.updates import (
    COUNTER_VECTOR_SIZE,
    metrics_from_counters,
    tally,
    l2_penalty,
)
from classmill.operators.sampling import assign_batches
from classmill.operators.scoring import broadcast_model
from classmill.tasks import (
    Batches,
    map_batches,
    rebatch,
    compute_partition_count,
    to_matrix,
)

BATCHES_PER_AGGREGATION = 16


def measure_networks(
    df: DataFrame, networks: Sequence[Network], order_by: Sequence[str], batch_size: int
) -> list[dict[str, float]]:
    """Return each network's row count (`cases`), L2 `penalty` and training metrics on `features` and `label`.

    The networks run in double precision, without dropout or class weights. Rows are batched in `order_by` order.
    """
    broadcast_networks = broadcast_model(df.sparkSession, list(networks))

    def evaluate_partition(batches: Batches) -> Batches:
        networks_f64 = [
            Network(network.layers, network.weights.astype(np.float64))
            for network in broadcast_networks.value
        ]
        sums = np.zeros((len(networks_f64), COUNTER_VECTOR_SIZE))
        for chunk in rebatch(batches, BATCHES_PER_AGGREGATION * batch_size):
            features, labels = to_matrix(chunk["features"]), chunk["label"].to_numpy()
            sums += [
                tally(
                    network.forward(features), labels, np.ones(len(chunk)), batch_size
                )
                for network in networks_f64
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    batched_df = assign_batches(df, order_by, batch_size).select(
        "batch", "features", "label"
    )
    sorted_df = batched_df.repartition(
        compute_partition_count(df), "batch"
    ).sortWithinPartitions("batch")
    totals = (
        map_batches(sorted_df, evaluate_partition, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    sums = np.bincount(
        *[column.to_numpy() for column in totals.columns],
        minlength=len(networks) * COUNTER_VECTOR_SIZE,
    )
    return [
        {
            "cases": int(counters[0]),
            "penalty": l2_penalty(network),
            **metrics_from_counters(counters, network, with_batches=True),
        }
        for counters, network in zip(sums.reshape(-1, COUNTER_VECTOR_SIZE), networks)
    ]
