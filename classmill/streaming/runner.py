"""Runner for checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from classmill.streaming.lease import lease
from classmill.workspace import scratch_scope

FILES_PER_BATCH = 1000

# Duplicates can arrive arbitrarily late, so deduplication state never expires. Store it on disk, not on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run `stream` through `write_batch` until all available data is processed, or at the trigger interval `every`.

    Spark replays the last batch after a failure, so `write_batch` must be idempotent. The run
    holds a lease on `out_dir`, so concurrent runs from any session or machine are rejected. If
    the lease is lost, the query stops, no further batch starts, and `LeaseLost` is raised.
    Scratch tables created during a batch are dropped when it ends.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.queryName(f"classmill {out_dir}")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with lease(stream.sparkSession, f"{out_dir}/lease") as active_lease:

        def write_with_lease(batch: DataFrame, batch_id: int) -> None:
            active_lease.check()
            with scratch_scope():
                write_batch(batch, batch_id)

        query = _start_query(
            writer.foreachBatch(write_with_lease), stream.sparkSession.conf
        )
        try:
            while not (active_lease.lost.is_set() or query.awaitTermination(1)):
                continue
        finally:
            query.stop()
            if active_lease.lost.is_set():
                active_lease.check()


def _start_query(writer: DataStreamWriter, conf: RuntimeConfig) -> StreamingQuery:
    """Start a query, applying the `STATE_STORE_CONF` defaults for any keys the session has not set."""
    unset_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONF[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
