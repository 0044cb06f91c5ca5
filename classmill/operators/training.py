"""Data-parallel training with local updates, model averaging and outer momentum (Chen and Huo 2016; Wang et al. 2020).

Training rows are partitioned into shards, and each shard is split into one block per *round* of an epoch. In a round,
every task starts from the shared weights and runs mini-batch updates over one block of its shard. The shards' weights
and optimizer states are averaged by tree aggregation, then the learner applies its outer step (`kernels.learners`).
Each epoch reshuffles the block order and the rows within each block, and samples new augmentation parameters. A retried
task repeats the same updates, so at most one block of work is lost.

A round is a single pass that trains any number of networks at once. The first round of an epoch also validates its
starting weights, since every task already has them. As a result, an epoch's metrics are complete one pass later.

The trained weights depend only on the data and settings, not on the cluster or the input partitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from classmill.functions.draws import SEED, uniform, uniform_index
from classmill.kernels.learners import Learner, TrainingRound
from classmill.kernels.updates import (
    COUNTER_VECTOR_SIZE,
    LocalTrainer,
    TrainingState,
    compute_counters_per_network,
)
from classmill.operators.augmentation import draw_parameters
from classmill.operators.inputs import Inputs, Vectors
from classmill.operators.packs import max_block_bytes, pack_blocks, unpack_blocks
from classmill.operators.scoring import MAX_MODEL_BYTES
from classmill.sources.snapshots import Arrays, ArraySnapshotStore
from classmill.tasks import Batches, map_batches, rebatch
from classmill.workspace import materialize, drop_scratch_tables, eager_shuffle_cleanup

# Session config key for the shard count, used when a trainer does not specify one.
SHARDS_SETTING = "spark.classmill.training.shards"
DEFAULT_SHARDS = 8
# Input limits for a single task when merging shard results.
MAX_MERGE_BYTES = 256 << 20
MAX_MERGE_PARTS = 64
# The driver merges results only if they are too small to justify another stage. Otherwise it collects just their sum.
MAX_UNMERGED_BYTES = 512 << 10
# Each round costs a Spark job and a weight sync. At this limit, more rows make rounds longer instead of adding more.
MAX_DEFAULT_ROUNDS = 8
# Filtering the cache for one block scans every shard, so with more rounds the rows are written partitioned by block.
MAX_CACHED_ROUNDS = MAX_DEFAULT_ROUNDS
# A task holds its packed block in memory. Larger blocks stay unpacked and use Spark's sort, which can spill to disk.
MAX_PACKED_BYTES = 64 << 20
VALIDATION_BLOCK = -1
BATCHES_PER_AGGREGATION = 16
PARTIAL_SUMS_SCHEMA = "learner int, tallies binary, state binary"

# A network's training and validation counters, and its weights and moments multiplied by the training row count.
PartialSums = tuple[np.ndarray, np.ndarray]


def checkpoint_folder(out_dir: str | None, name: str = "fit") -> str | None:
    """Return a job's checkpoint directory, or None if `out_dir` is unset, since no later run could find it."""
    return f"{str(out_dir).rstrip('/')}/training_state/{name}" if out_dir else None


class Trainer:
    """Context manager that persists sharded training and validation data and fits learners on it.

    Rows must contain `keys`, `label` and the columns read by `inputs`. Training rows may include a loss `weight`
    and are read through `augmented`, if provided. Validation rows may include a `batch` number identifying
    batches of `batch_size` rows, which enables the `val_batch_f1` metric.

    `shards` is the number of parallel training tasks. It defaults to the session's `SHARDS_SETTING`, or 8; on a
    cluster, set it to the number of cores.

    `rounds` is the number of rounds per epoch. If unset, it is chosen so that a round has at most `local_steps`
    mini-batches per shard. If both are unset, `default_steps` is used and the count is capped at
    `MAX_DEFAULT_ROUNDS`, so the number of Spark jobs does not grow with the table.

    `momentum` caps the momentum of the outer step; 0 gives plain averaging. If a shard would have fewer than
    `min_steps` batches per epoch, the batch size is reduced to reach that many steps. Set `min_steps` to 1 to
    disable this.
    """

    def __init__(
        self,
        train: DataFrame,
        val: DataFrame,
        keys: Sequence[str],
        inputs: Inputs = Vectors(),
        augmented: Inputs | None = None,
        batch_size: int = 32,
        min_steps: int = 24,
        seed: int = SEED,
        shards: int | None = None,
        rounds: int | None = None,
        local_steps: int | None = None,
        momentum: float = 0.8,
        default_steps: int = 64,
    ):
        self.spark = train.sparkSession
        self.keys = list(keys)
        self.seed = seed
        self.momentum = momentum
        self.shards = (
            int(self.spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))
            if shards is None
            else shards
        )
        steps, max_rounds = (
            (default_steps, MAX_DEFAULT_ROUNDS)
            if local_steps is None
            else (local_steps, math.inf)
        )
        if (
            min(
                self.shards,
                batch_size,
                min_steps,
                steps,
                1 if rounds is None else rounds,
            )
            < 1
        ):
            raise ValueError(
                "shards, rounds, steps and the batch size must be positive"
            )
        self.train_rows = train.count()
        self.has_batches = "batch" in val.columns
        rows_per_shard = max(1, self.train_rows / self.shards)
        self.rounds = rounds or min(
            math.ceil(rows_per_shard / (batch_size * steps)), max_rounds
        )
        step_size = (
            min(batch_size, math.ceil(rows_per_shard / min_steps))
            if min_steps > 1
            else batch_size
        )
        self.task = ShardTask(inputs, augmented or inputs, step_size, batch_size, seed)

        weight = col("weight") if "weight" in train.columns else lit(1.0)
        batch = (
            col("batch") if self.has_batches else uniform_index(1 << 40, "batch", *keys)
        )
        columns = [*keys, "label", *inputs.columns]
        block = uniform_index(self.rounds, "block", *keys, seed=seed)
        rows = train.select(
            *columns, weight.cast("float").alias("weight"), lit(None).alias("val_batch")
        )
        rows = rows.withColumn("block", block.cast("int"))
        rows = rows.union(
            val.select(*columns, lit(1.0).cast("float"), batch, lit(VALIDATION_BLOCK))
        )
        if isinstance(inputs, Vectors):
            rows = rows.withColumn(
                inputs.column, col(inputs.column).cast("array<float>")
            )
        shard = pmod(coalesce("val_batch", xxhash64(*keys)), lit(self.shards)).cast(
            "int"
        )
        self._dealt, self._is_cached = (
            rows.withColumn("shard", shard),
            self.rounds <= MAX_CACHED_ROUNDS,
        )

    def __enter__(self) -> Trainer:
        self.packs = None
        if self._is_cached:
            # Sorting by block lets Spark skip the cached batches of other blocks without decoding them.
            self.rows = self._dealt.repartitionById(
                self.shards, "shard"
            ).sortWithinPartitions("block")
            self.packs = self._cached_packs()
            if self.packs is None:
                self.rows.persist()
        else:
            self.rows = materialize(
                self._dealt.hint("rebalance", "block"), partition_by=["block"]
            )
        self.task = replace(self.task, is_packed=self.packs is not None)
        return self

    def __exit__(self, *exc_info: object) -> None:
        drop_scratch_tables((self.packs or self.rows).unpersist())

    def fingerprint(self) -> tuple:
        """Return a fingerprint of the training data, validation data and settings."""
        # Hash in single precision, as used in training: fitted features can differ in their last bits between runs.
        columns = [
            col(name).cast(dtype.replace("double", "float"))
            for name, dtype in self._dealt.dtypes
        ]
        digest = self.rows.agg(
            count("*"), F.sum(xxhash64(*columns).cast("decimal(20,0)"))
        ).first()
        return (
            *digest,
            self.task.step_size,
            self.task.batch_size,
            self.seed,
            self.shards,
            self.rounds,
            self.momentum,
        )

    def passes(self, first_epoch: int, until_epoch: int) -> Iterator[TrainingRound]:
        """Yield every round in the epoch range, followed by a final validation-only pass."""
        for epoch in range(first_epoch, until_epoch + 1 if self.train_rows else 0):
            is_training = epoch < until_epoch
            for index in range(self.rounds if is_training else 1):
                yield TrainingRound(
                    epoch,
                    index,
                    self.rounds,
                    self.shards,
                    self.momentum,
                    is_training,
                    self.has_batches,
                )

    def rows_of(
        self, round_: TrainingRound, validates: bool, packs: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows for one pass, with their `shard`, augmentation parameters and `order` sort key.

        Packed blocks need no sorting, since each stores its rows' sort keys in `orders`. If provided, `packs` is
        read instead of `self.packs` and must be a copy of it with additional columns.
        """
        block = int(
            np.random.default_rng([self.seed, round_.epoch]).permutation(self.rounds)[
                round_.number
            ]
        )
        block_filter = col("block").isin(
            [block] * round_.trains + [VALIDATION_BLOCK] * validates
        )
        epoch = str(round_.epoch)

        def random_sort_key(*keys: Column | str) -> Column:
            return uniform("order", *keys, lit(epoch), seed=self.seed) - 1

        if self.packs:
            order_cols = {
                "orders": transform("keys", lambda key: random_sort_key(key)),
                "order": lit(0),
            }
            return (
                (packs or self.packs)
                .filter(block_filter)
                .withColumns(order_cols)
                .drop("block", "keys")
            )
        # A single numeric key enables radix sort. Training rows get random negative keys, so validation sorts last.
        order = coalesce("val_batch", random_sort_key(*self.keys))
        augment_params = draw_parameters(
            self.task.augmented.steps, [*self.keys, lit(epoch)], self.seed
        )
        return (
            self.rows.filter(block_filter)
            .withColumns({"order": order, **augment_params})
            .drop("block", *self.keys)
        )

    def fit(
        self,
        learners: Sequence[Learner],
        until_epoch: int,
        state_dir: str | None = None,
    ) -> None:
        """Train each learner until it completes `until_epoch` epochs or stops early.

        Learners are broadcast, so this only supports a small number; use `learner_tables` for more.

        If `state_dir` is set, learners are checkpointed after every pass. A later call with the same data, settings and
        initial weights resumes from the checkpoint and produces the same weights; any other call starts from scratch.
        Changes to the steps of `inputs` and `augmented` cannot be detected, so they require a different directory.
        """
        snapshots = (
            self._resume(learners, until_epoch, state_dir) if state_dir else None
        )
        for round_ in self.passes(
            min((learner.epoch for learner in learners), default=until_epoch),
            until_epoch,
        ):
            in_round = [
                learner
                for learner in learners
                if (learner.epoch, learner.round) == (round_.epoch, round_.number)
            ]
            if pending := [
                learner
                for learner in in_round
                if not learner.validated or round_.trains and not learner.stopped
            ]:
                for learner, sums in zip(
                    pending, self._run(pending, round_), strict=True
                ):
                    learner.conclude(round_, *sums)
                if snapshots:
                    snapshots.save(_snapshot(learners))

    def _cached_packs(self) -> DataFrame | None:
        """Pack and cache the shards. Return None for non-vector inputs, single-round epochs or oversized blocks."""
        if self.rounds == 1 or not isinstance(self.task.augmented, Vectors):
            return None
        packs = pack_blocks(self.rows, self.keys).persist()
        if max_block_bytes(packs) <= MAX_PACKED_BYTES:
            return packs
        packs.unpersist()
        return None

    def _resume(
        self, learners: Sequence[Learner], until_epoch: int, state_dir: str
    ) -> ArraySnapshotStore:
        """Open the snapshot store matching this run and restore the learners from its latest snapshot, if any."""
        settings = [learner.settings for learner in learners]
        digest = hashlib.sha256(
            repr((self.fingerprint(), until_epoch, settings)).encode()
        )
        for name, array in _snapshot(learners).items():
            digest.update(name.encode() + array.tobytes())
        snapshots = ArraySnapshotStore(self.spark, f"{state_dir}/{digest.hexdigest()}")
        if snapshots.found:
            for index, learner in enumerate(learners):
                learner.restore(
                    {
                        name: snapshots.found[f"{name}_{index}"]
                        for name in learner.snapshot()
                    }
                )
        return snapshots

    def _run(
        self, learners: Sequence[Learner], round_: TrainingRound
    ) -> list[PartialSums]:
        """Run one pass over the shards, using spare cores to train groups of learners concurrently."""
        states = [learner.progress for learner in learners]
        size = sum(
            state.network.weights.nbytes + state.moments.nbytes for state in states
        )
        if size > MAX_MODEL_BYTES:
            raise ValueError(
                f"{size} bytes of learners are too many to broadcast; train them as a table"
            )
        rows = self.rows_of(
            round_, validates=not all(learner.validated for learner in learners)
        )
        rows = rows if self._is_cached else rows.repartitionById(self.shards, "shard")
        rows = (rows if self.packs else rows.sortWithinPartitions("order")).drop(
            "order", "shard"
        )

        merge_levels = list(_merge_levels(self.shards, size))
        group_size = math.ceil(
            len(states)
            / max(1, self.spark.sparkContext.defaultParallelism // self.shards)
        )
        groups = [
            states[start : start + group_size]
            for start in range(0, len(states), group_size)
        ]
        with (
            nullcontext()
            if self._is_cached and not merge_levels
            else eager_shuffle_cleanup(self.spark)
        ):
            if len(groups) == 1:
                return self._run_group(rows, states, round_, merge_levels)
            with ThreadPoolExecutor(len(groups)) as pool:
                wrap_target = inheritable_thread_target(self.spark)
                futures = [
                    pool.submit(
                        wrap_target(self._run_group), rows, group, round_, merge_levels
                    )
                    for group in groups
                ]
                return [sums for future in futures for sums in future.result()]

    def _run_group(
        self,
        rows: DataFrame,
        states: Sequence[TrainingState],
        round_: TrainingRound,
        merge_levels: Sequence[int],
    ) -> list[PartialSums]:
        task = self.task
        states_bc = self.spark.sparkContext.broadcast(states)

        def run_shard(batches: Batches) -> Batches:
            return _serialize_sums(
                task.run(
                    batches, states_bc.value, round_, TaskContext.get().partitionId()
                )
            )

        try:
            sums_df = map_batches(rows, run_shard, PARTIAL_SUMS_SCHEMA)
            for num_partitions in merge_levels:
                repartitioned_df = sums_df.withColumn(
                    "part", spark_partition_id()
                ).repartitionById(num_partitions, "part")
                sorted_df = repartitioned_df.sortWithinPartitions("part")
                sums_df = map_batches(
                    sorted_df,
                    lambda batches: _serialize_sums(_merge_partial_sums(batches)),
                    PARTIAL_SUMS_SCHEMA,
                )
            # Spark may not schedule any tasks for an empty block.
            return _merge_partial_sums(sums_df.toArrow().to_batches()) or task.run(
                [], states, round_, 0
            )
        finally:
            states_bc.destroy()


@dataclass(frozen=True)
class ShardTask:
    """Trains on one shard in mini-batches of `step_size` rows, then evaluates on the shard's validation rows."""

    inputs: Inputs
    augmented: Inputs
    step_size: int
    batch_size: int
    seed: int
    is_packed: bool = False

    def run(
        self,
        batches: Batches,
        states: Sequence[TrainingState],
        round_: TrainingRound,
        shard: int,
    ) -> list[PartialSums]:
        batches = unpack_blocks(batches) if self.is_packed else batches
        trainers = [
            LocalTrainer(state, [self.seed, round_.epoch, round_.number, shard])
            for state in states
        ]
        counters = np.zeros((len(trainers), 2, COUNTER_VECTOR_SIZE))
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_train_validation(batch)
            if chunk.num_rows and trainers
        )
        for is_validation, group in groupby(
            chunks, key=lambda chunk: chunk["val_batch"].null_count == 0
        ):
            size = self.batch_size if is_validation else self.step_size
            for rows in rebatch(group, BATCHES_PER_AGGREGATION * size):
                labels = rows["label"].to_numpy()
                weights = rows["weight"].to_numpy()
                outputs = (
                    self._predict(trainers, rows)
                    if is_validation
                    else self._learn(trainers, rows)
                )
                counters[:, int(is_validation)] += compute_counters_per_network(
                    outputs, labels, weights, size
                )
        return [
            (counts.ravel(), trainer.state() * np.float32(counts[0, 0]))
            for counts, trainer in zip(counters, trainers)
        ]

    def _learn(
        self, runs: Sequence[LocalTrainer], rows: pa.RecordBatch
    ) -> list[np.ndarray]:
        size = self.step_size
        labels = rows["label"].to_numpy()
        # Blocks end in a partial batch. Divide by the full batch size so its rows are not overweighted.
        weights = rows["weight"].to_numpy() / size
        targets = (
            (labels[start : start + size], weights[start : start + size])
            for start in range(0, len(rows), size)
        )
        steps = (
            (stacks, *target)
            for stacks, target in zip(self.augmented.mini_batches(rows, size), targets)
        )
        if isinstance(self.augmented, Vectors):
            # Vectors fit in memory, so run each network's steps consecutively for CPU cache locality.
            steps = list(steps)
            return [
                np.concatenate([trainer.step(*step) for step in steps])
                for trainer in runs
            ]
        return [
            np.concatenate(outputs)
            for outputs in zip(
                *[[trainer.step(*step) for trainer in runs] for step in steps]
            )
        ]

    def _predict(
        self, runs: Sequence[LocalTrainer], rows: pa.RecordBatch
    ) -> list[np.ndarray]:
        stacks = self.inputs.stacks(rows, np.float32)
        row_indices, *outputs = zip(
            *[
                (indices, *[trainer.predict(x) for trainer in runs])
                for indices, x in stacks
            ]
        )
        sort_indices = np.argsort(np.concatenate(row_indices))
        return [
            np.concatenate(network_outputs)[sort_indices] for network_outputs in outputs
        ]


def _merge_levels(parts: int, size: int) -> Iterator[int]:
    """Yield the task count at each level of a tree aggregation over `parts` results of `size` bytes each."""
    fan_in = max(2, min(MAX_MERGE_PARTS, MAX_MERGE_BYTES // size))
    while parts > max(1, min(fan_in, MAX_UNMERGED_BYTES // size)):
        yield (parts := math.ceil(parts / fan_in))


def _snapshot(learners: Sequence[Learner]) -> Arrays:
    return {
        f"{name}_{index}": array
        for index, learner in enumerate(learners)
        for name, array in learner.snapshot().items()
    }


def _split_train_validation(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch into training and validation rows. It must be sorted with the training rows first."""
    num_train_rows = batch["val_batch"].null_count
    return batch[:num_train_rows], batch[num_train_rows:]


def _serialize_sums(sums: Sequence[PartialSums]) -> Batches:
    for index, (counters, state) in enumerate(sums):
        yield pa.record_batch(
            {
                "learner": pa.array([index], pa.int32()),
                "tallies": [counters.tobytes()],
                "state": [state.tobytes()],
            }
        )


def _merge_partial_sums(batches: Batches) -> list[PartialSums]:
    sums: dict[int, tuple] = {}
    for batch in batches:
        for index, counters, state in zip(
            batch["learner"].to_pylist(), batch["tallies"], batch["state"]
        ):
            partial = np.frombuffer(counters.as_buffer(), np.float64), np.frombuffer(
                state.as_buffer(), np.float32
            )
            sums[index] = tuple(map(np.add, sums.get(index, (0, 0)), partial))
    return [sums[index] for index in sorted(sums)]
