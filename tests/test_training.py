import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext, TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from classmill.kernels.learners import (
    Learner,
    TrainingRound,
    RecordingLearner,
    EarlyStopping,
)
from classmill.kernels.updates import COUNTER_VECTOR_SIZE, LocalTrainer
from classmill.operators import training
from classmill.operators.binary_metrics import (
    batch_mean_f1,
    binary_losses,
    binary_metrics,
    pr_auc_binned,
)
from classmill.operators.inputs import Vectors
from classmill.operators.networks import binary_perceptron, new_network
from classmill.operators.sampling import assign_batches
from classmill.operators.scoring import predict_score
from classmill.operators.training import Trainer
from tests.support import create_df, rows, collect_tuples

LAYERS = binary_perceptron(2, [(8, 0.0, 0.1)])


def examples(spark, num_rows, seed):
    points = np.random.default_rng(seed).normal(size=(num_rows, 2))
    records = [
        (index, int(x + y > 0.5), [x, y])
        for index, (x, y) in enumerate(points.tolist())
    ]
    return create_df(spark, records, "id long, label int, features array<double>")


@pytest.fixture(scope="module")
def train(spark):
    return examples(spark, 1000, 0)


@pytest.fixture(scope="module")
def val(spark):
    return assign_batches(examples(spark, 300, 1), ["id"], 32)


def fit_learner(train, val, epochs, **options):
    learner = Learner(new_network(LAYERS), **options)
    with Trainer(train, val, ["id"], min_steps=4) as trainer:
        trainer.fit([learner], epochs)
    return learner


def test_averaging_one_step_per_shard_matches_weighted_gradient_step(spark):
    records = [(index, 1, [1.0], 3.0) for index in range(400)]
    df = create_df(
        spark, records, "id long, label int, features array<double>, weight double"
    )
    learner = Learner(new_network(binary_perceptron(1, [])), "sgd", 0.1)
    learner.trained.weights[:] = 0
    with Trainer(
        df, df.limit(0), ["id"], batch_size=400, min_steps=1, shards=2
    ) as trainer:
        trainer.fit([learner], 1)
    np.testing.assert_allclose(
        learner.trained.weights, [0.1 * 3 * 0.5 / trainer.shards] * 2, rtol=0.02
    )
    zero_metrics = dict.fromkeys(["accuracy", "precision", "recall", "f1"], 0)
    assert learner.history == [
        {"epoch": 0, "loss": pytest.approx(3 * np.log(2)), **zero_metrics, "pr_area": 1}
    ]


def test_outer_momentum_accumulates_and_resets_when_update_reverses():
    learner = Learner(new_network(binary_perceptron(1, [])))
    counters = np.eye(1, 2 * COUNTER_VECTOR_SIZE)[0]
    updates = []
    for round_number, delta in enumerate([1, 1, 1, -1]):
        before = learner.progress.network.weights
        state = np.concatenate([before + delta, np.zeros(4)], dtype=np.float32)
        learner.conclude(
            TrainingRound(0, round_number, 9, 1, 0.6, True, False), counters, state
        )
        updates.append((learner.progress.network.weights - before)[0])
    assert updates == pytest.approx([1, 1 + 0.5 * 1.5, 1 + 0.6 * (1 + 0.6 * 1.5), -1])


@pytest.mark.parametrize(
    "shards, rounds, count", [(8, 3, 1000), (64, 2, 1000), (2, 9, 4)]
)
def test_trains_on_every_row_exactly_once_per_epoch(spark, shards, rounds, count):
    # With model weights fixed at 0, the loss is ln 2 times the mean sample weight, so missing or duplicate rows change it.
    df = spark.range(count).selectExpr(
        "id", "1 AS label", "array(1d) AS features", "sqrt(id + 2) AS weight"
    )
    learner = Learner(new_network(binary_perceptron(1, [])), "sgd", 0.0)
    learner.trained.weights[:] = 0
    with Trainer(df, df.limit(0), ["id"], shards=shards, rounds=rounds) as trainer:
        trainer.fit([learner], 2)
    expected = np.log(2) * np.sqrt(np.arange(count) + 2).mean()
    assert learner.rows_learned == [count] * 2
    assert [epoch["loss"] for epoch in learner.history] == pytest.approx(
        [expected] * 2, rel=2e-7
    )


def test_shard_count_is_configurable_and_round_count_bounds_local_steps(spark):
    def get_shards_and_rounds(session, num_rows):
        df = session.range(num_rows).selectExpr(
            "id", "1 AS label", "array(1d) AS features"
        )
        trainer = Trainer(df, df, ["id"], batch_size=10, local_steps=100)
        return trainer.shards, trainer.rounds

    (configured_session := spark.newSession()).conf.set(training.SHARDS_SETTING, "500")
    assert [
        get_shards_and_rounds(spark, 10),
        get_shards_and_rounds(spark, 8_000_000),
        get_shards_and_rounds(configured_session, 8_000_000),
    ] == [(8, 1), (8, 1000), (500, 16)]


def test_pass_count_is_capped_for_large_tables_without_skipping_rows(spark):
    def make_trainer(num_rows):
        df = spark.range(num_rows).selectExpr(
            "id", "1 AS label", "array(1d) AS features"
        )
        return Trainer(df, df.limit(0), ["id"], shards=2)

    assert [
        len(list(make_trainer(num_rows).passes(0, 2)))
        for num_rows in (10_000, 60_000, 6_000_000)
    ] == [7, 17, 17]
    with make_trainer(60_000) as trainer:
        trainer.fit([learner := Learner(new_network(binary_perceptron(1, [])))], 1)
    assert learner.rows_learned == [60_000] and learner.progress.steps >= 60_000 / (
        2 * 32
    )


def test_cached_rows_are_sorted_by_shard_and_block_with_float32_features(train, val):
    with Trainer(train, val, ["id"], shards=2, rounds=4) as trainer:
        block_keys = collect_tuples(trainer.rows.select("shard", "block"))
        assert dict(trainer.rows.dtypes)["features"] == "array<float>"
    assert block_keys == sorted(block_keys) and len(block_keys) == 1300


def test_on_disk_and_cached_blocks_produce_same_weights(train, val, monkeypatch):
    def fit_and_snapshot(max_cached_rounds):
        monkeypatch.setattr(training, "MAX_CACHED_ROUNDS", max_cached_rounds)
        with Trainer(train, val, ["id"], shards=3, rounds=3) as trainer:
            trainer.fit([learner := Learner(new_network(LAYERS))], 1)
        return learner.snapshot()

    np.testing.assert_equal(fit_and_snapshot(2), fit_and_snapshot(3))


def test_validation_metrics_match_evaluation_operators(train, val):
    learner = fit_learner(train, val, 5, learning_rate=0.05)
    scored_df = predict_score(val.select("id", "label", "features"), learner.trained)
    last_epoch = learner.history[-1]
    metric_dfs = (
        binary_metrics(scored_df, []),
        binary_losses(scored_df, []),
        batch_mean_f1(scored_df, [], ["id"], 32),
    )
    expected = {
        name: value
        for metric_df in metric_dfs
        for name, value in rows(metric_df)[0].items()
    }
    for name in ("accuracy", "precision", "recall", "f1", "batch_f1"):
        assert last_epoch[f"val_{name}"] == pytest.approx(expected[name])
    assert last_epoch["val_loss"] == pytest.approx(expected["cross_entropy"], rel=1e-4)
    assert last_epoch["val_pr_area"] == pytest.approx(
        pr_auc_binned(scored_df, []).first().pr_area, rel=1e-4
    )
    assert last_epoch["epoch"] == 4 and last_epoch["val_accuracy"] > 0.9


def test_weights_do_not_depend_on_row_order_or_merge_depth(train, val, monkeypatch):
    flat_merged = fit_learner(train, val, 2)
    monkeypatch.setattr(training, "MAX_MERGE_PARTS", 2)
    tree_merged = fit_learner(
        train.repartition(3).sortWithinPartitions(desc("id")), val, 2
    )
    np.testing.assert_allclose(
        tree_merged.trained.weights, flat_merged.trained.weights, atol=1e-6
    )


def test_large_network_is_merged_before_collect_without_changing_weights(
    train, val, monkeypatch
):
    original_to_arrow = type(train).toArrow
    collected_row_counts = []

    def spy_to_arrow(df):
        collected_row_counts.append(len(table := original_to_arrow(df)))
        return table

    def fit_weights():
        with Trainer(train, val, ["id"], min_steps=4) as trainer:
            trainer.fit(
                [
                    learner := Learner(
                        new_network(binary_perceptron(2, [(128, 0.0, 0.1)] * 2))
                    )
                ],
                1,
            )
        return learner.trained.weights

    monkeypatch.setattr(type(train), "toArrow", spy_to_arrow)
    merged_weights = fit_weights()
    assert collected_row_counts == [1, 1]
    monkeypatch.setattr(training, "MAX_UNMERGED_BYTES", 1 << 30)
    np.testing.assert_array_equal(merged_weights, fit_weights())
    assert collected_row_counts == [1, 1, 8, 8]


def test_weights_do_not_depend_on_core_count(train, val, monkeypatch):
    def fit_weights(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        learners = [
            Learner(new_network(LAYERS), learning_rate=rate)
            for rate in (0.1, 0.01, 0.001)
        ]
        with Trainer(train, val, ["id"], min_steps=4) as trainer:
            trainer.fit(learners, 2)
        return [learner.trained.weights for learner in learners]

    np.testing.assert_array_equal(fit_weights(2), fit_weights(64))


def test_task_retries_produce_same_weights(train, val):
    class FailOnceVectors(Vectors):
        def mini_batches(self, batch, size):
            for mini_batch in Vectors.mini_batches(self, batch, size):
                yield mini_batch
                if TaskContext.get().attemptNumber() == 0:
                    raise InterruptedError

    retried_learner = Learner(new_network(LAYERS))
    with Trainer(train, val, ["id"], FailOnceVectors(), min_steps=4) as trainer:
        trainer.fit([retried_learner], 1)
    np.testing.assert_array_equal(
        retried_learner.trained.weights, fit_learner(train, val, 1).trained.weights
    )


def test_interrupted_training_resumes_from_last_valid_snapshot(
    train, val, tmp_path, monkeypatch
):
    original_run, attempted_passes = Trainer._run, []

    def run_with_one_failure(trainer, learners, training_round):
        attempted_passes.append(3 * training_round.epoch + training_round.number)
        if attempted_passes == [0, 1, 2, 3, 4, 5]:
            raise InterruptedError
        return original_run(trainer, learners, training_round)

    def fit(state_dir):
        learner = RecordingLearner(
            new_network(LAYERS),
            learning_rate=0.05,
            watch=EarlyStopping("val_loss", True),
        )
        trainer.fit([learner], 4, state_dir)
        return learner

    with Trainer(train, val, ["id"], shards=2, rounds=3) as trainer:
        baseline = fit(None)
        monkeypatch.setattr(Trainer, "_run", run_with_one_failure)
        with pytest.raises(InterruptedError):
            fit(str(tmp_path))
        # Simulate a partial write by truncating the latest snapshot.
        [latest_snapshot] = tmp_path.glob("*/snapshot-1.npz")
        latest_snapshot.write_bytes(latest_snapshot.read_bytes()[:500])
        resumed = fit(str(tmp_path))
        rerun = fit(str(tmp_path))
    assert (
        attempted_passes == [*range(6), *range(4, 13)]
        and baseline.best_metrics["epoch"] < 3
    )
    for learner in (resumed, rerun):
        np.testing.assert_equal(learner.snapshot(), baseline.snapshot())


def test_snapshots_are_not_reused_when_data_or_config_changes(train, val, tmp_path):
    def fit_weights(df, learning_rate, epochs):
        learner = Learner(new_network(LAYERS), learning_rate=learning_rate)
        with Trainer(df, val, ["id"], shards=2) as trainer:
            trainer.fit([learner], epochs, str(tmp_path))
        return learner.trained.weights.tobytes()

    configs = [
        (train, 0.1, 2),
        (train, 0.1, 1),
        (train, 0.2, 1),
        (train.filter("id > 0"), 0.1, 1),
    ]
    assert len({fit_weights(*config) for config in configs}) == len(configs)


def test_frozen_layer_weights_are_unchanged(train, val):
    before = new_network(LAYERS)
    after = fit_learner(train, val, 1, frozen_layers=1).trained
    assert [
        np.array_equal(a[0], b[0])
        for a, b in zip(before.tensors[::2], after.tensors[::2])
    ] == [True, False]


def test_early_stopping_respects_patience_and_restores_best_weights(train, val):
    flipped_val_df = val.withColumn("label", 1 - col("label"))
    learner = fit_learner(
        train,
        flipped_val_df,
        30,
        learning_rate=0.05,
        watch=EarlyStopping("val_loss", patience=2),
    )
    assert learner.stopped and [epoch["epoch"] for epoch in learner.history] == [
        0,
        1,
        2,
    ]
    after_one_epoch = fit_learner(train, flipped_val_df, 1, learning_rate=0.05)
    np.testing.assert_array_equal(
        learner.trained.weights, after_one_epoch.trained.weights
    )


def test_networks_sharing_a_task_train_sequentially_and_match_separate_runs(
    monkeypatch,
):
    points = np.random.default_rng(0).normal(size=(100, 2))
    task = training.ShardTask(Vectors(), Vectors(), 32, 32, 0)
    columns = {
        "label": np.arange(100) % 2,
        "features": points.tolist(),
        "weight": np.ones(100, np.float32),
    }
    batch = pa.record_batch(columns | {"val_batch": pa.nulls(100)})
    training_round = TrainingRound(0, 0, 1, 1, 0.0, True, False)
    initial_states = [
        Learner(new_network(LAYERS), optimizer).progress
        for optimizer in ("adam", "sgd")
    ]
    expected = [
        task.run([batch], [state], training_round, 0)[0] for state in initial_states
    ]
    original_step = LocalTrainer.step
    step_order = []
    monkeypatch.setattr(
        LocalTrainer,
        "step",
        lambda self, *args: step_order.append(self.start.optimizer)
        or original_step(self, *args),
    )
    np.testing.assert_equal(
        task.run([batch], initial_states, training_round, 0), expected
    )
    assert step_order == ["adam"] * 4 + ["sgd"] * 4


def test_packing_vectors_reduces_row_count_without_changing_results(
    train, val, monkeypatch
):
    keyed_dfs = [
        df.withColumn("name", when(col("id") % 3 > 0, F.hex("id")))
        for df in (train, val)
    ]

    def fit_and_count_rows():
        with Trainer(*keyed_dfs, ["name", "id"], shards=3, rounds=2) as trainer:
            trainer.fit([learner := Learner(new_network(LAYERS))], 2)
            return (
                learner.snapshot(),
                trainer.rows_of(next(trainer.passes(0, 1)), validates=True).count(),
            )

    packed_snapshot, packed_count = fit_and_count_rows()
    assert packed_count == 6
    monkeypatch.setattr(training, "MAX_PACKED_BYTES", 100)
    unpacked_snapshot, unpacked_count = fit_and_count_rows()
    assert unpacked_count > 700
    np.testing.assert_equal(packed_snapshot, unpacked_snapshot)
