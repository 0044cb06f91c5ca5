import pickle
import tracemalloc

import numpy as np
import pytest
from classmill.kernels.optimizers import OPTIMIZERS
from classmill.kernels.tiles import tiled_conv_relu_pool
from classmill.kernels.updates import (
    INNER_THRESHOLDS,
    LocalTrainer,
    TrainingState,
    tally,
    compute_counters_per_network,
)
from classmill.operators.networks import binary_perceptron, dense, new_network


@pytest.mark.parametrize(
    "name, after_two_steps",
    [
        ("adam", -0.2),
        ("rmsprop", -0.1 / 0.1**0.5 - 0.1 / 0.19**0.5),
        ("adagrad", -0.2 / 4.1**0.5 - 0.2 / 8.1**0.5),
        ("sgd", -0.2 - 0.38),
    ],
)
def test_optimizers_match_standard_update_rules(name, after_two_steps):
    weights, moments = np.zeros(1), np.zeros((2, 1))
    for step in (1, 2):
        OPTIMIZERS[name](weights, np.array([2.0]), moments, 0.1, step)
    assert weights[0] == pytest.approx(after_two_steps, rel=1e-5)


@pytest.mark.parametrize("optimizer", ["adam", "rmsprop"])
def test_regularization_alone_decays_weights_to_zero_without_subnormals(optimizer):
    network = new_network(binary_perceptron(3, [(16, 3e-3, 0.2)]))
    trainer = LocalTrainer(
        TrainingState(
            network, optimizer, 3e-3, 0, np.zeros((2, network.weights.size), np.float32)
        ),
        [0],
    )
    for _ in range(3000):
        trainer.step(
            [(np.arange(1), np.ones((1, 3), np.float32))],
            np.ones(1, int),
            shares=np.zeros(1, np.float32),
        )
        assert not (
            (trainer.weights != 0)
            & (np.abs(trainer.weights) < np.finfo(np.float32).tiny)
        ).any()
    assert (trainer.network.tensors[0][0] == 0).any()


def test_tensors_remain_views_of_weights_after_pickling():
    network = pickle.loads(pickle.dumps(new_network([dense(2, 1, "sigmoid")])))
    network.weights[:] = 3
    assert [tensor.tolist() for tensor in network.tensors[0]] == [[[3], [3]], [3]]


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_chunked_update_exactly_matches_full_update(optimizer, monkeypatch):
    def train_with_chunk_size(chunk_size):
        monkeypatch.setattr("classmill.kernels.updates.WEIGHTS_AT_ONCE", chunk_size)
        network = new_network(binary_perceptron(3, [(16, 1e-3, 0.2)]))
        trainer = LocalTrainer(
            TrainingState(
                network,
                optimizer,
                0.1,
                0,
                np.zeros((2, network.weights.size), np.float32),
            ),
            [0],
        )
        for _ in range(3):
            trainer.step(
                [(np.arange(3), np.eye(3, dtype=np.float32))],
                np.arange(3) % 2,
                np.ones(3, np.float32),
            )
        return trainer.state()

    np.testing.assert_array_equal(train_with_chunk_size(7), train_with_chunk_size(1000))


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_perceptron_step_reuses_cache_aligned_buffers(optimizer):
    network = new_network(binary_perceptron(6, [(128, 1e-4, 0.2)] * 2))
    rng = np.random.default_rng(0)
    trainer = LocalTrainer(
        TrainingState(
            network, optimizer, 0.01, 0, np.zeros((2, network.weights.size), np.float32)
        ),
        [0],
    )
    batch = (
        [(np.arange(64), rng.random((64, 6), np.float32))],
        np.arange(64) % 2,
        np.ones(64, np.float32),
    )
    trainer.step(*batch)
    tracemalloc.start()
    trainer.step(*batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < network.weights.nbytes
    assert [
        vector.ctypes.data % 64
        for vector in (trainer.weights, trainer.slope, *trainer.moments)
    ] == [0] * 4


def test_batched_counters_exactly_match_per_network_counters(monkeypatch):
    rng = np.random.default_rng(0)
    thresholds = np.float32([0, 0.5, 1, *INNER_THRESHOLDS])
    scores = np.concatenate(
        [
            thresholds,
            np.nextafter(thresholds, 0),
            np.nextafter(thresholds, 1),
            rng.random(400, np.float32),
        ]
    )
    outputs = [rng.permutation(scores)[:, None] for _ in range(3)]
    outputs[2][::7] = np.nan
    labels = rng.integers(0, 2, len(scores))
    weights = rng.random(len(scores), np.float32)
    expected = [tally(output, labels, weights, 64) for output in outputs]
    monkeypatch.delattr("classmill.kernels.updates.tally")
    np.testing.assert_array_equal(
        compute_counters_per_network(outputs, labels, weights, 64), expected
    )


@pytest.mark.parametrize(
    ("side", "channels", "units"), [(94, 1, 32), (46, 32, 64), (22, 64, 128)]
)
def test_batched_conv_with_shared_tile_buffers_exactly_matches_per_image_conv(
    side, channels, units
):
    rng = np.random.default_rng(0)
    x, kernel, bias = (
        rng.normal(size=shape)
        for shape in [(3, side, side, channels), (9 * channels, units), units]
    )
    expected = [
        tiled_conv_relu_pool(image[None].copy(), kernel, bias)[0] for image in x
    ]
    np.testing.assert_array_equal(tiled_conv_relu_pool(x, kernel, bias), expected)
