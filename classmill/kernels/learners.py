"""Per-network training state: applies each round's aggregated shard results and tracks the best epoch's weights."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from classmill.kernels.network import Network, layers_from_json, layers_to_json
from classmill.kernels.updates import (
    METRIC_COUNTERS,
    COUNTER_VECTOR_SIZE,
    TrainingState,
    metrics_from_counters,
)

STATE_FIELDS = (
    "epoch",
    "round",
    "streak",
    "history",
    "rows_learned",
    "best_metrics",
    "validated",
    "stopped",
)


class EarlyStopping(NamedTuple):
    """Keep the weights of the epoch with the best `metric` and stop after `patience` epochs without improvement."""

    metric: str
    higher_is_better: bool = False
    patience: float = math.inf


class TrainingRound(NamedTuple):
    """Round `number` out of `rounds` in an epoch.

    The first round also validates the previous epoch, and may be validation-only.
    """

    epoch: int
    number: int
    rounds: int
    shards: int
    momentum: float
    trains: bool
    has_batches: bool


class Learner:
    """Tracks the training of one network, which has completed `epoch` epochs plus `round` rounds.

    The first `frozen_layers` layers are never updated.
    """

    def __init__(
        self,
        network: Network,
        optimizer: str = "adam",
        learning_rate: float = 1e-3,
        frozen_layers: int = 0,
        watch: EarlyStopping | None = None,
        epoch: int = 0,
    ):
        moments = np.zeros(
            (2, sum(layer.size for layer in network.layers[frozen_layers:])), np.float32
        )
        self.progress = TrainingState(
            network, optimizer, learning_rate, frozen_layers, moments
        )
        self.settings = (
            layers_to_json(network.layers),
            optimizer,
            learning_rate,
            frozen_layers,
            watch,
        )
        self.watch = watch
        self.epoch = epoch
        self.round = 0
        self.velocity = np.zeros_like(moments[0])
        self.streak = 0
        self.tallies = np.zeros(COUNTER_VECTOR_SIZE)
        self.history: list[dict] = []
        self.rows_learned: list[int] = []
        self.best_metrics: dict = {}
        self.trained = network
        self.validated, self.stopped = True, False

    def conclude(
        self, training_round: TrainingRound, counters: np.ndarray, state_sum: np.ndarray
    ) -> None:
        """Apply a completed round's metric counters and row-weighted states, both summed across shards."""
        train_counters, val_counters = counters.reshape(2, -1)
        if not self.validated:
            metrics = metrics_from_counters(
                val_counters, self.progress.network, training_round.has_batches
            )
            self._judge({f"val_{name}": value for name, value in metrics.items()})
        if self.stopped or not training_round.trains:
            return
        self.tallies, self.round, counts = (
            self.tallies + train_counters,
            self.round + 1,
            dict(zip(METRIC_COUNTERS, train_counters)),
        )
        metrics = metrics_from_counters(self.tallies, self.progress.network, False)
        if counts["rows"]:
            self._move(
                state_sum / np.float32(counts["rows"]),
                math.ceil(counts["batches"] / training_round.shards),
                training_round.momentum,
            )
        if self.round == training_round.rounds:
            self._close_epoch(metrics)

    def snapshot(self) -> dict[str, np.ndarray]:
        """Return a checkpoint of all mutable training state."""
        state = self.progress
        metadata = {
            "steps": state.steps,
            **{name: getattr(self, name) for name in STATE_FIELDS},
        }
        return {
            "facts": np.array(json.dumps(metadata).encode()),
            "weights": state.network.weights,
            "moments": state.moments,
            "velocity": self.velocity,
            "tallies": self.tallies,
            "trained": self.trained.weights,
        }

    def restore(self, checkpoint: Mapping[str, np.ndarray]) -> None:
        """Resume from the checkpoint of a learner with the same layers and settings."""
        layers = self.trained.layers
        metadata = json.loads(checkpoint["facts"].item())
        vars(self).update(
            {name: metadata[name] for name in STATE_FIELDS},
            velocity=checkpoint["velocity"],
            tallies=checkpoint["tallies"],
        )
        network, self.trained = Network(layers, checkpoint["weights"]), Network(
            layers, checkpoint["trained"]
        )
        self.progress = self.progress._replace(
            network=network, moments=checkpoint["moments"], steps=metadata["steps"]
        )

    def to_bytes(self) -> bytes:
        """Serialize the settings and checkpoint for storage in a binary column."""
        np.savez(
            buffer := io.BytesIO(),
            settings=json.dumps(self.settings).encode(),
            **self.snapshot(),
        )
        return buffer.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Learner:
        """Deserialize a learner written by `to_bytes`."""
        checkpoint = dict(np.load(io.BytesIO(data)))
        layers_json, *options, early_stopping = json.loads(
            checkpoint["settings"].item()
        )
        learner = Learner(
            Network(layers_from_json(layers_json), checkpoint["weights"]),
            *options,
            early_stopping and EarlyStopping(*early_stopping),
        )
        learner.restore(checkpoint)
        return learner

    def _move(
        self, averaged_state: np.ndarray, steps: int, max_momentum: float
    ) -> None:
        """Apply the outer optimizer step: take the shard-averaged weights and add Nesterov momentum.

        Momentum grows while successive updates point in the same direction, which recovers the progress lost by
        averaging many short runs. It is reset as soon as an update reverses direction (adaptive restart,
        O'Donoghue and Candès 2015).
        """
        network, (averaged_weights, *moments) = (
            self.progress.network,
            averaged_state.reshape(3, -1),
        )
        frozen_weights, trainable_weights = np.split(
            network.weights, [-len(averaged_weights)]
        )
        delta = averaged_weights - trainable_weights
        self.streak = self.streak + 1 if np.sum(delta * self.velocity) > 0 else 0
        momentum = np.float32(min(max_momentum, self.streak / (self.streak + 1)))
        self.velocity = momentum * self.velocity + delta
        network = Network(
            network.layers,
            np.concatenate(
                [frozen_weights, averaged_weights + momentum * self.velocity]
            ),
        )
        steps += self.progress.steps
        self.progress = self.progress._replace(
            network=network, moments=np.array(moments), steps=steps
        )

    def _close_epoch(self, metrics: Mapping[str, float]) -> None:
        self.history.append({"epoch": self.epoch, **metrics})
        self.rows_learned.append(int(self.tallies[0]))
        self.epoch, self.round, self.tallies, self.validated = (
            self.epoch + 1,
            0,
            np.zeros(COUNTER_VECTOR_SIZE),
            False,
        )

    def _judge(self, val_metrics: Mapping[str, float]) -> None:
        """Record the last epoch's validation metrics and check for early stopping.

        The epoch's network is stored as `trained` unless a monitored metric failed to improve.
        """
        latest_metrics, early_stopping, self.validated = (
            self.history[-1],
            self.watch,
            True,
        )
        latest_metrics.update(val_metrics)
        if early_stopping and early_stopping.metric in self.best_metrics:
            improvement = (
                latest_metrics[early_stopping.metric]
                - self.best_metrics[early_stopping.metric]
            ) * (1 if early_stopping.higher_is_better else -1)
            if not improvement > 0:
                self.stopped = (
                    latest_metrics["epoch"] - self.best_metrics["epoch"]
                    >= early_stopping.patience
                )
                return
        self.best_metrics, self.trained = latest_metrics, self.progress.network


class RecordingLearner(Learner):
    """A learner that stores the network from every epoch in `versions`."""

    def __init__(self, network: Network, **options):
        super().__init__(network, **options)
        self.versions: list[Network] = []

    def snapshot(self) -> dict[str, np.ndarray]:
        return super().snapshot() | {
            "versions": np.array([network.weights for network in self.versions])
        }

    def restore(self, checkpoint: Mapping[str, np.ndarray]) -> None:
        super().restore(checkpoint)
        self.versions = [
            Network(self.trained.layers, weights) for weights in checkpoint["versions"]
        ]

    def _close_epoch(self, metrics: Mapping[str, float]) -> None:
        super()._close_epoch(metrics)
        self.versions.append(self.progress.network)
