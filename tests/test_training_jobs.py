"""The training jobs from their inputs to their outputs, judged on held-out rows."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from classmill.plans.pictures import digits, flowers
from classmill.plans.promotion.stored_models import (
    promotion_evaluate_models,
    promotion_predict,
)
from classmill.sources.model_store import collect_models, load_models, load_model
from classmill.streaming.cameras import stream_pet_live_label
from classmill.streaming.promotion import stream_score_employee_files
from tests.support import assert_same_rows, rows


def job(run):
    """Mark a test as judging what `run(session, data_dir, out_dir)` returns and writes."""
    return pytest.mark.parametrize("run", [run], ids=[run.__name__])


@pytest.fixture(scope="module")
def running(request, spark, data_dir, tmp_path_factory):
    """The job of each selected test. On such small tables they mostly wait, so they run side by side."""

    def start(run, out_dir):
        return run(spark.newSession(), data_dir, out_dir), out_dir

    selected = [
        item.callspec.params["run"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            run: pool.submit(start, run, tmp_path_factory.mktemp(run.__name__))
            for run in selected
        }


def load_saved_models(spark, out_dir):
    return collect_models(load_models(spark, f"{out_dir}/models"))


def read_output_rows(spark, out_dir, table, *order):
    return rows(spark.read.parquet(f"{out_dir}/{table}"), *order)


def accuracy(found):
    return np.mean([row["label"] == row["predicted"] for row in found])


def f1(found, threshold):
    flagged = [row["label"] for row in found if row["score"] > threshold]
    return 2 * sum(flagged) / (len(flagged) + sum(row["label"] for row in found))


def assert_valid_decisions(spark, found, out_dir):
    val, test = (
        [row for row in found if row["split_name"] == name] for name in ("val", "test")
    )
    best = max(
        (percent / 100 for percent in range(10, 90)),
        key=lambda threshold: f1(val, threshold),
    )
    assert all(
        row["threshold"] == best and row["predicted"] == (row["score"] > best)
        for row in found
    )
    assert f1(test, best) >= 1.2 * f1(test, -1)
    assert sum(
        cell["cases"] for cell in read_output_rows(spark, out_dir, "confusion_matrix")
    ) == len(test)
    report = {
        line["line"]: line for line in read_output_rows(spark, out_dir, "class_report")
    }
    assert report["1"]["f1"] == pytest.approx(f1(test, best))
    assert len(read_output_rows(spark, out_dir, "trials")) == 90


def test_digit_classifier_learns_from_random_weights(spark, data_dir, tmp_path):
    found = rows(digits.digit_classifier_training(spark, data_dir, tmp_path))
    assert accuracy(found) >= 0.6 and all(
        row["path"].startswith("test/") for row in found
    )
    assert read_output_rows(spark, tmp_path, "history", "epoch")[4][
        "val_accuracy"
    ] == pytest.approx(accuracy(found))
    assert [
        model.network.weights.size for model in load_saved_models(spark, tmp_path)
    ] == [163_850]


def test_fine_tuning_lowers_the_loss_and_changes_only_the_dense_layers(
    spark, data_dir, tmp_path
):
    found = rows(digits.digit_fine_tune(spark, data_dir, tmp_path))
    assert np.mean([row["loss_after"] for row in found]) < 0.8 * np.mean(
        [row["loss_before"] for row in found]
    )
    (tuned,), stored = load_saved_models(spark, tmp_path), load_model(
        spark, data_dir, "digits_net"
    )
    assert tuned.name != stored.name and tuned.network.layers == stored.network.layers
    for layer, before, after in zip(
        stored.network.layers, stored.network.tensors, tuned.network.tensors
    ):
        assert all(map(np.array_equal, before, after)) == (layer.kind != "dense")


def test_a_head_on_frozen_embeddings_names_most_flowers(spark, data_dir, tmp_path):
    assert (
        accuracy(rows(flowers.flower_head_training(spark, data_dir, tmp_path))) >= 0.4
    )
    assert [
        model.network.weights.size for model in load_saved_models(spark, tmp_path)
    ] == [129 * 104]


@job(flowers.flower_transfer_learning)
def test_transfer_learning_counts_epochs_through_both_phases_and_saves_a_usable_model(
    spark, data_dir, running, run
):
    result, out_dir = running[run].result()
    found = result
    reached = accuracy(rows(found.filter("split_name = 'val'")))
    assert reached >= 0.25 and read_output_rows(spark, out_dir, "metrics")[0][
        "accuracy"
    ] == pytest.approx(reached)
    history = read_output_rows(spark, out_dir, "history", "epoch")
    assert [epoch["epoch"] for epoch in history] == list(range(len(history)))
    assert (history[0]["phase"], history[-1]["phase"]) == ("fit", "fine_tune")
    named = flowers.flower_predict_unlabelled(
        spark, data_dir, model="flowers_tuned", store=f"{out_dir}/models"
    )
    again = named.drop("class_name")
    evaluated = flowers.flower_evaluate_model(
        spark, data_dir, model="flowers_tuned", store=f"{out_dir}/models"
    )
    assert_same_rows(rows(evaluated), read_output_rows(spark, out_dir, "metrics"))
    assert_same_rows(
        rows(again), rows(found.filter("label is null").select(again.columns))
    )
