import numpy as np
import pytest
from classmill.operators import scoring
from classmill.operators.inputs import Pictures
from classmill.operators.networks import (
    backbone_of,
    binary_perceptron,
    new_network,
    split_network,
)
from classmill.plans.pictures import digits, flowers
from classmill.plans.promotion.stored_models import (
    promotion_evaluate_models,
    promotion_predict,
)
from classmill.sources.model_store import load_model
from classmill.sources.tables import read_table
from tests import brute_force
from tests.made_up import make_employees
from tests.support import (
    append_input_file,
    create_df,
    read_input_rows,
    rows,
    settings,
    run_sql_statement,
    collect_tuples,
)

RECORD_KEY = ("path", "record_index")


@pytest.fixture(scope="module")
def promotion_dir(spark, tiny_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("promotion")
    models = [
        row
        for row in read_input_rows(tiny_dir, "stored_models")
        if row["task"] == "promotion"
    ]
    append_input_file(input_dir, "stored_models", models)
    return append_input_file(input_dir, "employees", make_employees(400))


def test_identical_rows_get_identical_scores_and_null_input_gets_null(spark):
    features_df = create_df(
        spark, [([0.3, -1.7],)] * 1500 + [(None,)], "features array<double>"
    ).repartition(3)
    scores_df = scoring.predict_score(
        features_df, new_network(binary_perceptron(2, [(37, 0.0, 0.5), (19, 0.0, 0.5)]))
    )
    assert sorted(
        count for _, count in collect_tuples(scores_df.groupBy("score").count())
    ) == [1, 1500]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 4)
    with pytest.raises(ValueError, match="too many"):
        scoring.broadcast_model(spark, new_network(binary_perceptron(2, [])))


def test_every_employee_is_scored_once_by_every_promotion_model(spark, promotion_dir):
    employees = {
        row["employee_id"]: row for row in read_input_rows(promotion_dir, "employees")
    }
    models = read_input_rows(promotion_dir, "stored_models")
    scorers = {
        model["model_name"]: brute_force.make_employee_scorer(model) for model in models
    }
    expected = sorted(
        (name, key, scorer(row))
        for name, scorer in scorers.items()
        for key, row in employees.items()
    )
    actual = collect_tuples(
        promotion_predict(spark, promotion_dir), "model_name", "employee_id"
    )
    assert actual == [
        (name, key, pytest.approx(score, rel=1e-12), int(score > 0.5))
        for name, key, score in expected
    ]


def test_evaluation_reports_regularised_loss_and_training_metrics(
    spark, promotion_dir, tmp_path
):
    employees = (
        run_sql_statement("split_staff", promotion_dir)
        .sort_by("employee_id")
        .to_pylist()
    )
    test_rows = [row for row in employees if row["split_name"] == "test"]
    labels = np.array([row["is_promoted"] for row in test_rows])
    for index, actual in enumerate(
        rows(promotion_evaluate_models(spark, promotion_dir))
    ):
        model = brute_force.read_stored_model(promotion_dir, actual.pop("model_name"))
        scores = np.array(list(map(brute_force.make_employee_scorer(model), test_rows)))
        predictions, true_positives = scores > 0.5, (scores > 0.5) * labels
        penalty = sum(
            layer["l2"] * np.square(layer["kernel"]).sum()
            for layer in model["layers"]
            if layer["kernel"]
        )
        batches = [slice(start, start + 32) for start in range(0, len(test_rows), 32)]
        scores_dir = append_input_file(tmp_path / str(index), "employees", test_rows)
        append_input_file(
            scores_dir,
            "promotion_scores",
            [(1, row["employee_id"], "test", s) for row, s in zip(test_rows, scores)],
        )
        expected = {
            "cases": len(test_rows),
            "penalty": penalty,
            "loss": penalty
            - np.log(abs(1 - labels - scores).clip(1e-7, 1 - 1e-7)).mean(),
            "accuracy": (predictions == labels).mean(),
            "precision": true_positives.sum() / max(predictions.sum(), 1),
            "recall": true_positives.sum() / labels.sum(),
            "batch_f1": np.mean(
                [
                    2
                    * true_positives[b].sum()
                    / max(predictions[b].sum() + labels[b].sum(), 1)
                    for b in batches
                ]
            ),
            "pr_area": run_sql_statement("score_pr_area_binned", scores_dir)["pr_area"][
                0
            ].as_py(),
        }
        assert actual == pytest.approx(expected, abs=1e-6)


def test_digit_probabilities_match_reference_forward_pass(spark, tiny_dir):
    forward = brute_force.make_forward_fn(
        brute_force.read_stored_model(tiny_dir, "digits_net")
    )
    tensors = rows(digits.digit_folder_load(spark, tiny_dir), "path")
    for actual, tensor in zip(
        rows(digits.digit_predict(spark, tiny_dir), "path"), tensors, strict=True
    ):
        probs = forward(np.rint(np.reshape(tensor["pixels"], (28, 28, 1)) * 255) / 255)
        assert actual["probs"] == pytest.approx(probs, rel=1e-9)
        assert (actual["predicted"], actual["confidence"]) == (
            probs.argmax(),
            pytest.approx(probs.max()),
        )


def test_onnx_and_layer_list_models_give_same_flower_embeddings_and_predictions(
    spark, tiny_dir
):
    model = brute_force.read_stored_model(tiny_dir, "flowers_net")
    decoded_df = flowers.flower_decode_images(spark, tiny_dir)
    images = {
        (row["path"], row["record_index"]): np.reshape(
            row["pixels"], (row["height"], -1, 3)
        )
        for row in rows(decoded_df, *RECORD_KEY)
    }
    expected = list(
        map(brute_force.make_forward_fn(model, until="global_average"), images.values())
    )

    backbone = backbone_of(load_model(spark, tiny_dir, "flowers_net").network)
    unpooled_backbone, _ = split_network(backbone, len(backbone.layers) - 1)
    layer_embeddings_df = scoring.extract_features(
        decoded_df, unpooled_backbone, Pictures()
    )
    for embeddings_df in (
        flowers.flower_embeddings(spark, tiny_dir),
        layer_embeddings_df,
    ):
        np.testing.assert_allclose(
            [row["embedding"] for row in rows(embeddings_df, *RECORD_KEY)],
            expected,
            atol=1e-4,
        )

    class_names = brute_force.class_names(tiny_dir, "flowers")
    probs = {
        key: brute_force.make_forward_fn(model)(image)
        for key, image in images.items()
        if key[0].startswith("test/")
    }
    assert probs and collect_tuples(
        flowers.flower_predict_unlabelled(spark, tiny_dir), *RECORD_KEY
    ) == [
        (*key, p.argmax(), class_names[p.argmax()], pytest.approx(p.max(), abs=1e-4))
        for key, p in probs.items()
    ]
