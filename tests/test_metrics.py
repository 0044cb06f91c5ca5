import pytest
from pyspark.sql.functions import col, lit

from classmill.functions import decisions
from classmill.operators import binary_metrics, class_metrics
from classmill.operators.history import early_stopping
from tests.support import NAN, create_df, rows, collect_tuples


@pytest.fixture
def cases(spark):
    return create_df(
        spark, [(0.9, 1), (0.9, 0), (0.4, 1), (0.1, 0)], "score double, label int"
    )


def test_score_equal_to_threshold_is_negative_unless_inclusive(spark):
    scores_df = create_df(spark, [(0.5,), (NAN,), (None,)], "score double")
    score = col("score")
    result_df = scores_df.select(
        decisions.apply_threshold(score),
        decisions.apply_threshold(score, inclusive=True),
    )
    assert collect_tuples(result_df) == [(0, 1), (None, None), (None, None)]


def test_focal_loss_weights_classes_by_alpha(spark):
    losses_df = spark.range(2).select(decisions.focal_loss(col("id"), lit(0.5)))
    assert [loss for (loss,) in collect_tuples(losses_df)] == pytest.approx(
        [0.129965, 0.043322], abs=1e-6
    )


def test_top_class_returns_first_argmax_or_null_for_invalid_vectors(spark):
    vectors_df = create_df(
        spark,
        [([0.25, 0.5, 0.5],), ([0.9, NAN],), ([0.9, None],), ([],), (None,)],
        "probs array<float>",
    )
    result_df = vectors_df.withColumns(decisions.top_class(col("probs"))).drop("probs")
    assert collect_tuples(result_df) == [(1, 0.5)] + [(None, None)] * 4


@pytest.mark.parametrize("steps", [100, 199])
def test_threshold_index_below_excludes_equal_threshold(spark, steps):
    at_threshold = col("id") / steps
    above_threshold = col("id") / steps + 1e-15
    result_df = spark.range(steps + 1).select(
        "id",
        *[
            decisions.threshold_index_below(score, steps)
            for score in (at_threshold, above_threshold)
        ]
    )
    assert collect_tuples(result_df, "id") == [
        (step, step - 1, step) for step in range(steps + 1)
    ]


def test_pr_curve_starts_at_precision_one_and_groups_tied_scores(cases):
    assert collect_tuples(binary_metrics.pr_curve(cases, []), "point") == [
        (0, None, 1, 0),
        (1, 0.9, 0.5, 0.5),
        (2, 0.4, pytest.approx(2 / 3), 1),
        (3, 0.1, 0.5, 1),
    ]
    assert collect_tuples(binary_metrics.pr_auc(cases, [])) == [
        (4, 2, pytest.approx(2 / 3))
    ]


def test_best_threshold_picks_lowest_on_ties_and_defaults_to_half(cases):
    val_df = cases.withColumns({"run": lit(1), "split_name": lit("val")})
    all_negative_df = val_df.withColumns({"run": lit(2), "label": lit(0)})
    results = rows(
        binary_metrics.best_threshold(val_df.union(all_negative_df), ["run"]), "run"
    )
    assert [(row["threshold"], row["val_f1"], row["test_f1"]) for row in results] == [
        (0.1, 0.8, None),
        (0.5, 0, None),
    ]


def test_never_predicted_class_scores_zero(spark):
    predictions_df = create_df(
        spark, [(0, 0), (0, 0), (0, 5), (1, 0)], "label int, predicted int"
    )
    assert collect_tuples(class_metrics.accuracy(predictions_df)) == [(0.5,)]
    assert collect_tuples(class_metrics.weighted_metrics(predictions_df)) == [
        pytest.approx((4, 0.5, 0.5, 0.5, 0.5))
    ]
    report = {
        label: metrics
        for label, *metrics in collect_tuples(
            class_metrics.classification_report(predictions_df)
        )
    }
    assert report["1"] == [0, 0, 0, 1] and report["5"] == [0, 0, 0, 0]
    assert report["macro"] == pytest.approx([2 / 9, 2 / 9, 2 / 9, 4])
    assert class_metrics.confusion_matrix(predictions_df).count() == 9
    assert class_metrics.classification_report(predictions_df.limit(0)).count() == 0


def test_early_stopping_requires_strict_improvement_and_ignores_epochs_after_stop(
    spark,
):
    runs_df = create_df(
        spark, [(0, [5, 4, 4, 6, 5, 4, 7, 1])], "first_epoch int, losses array<double>"
    )
    result_df = early_stopping(runs_df, col("losses"), higher_is_better=lit(False))
    assert collect_tuples(
        result_df.select("stopped", "stop_epoch", "best_epoch", "best_value")
    ) == [(True, 6, 1, 4)]
