"""Test jobs on small synthetic datasets against hand-computed results."""

from math import exp, log, pi, sqrt

import pytest

from classmill.catalog import JOBS
from tests.made_up import make_employee, make_trial_save
from tests.support import NAN, append_input_file, assert_same_rows, rows, collect_tuples


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    employee_data = [
        (1, "f", 20, 1),
        (2, "f", 30, 0),
        (3, "m", 32, 1),
        (4, "m", 34, 0),
        (5, "m", 90, 0),
    ]
    employees = [
        make_employee(n, gender=gender, age=age, is_promoted=label)
        for n, gender, age, label in employee_data
    ]
    append_input_file(
        input_dir, "employees", [employees[0] | {"education": None}, *employees[1:]]
    )

    run1_scores = [
        (1, n, "test", score)
        for n, score in [(1, 0.9), (2, 0.8), (3, 0.5), (4, 0.1), (5, NAN), (6, 0.7)]
    ]
    run2_scores = [
        (2, 1, "val", 0.4),
        (2, 2, "val", 0.2),
        (2, 3, "test", 0.3),
        (2, 4, "test", 0.25),
    ]
    append_input_file(
        input_dir, "promotion_scores", [*run1_scores, run1_scores[0], *run2_scores]
    )
    examples = [
        (0, [0.5, 0.5]),
        (0, [0.25, 0.75]),
        (1, [0.875, 0.125]),
        (2, [0.5, 0.5]),
        (0, [NAN, 1.0]),
    ]
    append_input_file(
        input_dir,
        "class_scores",
        [(1, n, "digits", *example) for n, example in enumerate(examples)],
    )
    curves = {"loss": [3.0, NAN], "val_loss": [4.0], "val_f1": [0.1, 0.3, 0.2]}
    run = {"run_id": 2, "phase": "fit", "task": "promotion", "first_epoch": 5, **curves}
    append_input_file(input_dir, "training_runs", [run, run])

    outcomes = [
        (0.2, "COMPLETED"),
        (0.4, "COMPLETED"),
        (None, "RUNNING"),
        (None, "FAILED"),
    ]
    saves = [
        make_trial_save(
            n,
            "s",
            f"000{n}",
            max_epochs=3,
            bracket=int(n < 3),
            score=score,
            status=status,
        )
        for n, (score, status) in enumerate(outcomes)
    ]
    append_input_file(input_dir, "trial_files", saves)
    return lambda name: JOBS[name](spark, str(input_dir))


def assert_rows(df, *expected):
    assert_same_rows(
        rows(df), [dict(zip(df.columns, values, strict=True)) for values in expected]
    )


def test_value_count_proportions_exclude_nulls(job):
    result_df = job("employee_value_counts").filter(
        "column_name in ('gender', 'education')"
    )
    assert_rows(
        result_df,
        ("gender", "f", 2, 0.4),
        ("gender", "m", 3, 0.6),
        ("education", "degree", 4, 1.0),
    )


def test_bias_check(job):
    assert_rows(
        job("promotion_bias_check")
        .filter("column_name = 'gender'")
        .drop("column_name"),
        *[
            ("f", 0, 1, 1 / 3, 0.4),
            ("f", 1, 1, 0.5, 0.4),
            ("m", 0, 2, 2 / 3, 0.6),
            ("m", 1, 1, 0.5, 0.6),
        ],
    )


def test_kernel_density_of_promoted_employee_ages(job):
    bandwidth = sqrt(72) * 2**-0.2
    scaled_density = (
        70 / 20 * (1 + exp(-((12 / bandwidth) ** 2) / 2)) / (bandwidth * sqrt(2 * pi))
    )
    result_df = job("employee_density_curves").filter(
        "population = 'promoted' and point in (0, 199)"
    )
    assert_rows(
        result_df,
        ("age", "promoted", 0, 20.0, scaled_density),
        ("age", "promoted", 199, 90.0, 0.0),
    )


def test_detects_outliers_outside_iqr_bounds(job):
    assert_rows(
        job("employee_outlier_rows"),
        (1, "age", "low", 20.0, 24.0),
        (5, "age", "high", 90.0, 40.0),
    )


def test_clipping_single_outlier_removes_skew(spark, tmp_path):
    constant_dir = append_input_file(
        tmp_path / "same", "employees", [make_employee(n) for n in range(200)]
    )
    (outlier_id,), *other_train_rows = collect_tuples(
        JOBS["employee_split"](spark, constant_dir)
        .filter("split_name = 'train'")
        .select("employee_id")
    )
    outlier_dir = append_input_file(
        tmp_path / "odd",
        "employees",
        [make_employee(n, age=99 if n == outlier_id else 30) for n in range(200)],
    )
    result_df = JOBS["feature_skew_check"](spark, outlier_dir).filter(
        "column_name in ('age', 'length_of_service')"
    )
    # A sample of one outlier and n - 1 identical values has an adjusted skewness of sqrt(n).
    assert len(other_train_rows) + 1 == 144
    assert_rows(result_df, ("age", 12.0, 0.0, 1), ("length_of_service", 0.0, 0.0, 0))


def test_score_decisions(job):
    assert_rows(
        job("score_decisions").filter("run_id = 1").drop("run_id", "split_name"),
        *[
            (1, 0.9, 1, 1, "tp"),
            (2, 0.8, 0, 1, "fp"),
            (3, 0.5, 1, 0, "fn"),
            (4, 0.1, 0, 0, "tn"),
        ],
        *[(5, None, 0, None, None), (6, 0.7, None, 1, None)],
    )


def test_metrics_by_segment(job):
    assert_rows(
        job("score_metrics_by_segment").filter("run_id = 1").drop("run_id"),
        ("gender", "f", 2, 0.5, 1.0, 0.5, 1.0, 2 / 3),
        ("gender", "m", 2, 0.5, 0.0, 0.0, 0.0, 0.0),
        ("department", "Sales", 4, 0.5, 0.5, 0.5, 0.5, 0.5),
    )


def test_binned_pr_auc_with_alternating_labels(job):
    assert_rows(
        job("score_pr_area_binned").filter("run_id = 1"),
        (1, "test", (1 + 1 - log(3 / 2)) / 2),
    )


def test_class_cross_entropy_with_known_probabilities(job):
    assert_rows(
        job("class_cross_entropy"),
        (1, 3, 2 * log(2), (0.75 * 3 + 1.5 * 3) * log(2) / 3),
    )


def test_leaderboard_ranks_by_validation_metric_only(job):
    assert_rows(
        job("promotion_run_leaderboard").fillna(0.0, ["val_f1"]),
        (2, 1, 0.2, 1.0, 2 / 3, 1.0, 6),
        (1, 2, 0.5, 0.0, 0.5, 0.5 + 0.5 * (1 / 2 + 2 / 3) / 2, None),
    )


def test_training_curves(job):
    result_df = job("training_curves").filter("metric = 'loss'")
    assert_rows(
        result_df,
        (2, "fit", "loss", 5, 3.0, 4.0, 4.0),
        (2, "fit", "loss", 6, None, None, 4.0),
    )


def test_trial_metrics_use_last_observation(job):
    result_df = (
        job("trial_metrics").filter("trial_id = '0001'").drop("search_name", "trial_id")
    )
    assert_rows(result_df, ("val loss", "min", 1, 0.25), ("unseen", "max", None, None))


def test_only_best_first_round_trial_is_promoted(job):
    result_df = job("trial_round_promotions")
    assert_rows(
        result_df,
        ("s", "0001", 1, 0, 0.4, 1, 1, True),
        ("s", "0000", 1, 0, 0.2, 2, 1, False),
    )


def test_resume_plan_counts_running_but_not_failed_trials_as_remaining(job):
    assert_rows(
        job("search_resume_plan"),
        ("s", 0, 0, 2, 3, 0, 0, 1, 1),
        ("s", 1, 0, 3, 1, 2, 1, 0, 1),
        ("s", 1, 1, 1, 3, 0, 0, 0, 1),
    )


def test_preview_contains_only_promoted_women(job):
    assert_rows(job("promoted_employee_preview"), (1, 1, 20, 3.0, 4, 60.0))


def test_nearest_neighbours_rank_by_age_distance_when_other_features_match(job):
    # The age variance is 618.56. The tie between ages 30 and 34 is broken by the smaller employee ID.
    expected = [
        (3, rank, neighbour_id, round(age_diff**2 / 618.56, 6))
        for rank, neighbour_id, age_diff in [(1, 2, 2), (2, 4, 2), (3, 1, 12)]
    ]
    assert_rows(
        job("employee_nearest_neighbours").filter("employee_id = 3"),
        *expected,
        (3, 4, 5, 5.438438),
    )


def test_losses_on_balanced_split(job):
    cross_entropy = -(log(0.4) + log(0.8)) / 2
    focal_loss = -(0.25 * 0.6**2 * log(0.4) + 0.75 * 0.2**2 * log(0.8)) / 2
    assert_rows(
        job("score_losses").filter("split_name = 'val'"),
        (2, "val", 2, cross_entropy, cross_entropy, focal_loss),
    )


def test_batch_mean_f1_weights_partial_and_full_batches_equally(spark, tmp_path):
    append_input_file(
        tmp_path, "employees", [make_employee(n, is_promoted=1) for n in range(65)]
    )
    append_input_file(
        tmp_path,
        "promotion_scores",
        [(1, n, "val", 0.9 if n == 64 else 0.5) for n in range(65)],
    )
    assert collect_tuples(JOBS["score_batch_mean_f1"](spark, str(tmp_path))) == [
        pytest.approx((1, 2, 0.5, 2 / 66))
    ]


def test_early_stopping_ignores_improvement_after_patience_is_exhausted(
    spark, job, tmp_path
):
    assert_rows(job("training_early_stopping"), (2, "fit", "val_f1", False, 7, 6, 0.3))
    run = {
        "run_id": 1,
        "phase": "fit",
        "task": "pets",
        "first_epoch": 0,
        "val_loss": [5, 4, 4, 6, 5, 4, 7, 1],
    }
    result_df = JOBS["training_early_stopping"](
        spark, append_input_file(tmp_path, "training_runs", [run])
    )
    assert_rows(result_df, (1, "fit", "val_loss", True, 6, 1, 4.0))


def test_lineage_sums_ancestor_epochs_and_flags_missing_parent(spark, tmp_path):
    promoted_fields = {"round": 1, "initial_epoch": 4, "epochs": 10, "score": 0.5}
    children = [
        make_trial_save(n, "s", f"0{n}", parent=parent, **promoted_fields)
        for n, parent in [(2, "01"), (3, "99")]
    ]
    result_df = JOBS["trial_lineage"](
        spark,
        append_input_file(
            tmp_path, "trial_files", [make_trial_save(1, "s", "01"), *children]
        ),
    )
    assert_rows(
        result_df.drop("search_name"),
        *[("01", "01", 0, 4, 0.3, 0.3, False), ("02", "01", 1, 10, 0.5, 0.3, False)],
        ("03", "03", 0, 6, 0.5, 0.5, True),
    )
