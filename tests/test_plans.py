"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re
from pathlib import Path

import pytest

from classmill.catalog import JOBS
from classmill.operators.features import target_encode
from classmill.operators.profiling import with_class_weights
from classmill.operators.scoring import score_with_each
from classmill.plans.pictures.flowers import parse_records, read_shards
from classmill.sources.model_store import collect_models
from classmill.sources.tables import read_table
from tests.support import get_executed_plan, settings


@pytest.mark.parametrize(
    "name",
    [
        "employee_histograms",
        "employee_csv_column_types",
        "score_best_threshold",
        "class_report",
        "training_curves",
    ],
)
def test_relational_jobs_avoid_python_udfs_and_use_only_equi_joins(
    spark, tiny_dir, as_if_large, name
):
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian",
        get_executed_plan(JOBS[name](spark, tiny_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["score_threshold_sweep"](spark, tiny_dir))
    assert "EqualTo(split_name,val)" in plan
    assert "ReadSchema: struct<employee_id:bigint,is_promoted:int>" in plan


def test_probability_vectors_are_never_shuffled(spark, tiny_dir):
    plan = get_executed_plan(JOBS["class_cross_entropy"](spark, tiny_dir))
    assert not any(
        "probs" in line
        for line in plan.splitlines()
        if re.search("Exchange|Aggregate", line)
    )


def test_image_decoding_and_json_parsing_run_once(spark, tiny_dir):
    assert (
        get_executed_plan(JOBS["digit_predict"](spark, tiny_dir)).count(
            "classmill_decodepicture"
        )
        == 1
    )
    assert (
        get_executed_plan(JOBS["trial_metrics"](spark, tiny_dir)).count("from_json")
        == 1
    )


def test_best_trials_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(JOBS["trial_best_per_search"](spark, tiny_dir)),
    )


def test_adding_class_weights_does_not_shuffle_rows(spark):
    df = spark.range(20_000).selectExpr("id", "id % 3 as label")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "hashpartitioning" not in get_executed_plan(with_class_weights(df))


def test_split_filter_is_pushed_down_and_records_use_single_arrow_pass(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            parse_records(read_shards(spark, tiny_dir, None, "test"))
        )
    assert "StringStartsWith(path,test/)" in plan and plan.count("MapInArrow") == 1


def test_scores_are_shuffled_once_for_deduplication_and_label_join(
    spark, tiny_dir, as_if_large
):
    plan = get_executed_plan(JOBS["score_binary_metrics"](spark, tiny_dir))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*employee_id", plan)) == 2


def test_all_models_score_in_one_pass(spark, tiny_dir):
    models = collect_models(
        read_table(spark, tiny_dir, "stored_models").filter("task = 'promotion'")
    )
    plan = get_executed_plan(
        score_with_each(
            read_table(spark, tiny_dir, "employees"), models, ["employee_id"]
        )
    )
    assert len(models) == 3 and plan.count("FileScan") == plan.count("MapInArrow") == 1


def test_target_encoding_broadcasts_small_lookups_and_salts_large_ones(spark):
    staff_df = spark.range(20_000).selectExpr(
        "id", "id % 2 AS gender", "md5(string(id)) AS region", "id % 3 AS label"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_executed_plan(
            target_encode(staff_df, ["gender", "region"], "label")(staff_df)
        )
    shuffles = re.findall("Exchange hashpartitioning.*", plan)
    assert any("region" in line and "_salt" in line for line in shuffles)
    assert not any("gender" in line for line in shuffles)


def test_staff_table_is_materialized_once(spark, tiny_dir):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "classmill-scratch")
    existing_paths = set(scratch_dir.glob("*"))
    JOBS["employee_split"](spark, tiny_dir)
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


def test_frame_deduplication_does_not_aggregate_pixels(spark, tiny_dir):
    assert "Aggregate" not in get_executed_plan(
        JOBS["frame_resize_hermite"](spark, tiny_dir)
    )
