from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from classmill.operators import binary_metrics
from classmill.plans.evaluation import promotion_runs
from tests.support import append_input_file, collect_tuples


@pytest.mark.parametrize("runs", [4, 16])
def test_partition_size_stays_bounded_as_score_log_grows(
    spark, tmp_path, monkeypatch, runs
):
    monkeypatch.setattr(promotion_runs, "SCORES_PER_TASK", 1000, raising=False)
    append_input_file(
        tmp_path,
        "employees",
        [{"employee_id": key, "is_promoted": key % 2} for key in range(1000)],
    )
    scores = [(run, key, "val", 0.75) for run in range(runs) for key in range(1000)]
    data_dir = append_input_file(tmp_path, "promotion_scores", scores + scores[:500])
    partition_counts_df = (
        promotion_runs._read_cases(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in collect_tuples(partition_counts_df)) <= 1500
    metrics_df = promotion_runs.score_binary_metrics(spark, data_dir).select(
        "tp", "fp", "fn", "tn"
    )
    assert collect_tuples(metrics_df) == [(500, 500, 0, 0)] * runs


def test_leaderboard_ranks_large_score_log_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    running_totals = binary_metrics.running_totals
    max_partition_sizes = []

    def running_totals_spy(*args):
        ranked_df = running_totals(*args)
        partition_rows = collect_tuples(
            ranked_df.select(spark_partition_id(), "cases_through")
        )
        max_partition_sizes.append(
            max(Counter(partition_id for partition_id, _ in partition_rows).values())
        )
        return ranked_df

    monkeypatch.setattr(binary_metrics, "running_totals", running_totals_spy)
    monkeypatch.setattr(promotion_runs, "SCORES_PER_TASK", 250)
    append_input_file(
        tmp_path,
        "employees",
        [{"employee_id": key, "is_promoted": key // 3000} for key in range(6000)],
    )
    append_input_file(tmp_path, "training_runs", [])
    data_dir = append_input_file(
        tmp_path,
        "promotion_scores",
        [(1, key, "test", key / 6000) for key in range(6000)],
    )
    leaderboard_df = promotion_runs.promotion_run_leaderboard(spark, data_dir)
    assert collect_tuples(leaderboard_df.select("run_id", "position", "pr_area")) == [
        (1, 1, 1.0)
    ]
    assert (
        max_partition_sizes[0] <= 500
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
