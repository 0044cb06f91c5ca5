from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from classmill.operators import relational
from tests.support import NAN, get_executed_plan, create_df, settings, collect_tuples


@pytest.fixture
def people(spark):
    values = [(1, "a", 0, 1.0), (2, None, 1, NAN), (3, "b", 1, 9.0), (4, "a", 1, None)]
    return create_df(spark, values, "id long, team string, flag int, score_ss double")


def test_integer_cast_to_category_is_categorical_until_cast_back(people):
    cast_df = relational.cast_columns(people, {"id": "id", "flag": "category"})
    assert relational.select_by_type(cast_df, "numeric").columns == ["score_ss"]
    assert relational.select_by_type(cast_df, "category").columns == ["team", "flag"]
    restored_df = relational.cast_columns(cast_df, {"flag": "bigint"})
    assert relational.select_by_type(restored_df, "numeric").dtypes == [
        ("flag", "bigint"),
        ("score_ss", "double"),
    ]


def test_selects_columns_by_list_and_by_pattern(people):
    assert relational.select_columns(people, drop=["id"]).columns == [
        "team",
        "flag",
        "score_ss",
    ]
    assert relational.select_columns(people, keep=["flag", "id"]).columns == [
        "flag",
        "id",
    ]
    assert relational.select_columns(people, keep=["id"], suffix="_ss").columns == [
        "id",
        "score_ss",
    ]
    assert relational.select_columns(people, prefix="te").columns == ["team"]


def test_filters_never_match_missing_values(people):
    def collect_ids(df):
        return [row[0] for row in collect_tuples(df, "id")]

    assert collect_ids(relational.filter_equals(people, team="a", flag=1)) == [4]
    assert collect_ids(relational.filter_outside(people, "score_ss", 1.0, 5.0)) == [3]
    assert collect_ids(relational.drop_missing(people, ["score_ss"])) == [1, 3]


def test_lookup_uses_default_for_unmatched_keys(spark, people):
    lookup_df = create_df(spark, [("a", 0.25)], "team string, rate double")
    result_df = relational.lookup(people, "team", lookup_df, default=0.5)
    assert collect_tuples(result_df.select("id", "rate"), "id") == [
        (1, 0.25),
        (2, 0.5),
        (3, 0.5),
        (4, 0.25),
    ]


def test_duplicate_labels_do_not_duplicate_joined_rows(people):
    labelled_df = relational.attach_labels(
        people.select("id"), people.union(people).filter("id < 3"), "id", "flag"
    )
    assert collect_tuples(labelled_df, "id") == [(1, 0), (2, 1)]


def test_aqe_skew_join_applies_after_grouping_by_join_key(spark, as_if_large):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            relational.attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, as_if_large):
    key = when(col("id") % 2 == 1, col("id") % 500)
    skewed_df = spark.range(8000).withColumn("key", key)
    counts_df = skewed_df.filter(~col("key").eqNullSafe(7)).groupBy("key").count()
    salted_df = relational.salted_left_join(
        skewed_df, counts_df, "key", ["id"], rows_per_salt=50
    )
    actual = collect_tuples(salted_df.withColumn("task", spark_partition_id()), "id")
    assert [row[:-1] for row in actual] == collect_tuples(
        relational.attach(skewed_df, counts_df, ["key"], "left"), "id"
    )
    assert max(Counter(row[-1] for row in actual).values()) < 8000 / 4
