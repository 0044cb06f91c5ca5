import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from classmill.operators import sampling
from tests.support import create_df, rows, collect_tuples


def md5_hex(text):
    return hashlib.md5(text.encode()).hexdigest()


def create_labelled_df(spark, num_rows, classes=2):
    return spark.range(num_rows).withColumn(
        "label", when(col("id") % 12 < classes, col("id") % 12).otherwise(0)
    )


@pytest.mark.parametrize("few_classes", [True, False])
def test_split_sizes_are_exact(spark, few_classes):
    split_df = sampling.stratified_split(
        create_labelled_df(spark, 54_808), "id", "label", few_classes=few_classes
    )
    assert dict(collect_tuples(split_df.groupBy("split_name").count())) == {
        "train": 39_461,
        "val": 4_385,
        "test": 10_962,
    }


def test_multi_pass_split_matches_sort_based_split(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(sampling, "BUCKETS", 16)
    df = create_labelled_df(spark, 6000, classes=3).repartition(5)
    actual = rows(sampling.stratified_split(df, "id", "label", few_classes=True), "id")
    assert actual == rows(sampling.stratified_split(df, "id", "label"), "id")
    for label, sizes in {
        0: (1000, 400, 3600),
        1: (100, 40, 360),
        2: (100, 40, 360),
    }.items():
        class_rows = [row for row in actual if row["label"] == label]
        sorted_by_hash = sorted(
            (md5_hex(f"42:split:{row['id']}"), row["split_name"]) for row in class_rows
        )
        assert [name for _, name in sorted_by_hash] == ["test"] * sizes[0] + [
            "val"
        ] * sizes[1] + ["train"] * sizes[2]


@pytest.mark.parametrize(
    "count, expected",
    [(0, {}), (1, {"test": 1}), (3, {"test": 1, "val": 1, "train": 1})],
)
@pytest.mark.parametrize("few_classes", [True, False])
def test_tiny_tables_fill_test_split_first(spark, count, expected, few_classes):
    split_df = sampling.stratified_split(
        create_labelled_df(spark, count), "id", "label", few_classes=few_classes
    )
    assert Counter(row["split_name"] for row in rows(split_df)) == expected


def test_few_classes_option_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="classes"):
        sampling.stratified_split(
            spark.range(1000).withColumn("label", col("id")),
            "id",
            "label",
            few_classes=True,
        )


def test_split_of_skewed_high_cardinality_strata_matches_sort_based_split(
    spark, as_if_large
):
    kind = "if(id % 3 = 0, NULL, pmod(hash(id), 5100)) AS kind"
    df = spark.range(90_000).selectExpr("id", kind, "id % 3 = 1 AS side")
    strata = {}
    for key, kind, side, split_name in collect_tuples(
        sampling.stratified_split(df, "id", ["kind", "side"])
    ):
        strata.setdefault((-1 if kind is None else kind, side), []).append(
            (md5_hex(f"42:split:{key}"), split_name)
        )
    test_sizes = sampling.apportion(
        18_000, {stratum: len(members) for stratum, members in strata.items()}
    )
    val_sizes = sampling.apportion(
        7_200,
        {
            stratum: len(members) - test_sizes[stratum]
            for stratum, members in strata.items()
        },
    )
    assert len(strata) > 10_000 and sum(map(len, strata.values())) == 90_000
    for stratum, members in strata.items():
        expected = (
            ["test"] * test_sizes[stratum]
            + ["val"] * val_sizes[stratum]
            + ["train"] * (len(members) - test_sizes[stratum] - val_sizes[stratum])
        )
        assert [split_name for _, split_name in sorted(members)] == expected


def test_apportion_uses_largest_remainder_and_breaks_ties_by_smallest_key():
    assert sampling.apportion(3, {1: 5, 0: 5}) == {0: 2, 1: 1}
    assert sampling.apportion(2, {0: 7, 1: 3}) == {0: 1, 1: 1}


def test_each_epoch_is_reshuffled_and_only_last_batch_is_partial(spark, as_if_large):
    shuffled_df = sampling.shuffle_epochs(spark.range(70), "id", epochs=2)
    actual = rows(
        sampling.assign_batches(shuffled_df, ["shuffle_key"], by=["epoch"]),
        "epoch",
        "position",
    )
    for epoch in (0, 1):
        epoch_rows = [row for row in actual if row["epoch"] == epoch]
        assert [row["id"] for row in epoch_rows] == sorted(
            range(70), key=lambda key: md5_hex(f"42:{epoch}:{key}")
        )
        assert [(row["batch"], row["batch_size"]) for row in epoch_rows] == [
            (0, 32)
        ] * 32 + [(1, 32)] * 32 + [(2, 6)] * 6


@pytest.mark.parametrize("lowest_digest", ["0", "8"])
def test_sample_n_selects_smallest_hashes_even_when_skewed(spark, lowest_digest):
    keys = sorted((md5_hex(f"42:sample:{key}"), key) for key in range(3000))
    keys = [(key,) for digest, key in keys if digest >= lowest_digest]
    assert (
        collect_tuples(
            sampling.sample_n(create_df(spark, sorted(keys), "id long"), "id", 20)
        )
        == keys[:20]
    )
