"""Nearest-neighbour search, and resampling to correct the promotion class imbalance in the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, size, sqrt

from classmill.operators.clustering import k_means
from classmill.operators.features import standard_scale
from classmill.operators.neighbours import approximate_neighbours, nearest_neighbours
from classmill.operators.ordering import with_row_number
from classmill.operators.rebalancing import (
    class_counts,
    cluster_centroids,
    edited_neighbours,
    smote,
    smote_enn,
)
from classmill.operators.relational import drop_missing
from classmill.operators.sampling import in_split
from classmill.plans.staff.features import FOUR_FEATURES, SIX_FEATURES, FeatureSet
from classmill.plans.staff.table import ID, NUMERIC, deduplicate_staff, read_staff
from classmill.sources.sinks import write_table
from classmill.sources.tables import read_table, create_small_df
from classmill.workspace import resolve_output_folder

EMBEDDING_SIZE = 64


def employee_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's five exact nearest neighbours on the numeric features, scaled by standard deviation.

    Employees with a missing numeric value are excluded. Ties are broken by the smaller ID.
    """
    return _explode_neighbours(
        nearest_neighbours(_scale_numeric_features(spark, data_dir)[0], [ID], 5), ID
    )


def employee_prototypes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    employees_each: int = 100,
) -> DataFrame:
    """Cluster staff with k-means into one prototype per `employees_each` employees, with cluster size in `members`.

    Uses the same distance as `employee_nearest_neighbours`. The five numeric columns hold the cluster means. Writes
    `losses`, the sum of squared distances at the start of each iteration over all employees.
    """
    employees, stddevs = _scale_numeric_features(spark, data_dir)
    centroids, _, losses = k_means(
        employees, len(NUMERIC), -(-employees.count() // employees_each)
    )
    loss_df = create_small_df(
        spark,
        [{"round": i, "loss": loss} for i, loss in enumerate(losses)],
        "round int, loss double",
    )
    write_table(
        loss_df.coalesce(1),
        f"{resolve_output_folder(spark, out_dir, 'employee_prototypes')}/losses",
    )
    means = [
        (col("features")[i] * stddevs[name]).alias(name)
        for i, name in enumerate(NUMERIC)
    ]
    return with_row_number(centroids, ["features"]).select(
        col("position").alias("prototype"), "members", *means
    )


def embedding_nearest_neighbours_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find five approximate nearest neighbours, with exact distances, for each valid 64-dimensional embedding."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        size("embedding") == EMBEDDING_SIZE
    )
    neighbours = approximate_neighbours(
        embeddings.select("vec_id", col("embedding").alias("features")), ["vec_id"], 5
    )
    pairs = _explode_neighbours(neighbours, "vec_id")
    return pairs.withColumn("distance", sqrt("squared_distance")).drop(
        "squared_distance"
    )


def promotion_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the four-feature training set with SMOTE until the minority class is a third of the majority."""
    return smote(_train_examples(spark, data_dir, FOUR_FEATURES))


def promotion_edited_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows of the six-feature training set whose three nearest neighbours all share their label."""
    flagged = edited_neighbours(
        _train_examples(spark, data_dir, SIX_FEATURES), ["row_id"]
    )
    return flagged.select(col("row_id").alias(ID), "label", "agreeing", "kept")


def promotion_oversample_and_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply SMOTE-ENN to the six-feature training set: balance the classes, then flag rows whose neighbours agree.

    Writes `training_rows` partitioned by `kept`, and `class_counts` before and after resampling.
    """
    out_dir = resolve_output_folder(spark, out_dir, "promotion_oversample_and_clean")
    train = _train_examples(spark, data_dir, SIX_FEATURES)
    flagged = write_table(smote_enn(train), f"{out_dir}/training_rows", ["kept"])
    write_table(
        class_counts(flagged.filter(~col("synthetic")), flagged.filter("kept")),
        f"{out_dir}/class_counts",
    )
    return flagged


def promotion_cluster_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Undersample the six-feature training set, replacing the majority class with one centroid per minority row.

    Writes the result as `training_rows`, and `class_counts` before and after resampling.
    """
    out_dir = resolve_output_folder(spark, out_dir, "promotion_cluster_centroids")
    train = _train_examples(spark, data_dir, SIX_FEATURES)
    balanced = write_table(cluster_centroids(train), f"{out_dir}/training_rows")
    write_table(class_counts(train, balanced), f"{out_dir}/class_counts")
    return balanced


def _scale_numeric_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Return unit-variance `features` for employees with no missing numeric values, and the standard deviations."""
    complete_rows = drop_missing(
        deduplicate_staff(read_staff(spark, data_dir), NUMERIC), NUMERIC
    )
    stddevs = {
        name: stddev
        for name, (_, stddev) in standard_scale(complete_rows, NUMERIC)[
            "moments"
        ].items()
    }
    vector = array([col(name) / stddevs[name] for name in NUMERIC])
    return complete_rows.select(ID, vector.alias("features")), stddevs


def _train_examples(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> DataFrame:
    features, _ = feature_set.prepare(read_staff(spark, data_dir))
    return in_split(feature_set.examples(features), "train").drop("split_name")


def _explode_neighbours(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, posexplode("neighbours").alias("place", "neighbour")).select(
        key,
        (col("place") + 1).alias("position"),
        col("neighbour")[key].alias("neighbour_id"),
        "neighbour.squared_distance",
    )
