"""Summary statistics for all image datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from classmill.operators.profiling import dataset_info
from classmill.plans.pictures.digits import validate_digit_files
from classmill.plans.pictures.flowers import validate_pictures, read_shards
from classmill.plans.pictures.pets import check_photos
from classmill.sources.sinks import filter_valid_rows


def image_dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile valid examples and their labels by dataset, split and tensor shape, as a check before training."""
    datasets = [
        ("digits", 1, validate_digit_files(spark, data_dir)),
        ("flowers", 3, validate_pictures(read_shards(spark, data_dir))),
        ("pets", 3, check_photos(spark, data_dir).withColumn("split_name", lit("all"))),
    ]
    metadata_dfs = [
        filter_valid_rows(validated).select(
            lit(name).alias("dataset"),
            "split_name",
            "height",
            "width",
            lit(channels).alias("channels"),
            "label",
        )
        for name, channels, validated in datasets
    ]
    return dataset_info(
        reduce(DataFrame.union, metadata_dfs), ["dataset", "split_name"]
    )
