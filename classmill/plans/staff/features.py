"""Feature engineering for the staff table.

Every job deduplicates employees, uses the same split, fits on the training rows only, and applies the same
transformations to all splits, which prevents data leakage from the held-out employees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if

from classmill.functions.numeric import ZERO_TOLERANCE, number, sample_skew
from classmill.operators.association import label_association, select_features
from classmill.operators.features import (
    FeatureDeriver,
    MeanImputer,
    MedianImputer,
    ModeImputer,
    StandardScaler,
    TargetEncoder,
    Winsorizer,
    box_cox,
    prepare_features,
    project_2d,
    target_encode,
    winsorize,
)
from classmill.operators.pipelines import FittedFeatures, Stage
from classmill.operators.profiling import summarize
from classmill.operators.relational import evaluate_once, select_columns
from classmill.operators.sampling import in_split, sample_n, stratified_split
from classmill.plans.staff.table import (
    CATEGORIES,
    ID,
    LABEL,
    NUMERIC,
    deduplicate_staff,
    read_staff,
    split_staff,
)
from classmill.sources.feature_store import save_features
from classmill.sources.sinks import write_table
from classmill.workspace import materialize, resolve_output_folder

RATING = "previous_year_rating"
SCORE = "avg_training_score"
SERVICE = "length_of_service"
AWARD = "awards_won"
RAW_INPUTS = [RATING, SCORE, AWARD]

NUMERIC_IMPUTERS = [MedianImputer(inputCols=[RATING]), MeanImputer(inputCols=[SCORE])]
ALL_IMPUTERS = [*NUMERIC_IMPUTERS, ModeImputer(inputCols=["education"])]
INTERACTIONS = FeatureDeriver(
    products={
        "training_x_rating": (SCORE, RATING),
        "training_x_service": (SCORE, SERVICE),
        "rating_x_service": (RATING, SERVICE),
    },
    ratios={
        "training_per_service": (SCORE, SERVICE),
        "training_per_age": (SCORE, "age"),
    },
    squares={"training_sq": SCORE, "service_sq": SERVICE, "rating_sq": RATING},
)


@dataclass(frozen=True)
class FeatureSet:
    """Pipeline stages over the rating, training score and award, and the feature `columns` used as model inputs."""

    recipe: Sequence[Stage]
    columns: Sequence[str]

    def prepare(self, staff: DataFrame) -> tuple[DataFrame, FittedFeatures]:
        """Return each employee's ID, `split_name`, `label` and features, along with the fitted pipeline."""
        employees = split_staff(staff, RAW_INPUTS)
        pipeline = prepare_features(in_split(employees, "train"), self.recipe)
        return (
            pipeline(employees).select(
                ID, "split_name", col(LABEL).alias("label"), *self.columns
            ),
            pipeline,
        )

    def publish(self, staff: DataFrame, out_dir: str) -> DataFrame:
        """Write `features`, partitioned by split, and `fitted_features`, then return the features table."""
        features, pipeline = self.prepare(staff)
        save_features(staff.sparkSession, pipeline, f"{out_dir}/fitted_features")
        return write_table(features, f"{out_dir}/features", ["split_name"])

    def examples(self, features: DataFrame) -> DataFrame:
        """Assemble the feature columns into a vector, in the schema that rebalancing and training expect."""
        vector = array([col(name).cast("double") for name in self.columns])
        assembled = evaluate_once(features, {"features": vector})
        return assembled.select(
            col(ID).alias("row_id"), "split_name", "label", "features"
        )


def _scaled_column_names(columns: Sequence[str]) -> list[str]:
    return [f"{name}_ss" for name in columns]


_SIX_FEATURES_TO_SCALE = [
    RATING,
    SCORE,
    "training_x_rating",
    "training_sq",
    f"{RATING}_wins",
]
SIX_FEATURES = FeatureSet(
    recipe=[
        *NUMERIC_IMPUTERS,
        FeatureDeriver(
            products={"training_x_rating": (SCORE, RATING)},
            squares={"training_sq": SCORE},
        ),
        Winsorizer(inputCols=[RATING]),
        StandardScaler(inputCols=_SIX_FEATURES_TO_SCALE),
    ],
    columns=[AWARD, *_scaled_column_names(_SIX_FEATURES_TO_SCALE)],
)

_FOUR_FEATURES_TO_SCALE = [RATING, SCORE, f"{RATING}_wins"]
FOUR_FEATURES = FeatureSet(
    recipe=[
        *NUMERIC_IMPUTERS,
        Winsorizer(inputCols=[RATING]),
        TargetEncoder(inputCols=[AWARD], labelCol=LABEL),
        StandardScaler(inputCols=_FOUR_FEATURES_TO_SCALE),
    ],
    columns=[*_scaled_column_names(_FOUR_FEATURES_TO_SCALE), f"{AWARD}_te"],
)


def employee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the employees 72/8/20 into train, val and test, stratified by the promotion label."""
    return split_staff(read_staff(spark, data_dir)).withColumnRenamed(LABEL, "label")


def employee_split_many_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the employees 72/8/20, stratified by department and region regardless of stratum size."""
    strata_columns = ["department", "region"]
    return stratified_split(
        deduplicate_staff(read_staff(spark, data_dir), strata_columns),
        ID,
        strata_columns,
    )


def employee_train_sample(
    spark: SparkSession, data_dir: str, size: int = 5000
) -> DataFrame:
    """Return a reproducible random sample of `size` training rows, for tools that cannot handle the full split."""
    staff = read_staff(spark, data_dir)
    return sample_n(
        in_split(split_staff(staff, staff.columns), "train"), ID, size
    ).drop("split_name")


def promotion_features_six(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build six features: the award, and the standardised rating, score, their product, score squared and clipped rating.

    Writes `features` and, for transforming new rows, `fitted_features`.
    """
    return SIX_FEATURES.publish(
        read_staff(spark, data_dir),
        resolve_output_folder(spark, out_dir, "promotion_features_six"),
    )


def promotion_features_four(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build four features: the standardised rating, score and clipped rating, and the target-encoded award.

    Writes `features` and, for transforming new rows, `fitted_features`.
    """
    return FOUR_FEATURES.publish(
        read_staff(spark, data_dir),
        resolve_output_folder(spark, out_dir, "promotion_features_four"),
    )


def employee_impute_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the rating (median), score (mean) and education (mode), then add interaction features."""
    employees = split_staff(
        read_staff(spark, data_dir), ["education", RATING, SCORE, SERVICE, "age"]
    )
    transformed = _fit_transform(employees, [*ALL_IMPUTERS, INTERACTIONS])
    return transformed.select(
        ID, "split_name", "education", RATING, SCORE, *INTERACTIONS.columns()
    )


def employee_clip_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each numeric column to its 1st and 99th percentiles, then standardise it. Nulls are preserved."""
    clipped_columns = [f"{name}_wins" for name in NUMERIC]
    stages = [Winsorizer(inputCols=NUMERIC), StandardScaler(inputCols=clipped_columns)]
    transformed = _fit_transform(
        split_staff(read_staff(spark, data_dir), NUMERIC), stages
    )
    return transformed.select(
        ID,
        "split_name",
        *[f"{name}{suffix}" for name in clipped_columns for suffix in ("", "_ss")],
    )


def employee_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the categorical columns using each category's promotion rate in the train split."""
    employees = split_staff(read_staff(spark, data_dir), CATEGORIES)
    encode = target_encode(in_split(employees, "train"), CATEGORIES, LABEL)
    return select_columns(encode(employees), keep=[ID, "split_name"], suffix="_te")


def feature_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train-split skewness before and after clipping, to find numeric columns that still need a transform."""
    train = in_split(split_staff(read_staff(spark, data_dir), NUMERIC), "train")

    def build_aggregations(name: str) -> dict[str, Column]:
        raw, clipped = col(name), col(f"{name}_wins")
        return {
            "skew_before": sample_skew(raw),
            "skew_after": sample_skew(clipped),
            "clipped_count": count_if(F.abs(clipped - raw) > ZERO_TOLERANCE),
        }

    return summarize(
        train.transform(winsorize(train, NUMERIC)), NUMERIC, build_aggregations
    )


def service_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Box-Cox transform to reduce skewness in length of service, and include the fitted `exponent`."""
    employees = split_staff(read_staff(spark, data_dir), [SERVICE])
    transformer = box_cox(in_split(employees, "train"), SERVICE)
    exponent = number(transformer.exponent(SERVICE)).alias("exponent")
    return transformer(employees).select(
        ID, "split_name", exponent, col(f"{SERVICE}_box_cox").alias("service_box_cox")
    )


def promotion_association_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw and derived features by their association with the promotion label in the train split."""
    train = _prepare_train_split(spark, data_dir, [*ALL_IMPUTERS, INTERACTIONS])
    return label_association(
        train, [*NUMERIC, *INTERACTIONS.columns(), LABEL], CATEGORIES, LABEL
    )


def feature_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each raw column's association with the promotion label and select those scoring at least 0.1.

    Writes `selected`: all splits with the ID, the label and only the selected columns, with missing values imputed.
    """
    employees = _fit_transform(
        split_staff(read_staff(spark, data_dir), [*NUMERIC, *CATEGORIES]), ALL_IMPUTERS
    )
    report = materialize(
        select_features(in_split(employees, "train"), NUMERIC, CATEGORIES, LABEL)
    )
    dropped_columns = [row.feature for row in report.collect() if not row.kept]
    out_dir = resolve_output_folder(spark, out_dir, "feature_selection")
    write_table(
        select_columns(employees, drop=dropped_columns),
        f"{out_dir}/selected",
        ["split_name"],
    )
    return report


def employee_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the train split onto the first two principal components of the six features to show class overlap."""
    features, _ = SIX_FEATURES.prepare(read_staff(spark, data_dir))
    train = in_split(features, "train")
    project = project_2d(train, SIX_FEATURES.columns, upward=f"{SCORE}_ss")
    return project(train).select(ID, "label", "x", "y")


def _fit_transform(employees: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    return employees.transform(prepare_features(in_split(employees, "train"), stages))


def _prepare_train_split(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    train = in_split(
        split_staff(read_staff(spark, data_dir), [*NUMERIC, *CATEGORIES]), "train"
    )
    return train.transform(prepare_features(train, stages))
