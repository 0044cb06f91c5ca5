"""Feature transforms that are fitted on training data and applied to batch or streaming DataFrames.

Each is a Spark ML estimator and model pair for use in a `FeaturePipeline`, with a helper to fit it standalone:

    pipeline = FeaturePipeline(stages=[MeanImputer(inputCols=["age"]), StandardScaler(inputCols=["age"])])
    scaled = pipeline.fit(train_df).transform(employees)
    scaled = employees.transform(standard_scale(train_df, ["age"]))

Null and NaN are treated as missing. If a column has no values in the training data, outputs that depend on it are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    explode,
    expm1,
    lit,
    log,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from classmill.functions.numeric import (
    clip,
    number,
    present,
    has_multiple_values,
    zero_if_negligible,
)
from classmill.operators.pipelines import (
    FeatureEstimator,
    FeatureModel,
    FeaturePipeline,
    FittedFeatures,
    Stage,
    StageWriter,
    ValueCounts,
    param,
)
from classmill.operators.relational import lookup, nan_to_null
from classmill.workspace import materialize


def product_features(df: DataFrame, pairs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add the product a*b for each named pair of columns."""
    return df.withColumns(
        {name: present(a) * present(b) for name, (a, b) in pairs.items()}
    )


def ratio_features(df: DataFrame, pairs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add the ratio a/(b+1) for each named pair of columns. Division by zero yields null."""
    return df.withColumns(
        {name: try_divide(present(a), present(b) + 1) for name, (a, b) in pairs.items()}
    )


def square_features(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add squared features. `columns` maps each output name to its input column."""
    return product_features(df, {name: (a, a) for name, a in columns.items()})


class FeatureDeriver(Stage, Transformer):
    """Stateless transformer that adds product, ratio and squared features."""

    products = param("products", "by new column, the two to multiply")
    ratios = param("ratios", "by new column, the a and b of a/(b+1)")
    squares = param("squares", "by new column, the one to square")
    DEFAULTS = {"products": {}, "ratios": {}, "squares": {}}

    def columns(self) -> list[str]:
        return [*self["products"], *self["ratios"], *self["squares"]]

    def writes(self) -> set[str]:
        return set(self.columns())

    def _transform(self, df: DataFrame) -> DataFrame:
        return square_features(
            ratio_features(product_features(df, self["products"]), self["ratios"]),
            self["squares"],
        )


class ImputerModel(FeatureModel):
    """Replaces missing values in place."""

    values = param("values", "by column, what takes the place of a missing value")

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_cols = {
            name: coalesce(name, lit(value)) for name, value in self["values"].items()
        }
        return nan_to_null(df).withColumns(imputed_cols)


class MedianImputer(FeatureEstimator):
    """Impute missing values with the interpolated median."""

    def counted(self) -> list[Column]:
        return list(map(present, self["inputCols"]))

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> ImputerModel:
        return ImputerModel(
            values={
                name: counts.quantiles([0.5])[0]
                for name, counts in zip(self["inputCols"], value_counts)
            }
        )


class MeanImputer(FeatureEstimator):
    """Impute missing values with the mean."""

    def aggregates(self) -> list[Column]:
        return [_clamped_mean(present(name)) for name in self["inputCols"]]

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> ImputerModel:
        return ImputerModel(values=dict(zip(self["inputCols"], stats)))


class ModeImputer(FeatureEstimator):
    """Impute missing categorical values with the mode, breaking ties by the smallest value."""

    def counted(self) -> list[Column]:
        return list(map(col, self["inputCols"]))

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> ImputerModel:
        return ImputerModel(
            values={
                name: counts.commonest
                for name, counts in zip(self["inputCols"], value_counts)
            }
        )


class WinsorizerModel(FeatureModel):
    """Adds `<column>_wins`, the value clipped to the fitted bounds."""

    bounds = param("bounds", "by column, the least and the greatest value")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_wins": (
                    number(None) if low is None else clip(present(name), low, high)
                )
                for name, (low, high) in self["bounds"].items()
            }
        )


class Winsorizer(FeatureEstimator):
    """Clip values to a lower and an upper quantile."""

    levels = param("levels", "the low and the high quantile")
    DEFAULTS, SUFFIX = {"levels": [0.01, 0.99]}, "_wins"

    def counted(self) -> list[Column]:
        return list(map(present, self["inputCols"]))

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> WinsorizerModel:
        return WinsorizerModel(
            bounds={
                name: counts.quantiles(self["levels"])
                for name, counts in zip(self["inputCols"], value_counts)
            }
        )


class StandardScalerModel(FeatureModel):
    """Adds `<column>_ss`, the standardised value."""

    moments = param("moments", "by column, the mean and the deviation")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{name}_ss": zero_if_negligible(
                    (present(name) - number(mean)) / stddev
                )
                for name, (mean, stddev) in self["moments"].items()
            }
        )


class StandardScaler(FeatureEstimator):
    """Standardise using the mean and population standard deviation. Constant columns use a scale of 1."""

    SUFFIX = "_ss"

    def aggregates(self) -> list[Column]:
        values = map(present, self["inputCols"])
        return [
            stat
            for value in values
            for stat in (
                _clamped_mean(value),
                when(has_multiple_values(value), stddev_pop(value)),
            )
        ]

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> StandardScalerModel:
        moments = zip(self["inputCols"], stats[::2], stats[1::2])
        return StandardScalerModel(
            moments={name: [mean, stddev or 1.0] for name, mean, stddev in moments}
        )


class TargetEncoderModel(FeatureModel):
    """Adds `<column>_te` from per-column lookup tables (`rates`), whose size grows with the column's cardinality."""

    inputCols = param("inputCols", "the columns to encode")
    overall = param("overall", "the rate of a null or unseen value")

    def __init__(self, rates: Sequence[DataFrame] = (), **values):
        super().__init__(**values)
        self.rates = rates

    def _transform(self, df: DataFrame) -> DataFrame:
        for name, rates in zip(self["inputCols"], self.rates, strict=True):
            df = lookup(df, name, rates, self["overall"])
        return df

    def write(self) -> StageWriter:
        return _TargetEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TargetEncoderModelReader(cls)


class _TargetEncoderModelWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        for i, rates in enumerate(self.instance.rates):
            rates.write.parquet(f"{path}/rates_{i}")
        super().saveImpl(path)


class _TargetEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> TargetEncoderModel:
        model = super().load(path)
        model.rates = [
            self.sparkSession.read.parquet(f"{path}/rates_{i}")
            for i in range(len(model["inputCols"]))
        ]
        return model


class TargetEncoder(FeatureEstimator):
    """Encode each category as its unsmoothed mean label. Null and unseen categories get the global mean."""

    labelCol = param("labelCol", "the column to average")
    SUFFIX = "_te"

    def reads(self) -> set[str]:
        return {*self["inputCols"], self["labelCol"]}

    def aggregates(self) -> list[Column]:
        return [avg(self["labelCol"]).alias("rate")]

    def counted(self) -> list[Column]:
        return list(map(col, self["inputCols"]))

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> TargetEncoderModel:
        """Build one lookup table per column, so a high-cardinality column does not prevent broadcasting the others."""
        column_counts = zip(self["inputCols"], value_counts)
        rates = [
            materialize(
                counts.table.select("value", "figures.rate").toDF(name, f"{name}_te")
            )
            for name, counts in column_counts
        ]
        return TargetEncoderModel(rates, inputCols=self["inputCols"], overall=stats[0])


class BoxCoxModel(FeatureModel):
    """Adds `<column>_box_cox`, the standardised Box-Cox transform of the column's positive values."""

    powers = param(
        "powers",
        "by column, the exponent, the mean logarithm, and the transform's mean and deviation",
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        for name, fitted_params in self["powers"].items():
            exponent, mean_log, mean, stddev = map(number, fitted_params)
            transformed = _box_cox_from_log(log(present(name)) - mean_log, exponent)
            df = df.withColumn(f"{name}_box_cox", (transformed - mean) / stddev)
        return df

    def exponent(self, column: str) -> float | None:
        return self["powers"][column][0]


class BoxCox(FeatureEstimator):
    """Remove skew with the maximum-likelihood Box-Cox exponent, searched over [-5, 5] in steps of 0.001.

    After dividing the values by their geometric mean, maximising the likelihood is equivalent to minimising
    the variance. The likelihood is concave in the exponent (Kouider and Chen 1995), so a coarse-to-fine
    grid search finds the same optimum as an exhaustive search.
    """

    SUFFIX = "_box_cox"

    def counted(self) -> list[Column]:
        return [log(present(name)) for name in self["inputCols"]]

    def model(
        self, stats: Sequence, value_counts: Sequence[ValueCounts]
    ) -> BoxCoxModel:
        fitted_params = [
            _fit_box_cox_params(counts.table) if counts.size > 1 else [None] * 4
            for counts in value_counts
        ]
        return BoxCoxModel(powers=dict(zip(self["inputCols"], fitted_params)))


class PCA2DModel(FeatureModel):
    """Adds one column per principal axis, holding its dot product with the centred features."""

    means = param("means", "by column, its mean")
    axes = param("axes", "by new column, the weight of each centred column")

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = [present(name) - number(mean) for name, mean in self["means"].items()]
        return df.withColumns(
            {
                name: sum(value * weight for value, weight in zip(centred, axis))
                for name, axis in self["axes"].items()
            }
        )


class PCA2D(FeatureEstimator):
    """Project onto the first two principal components, as columns `x` and `y`."""

    upwardCol = param(
        "upwardCol", "the input towards whose greater values both axes point"
    )

    def writes(self) -> set[str]:
        return {"x", "y"}

    def aggregates(self) -> list[Column]:
        values = list(map(present, self["inputCols"]))
        return [
            *map(avg, values),
            *[covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)],
        ]

    def model(self, stats: Sequence, value_counts: Sequence[ValueCounts]) -> PCA2DModel:
        columns = list(self["inputCols"])
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = [
            cov or 0.0 for cov in stats[len(columns) :]
        ]
        axes = np.linalg.eigh(covariance, UPLO="U").eigenvectors.T[::-1][:2]
        axes = np.where(axes[:, [columns.index(self["upwardCol"])]] < 0, -axes, axes)
        return PCA2DModel(
            means=dict(zip(columns, stats)), axes=dict(zip("xy", axes.tolist()))
        )


def prepare_features(train_df: DataFrame, stages: Sequence[Stage]) -> FittedFeatures:
    """Fit each stage on the training data as transformed by the preceding stages."""
    return FeaturePipeline(stages=list(stages)).fit(train_df)


def impute_median(train_df: DataFrame, columns: Sequence[str]) -> ImputerModel:
    """Fit `MedianImputer`."""
    return MedianImputer(inputCols=columns).fit(train_df)


def impute_mean(train_df: DataFrame, columns: Sequence[str]) -> ImputerModel:
    """Fit `MeanImputer`."""
    return MeanImputer(inputCols=columns).fit(train_df)


def impute_mode(train_df: DataFrame, columns: Sequence[str]) -> ImputerModel:
    """Fit `ModeImputer`."""
    return ModeImputer(inputCols=columns).fit(train_df)


def winsorize(
    train_df: DataFrame, columns: Sequence[str], low: float = 0.01, high: float = 0.99
) -> WinsorizerModel:
    """Fit `Winsorizer` for the `low` and `high` quantiles."""
    return Winsorizer(inputCols=columns, levels=[low, high]).fit(train_df)


def standard_scale(train_df: DataFrame, columns: Sequence[str]) -> StandardScalerModel:
    """Fit `StandardScaler`."""
    return StandardScaler(inputCols=columns).fit(train_df)


def target_encode(
    train_df: DataFrame, columns: Sequence[str], label_col: str
) -> TargetEncoderModel:
    """Fit `TargetEncoder`."""
    return TargetEncoder(inputCols=columns, labelCol=label_col).fit(train_df)


def box_cox(train_df: DataFrame, column: str) -> BoxCoxModel:
    """Fit `BoxCox` on one column."""
    return BoxCox(inputCols=[column]).fit(train_df)


def project_2d(train_df: DataFrame, columns: Sequence[str], upward: str) -> PCA2DModel:
    """Fit `PCA2D`, orienting both components so that the `upward` column has a non-negative loading."""
    return PCA2D(inputCols=columns, upwardCol=upward).fit(train_df)


def _fit_box_cox_params(log_counts: DataFrame) -> list[float]:
    count, log_value = col("count"), col("value")
    (mean_log,) = log_counts.agg(F.sum(log_value * count) / F.sum(count)).first()
    transformed = _box_cox_from_log(log_value - mean_log, col("thousandths") / 1000)
    mean = F.sum(count * transformed) / F.sum(count)
    variance = F.sum(count * transformed * transformed) / F.sum(count) - mean * mean

    def search_grid(start: int, stop: int, step: int):
        grid = sequence(lit(max(start, -5000)), lit(min(stop, 5000)), lit(step))
        candidates = log_counts.withColumn("thousandths", explode(grid)).groupBy(
            "thousandths"
        )
        return (
            candidates.agg(mean.alias("mean"), variance.alias("variance"))
            .orderBy("variance", "thousandths")
            .first()
        )

    coarse_best = search_grid(-5000, 5000, 100).thousandths
    best = search_grid(coarse_best - 100, coarse_best + 100, 1)
    return [best.thousandths / 1000, mean_log, best.mean, best.variance**0.5]


def _clamped_mean(value: Column) -> Column:
    """Return a mean aggregate clamped to [min, max], so that the mean of a constant column is exact."""
    return clip(avg(value), F.min(value), F.max(value))


def _box_cox_from_log(log_value: Column, exponent: Column) -> Column:
    return when(exponent == 0, log_value).otherwise(
        expm1(exponent * log_value) / exponent
    )
