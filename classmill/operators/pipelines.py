"""Spark ML feature stages that share scans during fitting.

A `FeatureEstimator` does not scan the training data itself. It declares the aggregates and value counts it needs and
builds its model from the results, so a `FeaturePipeline` can fit independent stages in a single scan. The stages also
work in a plain `Pipeline` alongside MLlib's, and can be loaded with `PipelineModel.load`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, grouping_id, min_by, struct, when

from classmill.operators.quantiles import quantiles_from_counts
from classmill.operators.relational import nan_to_null
from classmill.workspace import (
    materialize_with_metrics,
    drop_scratch_tables,
    write_file,
)


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes keyword parameters, falls back to `DEFAULTS`, and exposes them as `stage[name]`."""

    DEFAULTS: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**values)

    def __getitem__(self, name: str):
        return self.getOrDefault(name)

    def writes(self) -> set[str] | None:
        """Return the columns that the stage adds or modifies, or None if it could write any column."""
        return None

    def write(self) -> DefaultParamsWriter:
        return StageWriter(self)


class StageWriter(DefaultParamsWriter):
    """Writes the single line of metadata in Spark ML's format without launching a Spark job."""

    def saveImpl(self, path: str) -> None:
        metadata = self._get_metadata_to_save(self.instance, self.sparkSession)
        write_file(self.sparkSession, f"{path}/metadata/part-00000", metadata.encode())


class FeatureModel(Stage, Model):
    """A fitted stage for batch or streaming DataFrames. It is callable, so `df.transform(model)` applies it."""

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.transform(df)


class FeatureEstimator(Stage, Estimator):
    """A stage that is fitted on its `inputCols`."""

    inputCols = param("inputCols", "the columns to learn from")
    # Appended to each input column name to form the output column name.
    SUFFIX = ""

    def reads(self) -> set[str]:
        """Return the columns that the fitted values depend on."""
        return set(self["inputCols"])

    def writes(self) -> set[str]:
        return {f"{name}{self.SUFFIX}" for name in self["inputCols"]}

    def aggregates(self) -> list[Column]:
        """Return the aggregates to compute over all training rows and for each counted value."""
        return []

    def counted(self) -> list[Column]:
        """Return the columns or expressions that need value counts."""
        return []

    def model(self, stats: Sequence, counts: Sequence[ValueCounts]) -> FeatureModel:
        """Build the fitted model from the results of `aggregates` (all null for empty input) and `counted`."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        return fit_together(dataset, [self])[0]


class ValueCounts(NamedTuple):
    """A `table` of a column's `size` distinct non-missing values: `value`, `count` and aggregates in `figures`.

    `commonest` is the mode; ties resolve to the smallest value.
    """

    table: DataFrame
    size: int
    commonest: object

    def quantiles(self, levels: Sequence[float]) -> list[float | None]:
        """Return exact, interpolated quantiles, or None for each level if there are no values."""
        return (
            quantiles_from_counts(self.table, self.size, levels)
            if self.size
            else [None] * len(levels)
        )


class FittedFeatures(PipelineModel):
    """A fitted pipeline that can also be called on a DataFrame."""

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.transform(df)


class FeaturePipeline(Pipeline):
    """A `Pipeline` that defers fitting a stage until a later one needs its output, then fits all pending stages."""

    def _fit(self, dataset: DataFrame) -> FittedFeatures:
        fitted: list[Transformer] = []
        for stage_group in _group_independent_stages(self.getStages()):
            train_df = FittedFeatures(fitted).transform(dataset)
            estimators = [
                stage for stage in stage_group if isinstance(stage, FeatureEstimator)
            ]
            models = dict(zip(estimators, fit_together(train_df, estimators)))
            for stage in stage_group:
                fitted.append(
                    models.get(stage)
                    or (stage.fit(train_df) if isinstance(stage, Estimator) else stage)
                )
        return FittedFeatures(fitted)


def fit_together(
    train_df: DataFrame, estimators: Sequence[FeatureEstimator]
) -> list[FeatureModel]:
    """Fit independent estimators in a single scan, with one grouping set per counted column."""
    agg_exprs = [estimator.aggregates() for estimator in estimators]
    stat_cols = [
        struct(count("*"), *exprs).alias(f"figures_{i}")
        for i, exprs in enumerate(agg_exprs)
    ]
    keys = {
        f"value_{i}_{j}": (i, col)
        for i, est in enumerate(estimators)
        for j, col in enumerate(est.counted())
    }
    if not keys:
        totals = train_df.agg(*stat_cols).first() if stat_cols else []
        return [
            estimator.model(stats[1:], [])
            for estimator, stats in zip(estimators, totals)
        ]

    def cardinality_and_mode(name: str) -> Column:
        rank = when(F.col(name).isNotNull(), struct(-F.col("count"), name))
        return struct(count(name), min_by(name, rank))

    keyed = nan_to_null(train_df).withColumns(
        {name: col for name, (_, col) in keys.items()}
    )
    grouped = keyed.groupingSets([[], *[[name] for name in keys]], *keys)
    is_total = (grouping_id() == (1 << len(keys)) - 1).alias("is_total")
    total_exprs = [
        first(when(F.col("is_total"), F.col(f"figures_{i}")), True)
        for i in range(len(stat_cols))
    ]
    aggregated, *metrics = materialize_with_metrics(
        grouped.agg(is_total, count("*").alias("count"), *stat_cols),
        *map(cardinality_and_mode, keys),
        *total_exprs,
    )
    counts = [[] for _ in estimators]
    for (name, (i, _)), summary in zip(keys.items(), metrics):
        column_counts = aggregated.filter(F.col(name).isNotNull()).select(
            name, "count", f"figures_{i}"
        )
        counts[i].append(
            ValueCounts(column_counts.toDF("value", "count", "figures"), *summary)
        )
    totals = [
        stats[1:] if stats else [None] * len(exprs)
        for stats, exprs in zip(metrics[len(keys) :], agg_exprs)
    ]
    models = [
        estimator.model(*model_args)
        for estimator, *model_args in zip(estimators, totals, counts)
    ]
    drop_scratch_tables(aggregated)
    return models


def _group_independent_stages(stages: Sequence[Estimator | Transformer]) -> list[list]:
    """Group consecutive stages so that no estimator reads a column written by an earlier stage in its group."""
    groups, written_cols = [], None
    for stage in stages:
        output_cols = stage.writes() if isinstance(stage, Stage) else None
        if (
            written_cols is None
            or output_cols is None
            or isinstance(stage, Estimator)
            and stage.reads() & written_cols
        ):
            groups, written_cols = [*groups, []], set()
        groups[-1].append(stage)
        written_cols = None if output_cols is None else written_cols | output_cols
    return groups
