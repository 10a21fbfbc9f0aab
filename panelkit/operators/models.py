"""Regression models on an assembled design matrix, fitted with Spark MLlib.

Least squares and ridge use the normal-equation solver, which aggregates the
Gram matrix across partitions and solves the small system on the driver. The
forest uses MLlib's distributed tree learner. Metrics are one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_TYPES = ("linear", "ridge", "rf")


@dataclass(frozen=True)
class ModelConfig:
    """One model of a comparison: display name, type and ridge penalty."""
    name: str
    type: str
    alpha: float | None = None


DEFAULT_MODELS = (
    ModelConfig("Linear_Regression", "linear"),
    ModelConfig("Ridge_Regression", "ridge", 1.0),
    ModelConfig("Random_Forest", "rf"),
)


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: every feature at each split, trees grown to pure leaves."""
    num_trees: int = 100
    seed: int = 42
    max_depth: int = 30
    max_bins: int = 32
    min_instances_per_node: int = 1
    # Node statistics gathered per pass over the data; larger means fewer passes.
    max_memory_mb: int = 256
    # Partitions of the training rows. The bootstrap samples follow the partitioning, so
    # it is fixed: the same rows give the same forest whatever their number.
    partitions: int = 8


def fit_forest(data: DataFrame, label: str, forest: ForestParams,
               features_col: str = "features"):
    """Fit one random forest of ``forest.num_trees`` trees."""
    return RandomForestRegressor(
        featuresCol=features_col, labelCol=label, numTrees=forest.num_trees, seed=forest.seed,
        maxDepth=forest.max_depth, maxBins=forest.max_bins,
        minInstancesPerNode=forest.min_instances_per_node, maxMemoryInMB=forest.max_memory_mb,
        cacheNodeIds=True, featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
        impurity="variance").fit(data)


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Add a vector column of the named double columns, in that order."""
    return VectorAssembler(inputCols=features, outputCol=output,
                           handleInvalid="error").transform(df)


def fit(train: DataFrame, label: str, config: ModelConfig,
        forest: ForestParams = ForestParams(), features_col: str = "features"):
    """Fit one model. ``train`` must hold the assembled features and the label.

    Ridge minimises SSE + alpha * |b|^2 with an unpenalised intercept. MLlib's
    normal solver minimises SSE / (2n) + (lambda / (2 sd_y)) |b|^2 with sd_y the
    population deviation of the label, so lambda = alpha * sd_y / n.
    """
    if config.type == "linear":
        est = LinearRegression(featuresCol=features_col, labelCol=label, solver="normal",
                               regParam=0.0, elasticNetParam=0.0, standardization=False,
                               fitIntercept=True)
    elif config.type == "ridge":
        alpha = 1.0 if config.alpha is None else config.alpha
        stats = train.agg(F.count(F.lit(1)), F.stddev_pop(label)).first()
        n, sd = stats[0], stats[1] or 0.0
        reg = alpha * sd / n if n else 0.0
        est = LinearRegression(featuresCol=features_col, labelCol=label, solver="normal",
                               regParam=reg, elasticNetParam=0.0, standardization=False,
                               fitIntercept=True)
    elif config.type == "rf":
        # A fixed partitioning and row order make the seeded forest repeatable;
        # the persisted copy is rebuilt from its lineage if an executor is lost.
        data = train.repartition(forest.partitions, *train.columns[:2]).sortWithinPartitions(*train.columns[:2]).persist()
        try:
            return fit_forest(data, label, forest, features_col)
        finally:
            data.unpersist()
    else:
        raise ValueError(f"{config.name}: model type {config.type!r} is none of linear, ridge, rf")
    return est.fit(train)


def weights(model, feature_names: list[str]) -> list[tuple[str, float]]:
    """(feature, weight) of a linear model or (feature, importance) of a forest."""
    if hasattr(model, "coefficients"):
        values = model.coefficients.toArray()
    else:
        values = np.asarray(model.featureImportances.toArray()
                            if hasattr(model.featureImportances, "toArray")
                            else model.featureImportances)
    return [(n, float(v)) for n, v in zip(feature_names, values)]


def ranked(df: DataFrame, value: str = "value", name: str = "feature",
           by_magnitude: bool = True, partition: list[str] | None = None) -> DataFrame:
    """Add a 1-based rank by descending |value| (or value), ties by name."""
    key = F.abs(F.col(value)) if by_magnitude else F.col(value)
    w = Window.partitionBy(*(partition or [])).orderBy(key.desc(), F.col(name))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def regression_metrics(pred: DataFrame, actual: str = "actual_zhvi",
                       predicted: str = "predicted_zhvi", by: list[str] | None = None
                       ) -> DataFrame:
    """MAE, RMSE and R^2 (against the mean of these rows), one aggregate per group.

    When all actual values are equal, R^2 is 1 for an exact fit and 0 otherwise.
    """
    e = F.col(predicted) - F.col(actual)
    grouped = pred.groupBy(*(by or []))
    stats = grouped.agg(F.avg(F.abs(e)).alias("mae"),
                        F.avg(e * e).alias("_mse"),
                        F.sum(e * e).alias("_sse"),
                        (F.var_pop(actual) * F.count(actual)).alias("_sst"))
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return stats.select(*(by or []), "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))
