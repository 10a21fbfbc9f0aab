"""Indicator features and linear models for any number of categories.

Indicators are sparse vectors, not columns: a row stores one entry per category column
however many categories there are. A row has at most one indicator of the last category
column, so the weights of these follow from sums per category once the other weights are
known. Those are solved first, from one small matrix. What grows with the categories is one
weight each on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.moments import dot, products
from panelkit.session import checkpointed

MOST_SHARED = 200  # features, besides the last category column, that are solved without iterations
MOST_ITERATIONS = 1000
TOLERANCE = 1e-10


def fit_indicators(df: DataFrame, numeric: list[str], categories: list[str],
                   output: str = "features") -> PipelineModel:
    """Learn the categories of ``df``; the result adds one vector of numbers and indicators.

    The first category of each column in text order has no indicator. Null and categories
    that ``df`` lacks have none either, so the model also serves rows that come later.
    """
    first = df.agg(*[F.min(F.col(c).cast("string")).alias(c) for c in categories]).first()
    learned = df.select(*[F.nullif(F.col(c).cast("string"), F.lit(first[c])).alias(c) for c in categories])
    numbers = [f"_{c}_number" for c in categories]
    vectors = [f"_{c}_vector" for c in categories]
    encode = Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=numbers, stringOrderType="alphabetAsc", handleInvalid="keep"),
        # "keep" puts null and unknown categories last, where dropLast leaves them without an indicator
        OneHotEncoder(inputCols=numbers, outputCols=vectors, dropLast=True)]).fit(learned)
    return PipelineModel([*encode.stages, VectorAssembler(inputCols=[*numeric, *vectors], outputCol=output)])


def indicator_names(model: PipelineModel) -> list[str]:
    """Names of the vector's places: the numeric columns, then ``<column>_<category>``."""
    indexer, _, assembler = model.stages
    columns = indexer.getInputCols()
    numeric = assembler.getInputCols()[:-len(columns)]
    return [*numeric, *(f"{c}_{v}" for c, labels in zip(columns, indexer.labelsArray) for v in labels)]


@dataclass(frozen=True)
class LinearWeights:
    """A fitted linear model: one weight per place of the vector, and the intercept."""
    coefficients: DenseVector
    intercept: float
    features: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``prediction``."""
        weights, intercept = self.coefficients, self.intercept
        predict = F.udf(lambda v: None if v is None else float(v.dot(weights)) + intercept, "double")
        return df.withColumn("prediction", predict(self.features))


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of the entries of a column of vectors, in order."""
    values = vectors.field("values")
    n = values.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)  # of a dense vector
    sparse = vectors.field("type").to_numpy(zero_copy_only=False)[row] == 0
    place[sparse] = vectors.field("indices").flatten().to_numpy()
    return row, place, values.flatten().to_numpy()


def _shared_places(train: DataFrame, features: str) -> tuple[int, int]:
    """How many places lead the vector before those of which each row has one at most; its size."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, _ = _entries(batch.column(0))
            before_last = place[:-1][row[:-1] == row[1:]]  # all entries but each row's last
            size = batch.column(0).field("size").to_pylist()[:1]
            yield pa.RecordBatch.from_pydict({
                "shared": pa.array([int(before_last.max(initial=-1)) + 1], pa.int32()),
                "size": pa.array([size[0] if size and size[0] is not None else int(place.max(initial=-1)) + 1],
                                 pa.int32())})

    found = train.select(features).mapInArrow(look, "shared int, size int").agg(F.max("shared"), F.max("size")).first()
    return found[0] or 0, found[1] or 0


def fit_iterative(train: DataFrame, label: str, penalty: float = 0.0,
                  features: str = "features") -> LinearWeights | LinearRegressionModel:
    """Least squares, or ridge with ``penalty``, on unscaled vectors; the intercept is free.

    Minimises SSE + penalty * sum of (weight * deviation)^2 with the population deviation of
    each feature, as if the features had been standardised first. Two passes over the rows
    solve it, whatever the number of categories in the last category column. Only with more
    than ``MOST_SHARED`` other features does it iterate over the rows.
    """
    shared, size = _shared_places(train, features)
    if shared > MOST_SHARED:
        return _fit_by_descent(train, label, penalty, features)
    start = train.select(features, label).first()
    if start is None:
        raise ValueError("no rows to fit")
    # Sums of squares keep their digits if values are counted from those of some row.
    origin = np.array([1.0, *start[0].toArray()[:shared], start[1]])
    origin[0] = 0.0
    width = shared + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        kind = pa.list_(pa.float64())
        for batch in batches:
            row, place, value = _entries(batch.column(0))
            x = np.zeros((batch.num_rows, width))
            x[:, 0], x[:, -1] = 1.0, batch.column(1).to_numpy(zero_copy_only=False)
            lead = place < shared
            x[row[lead], place[lead] + 1] = value[lead]
            x -= origin
            total += x.T @ x
            row, place, value = row[~lead], place[~lead], value[~lead]
            if len(place):
                order = np.argsort(place, kind="stable")
                first = np.flatnonzero(np.diff(place[order], prepend=-1))
                sums = np.add.reduceat(np.column_stack([value ** 2, value[:, None] * x[row]])[order], first)
                yield pa.RecordBatch.from_arrays([pa.array(place[order][first], pa.int32()),
                                                  pa.array(sums.tolist(), kind)], ["place", "sums"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int32()), pa.array([total.ravel().tolist()], kind)],
                                         ["place", "sums"])

    parts = checkpointed(train.select(features, F.col(label).cast("double")).mapInArrow(
        add_up, "place int, sums array<double>"))
    total = sum(np.array(r.sums) for r in parts.where("place is null").toLocalIterator()).reshape(width, width)
    n = total[0, 0]

    # An indicator's weight is what the others leave of its sum, over its own squares and penalty.
    variance = F.col("s0") / n - (F.col("s1") / n) ** 2
    categories = checkpointed(
        parts.where("place is not null").groupBy("place")
        .agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
        .where(variance > 1e-15).withColumn("own", F.col("s0") + F.lit(float(penalty)) * variance))
    sums = [F.col(f"s{i + 1}") for i in range(width)]
    left = total - products(categories, [s / F.sqrt("own") for s in sums]).get(True, 0.0)
    deviation = np.sqrt(np.maximum(np.diag(total)[1:-1] / n - (total[0, 1:-1] / n) ** 2, 0.0))
    varies = np.flatnonzero(np.append(True, deviation > 1e-12 * np.abs(origin[1:-1])))
    scale = np.append(1.0, deviation)[varies]
    matrix = left[np.ix_(varies, varies)] / np.outer(scale, scale) + penalty * np.diag(np.append(0.0, scale[1:] > 0))
    weights = np.zeros(width - 1)
    weights[varies] = np.linalg.lstsq(matrix, left[varies, -1] / scale, rcond=1e-13)[0] / scale

    coefficients = np.zeros(size)
    coefficients[:shared] = weights[1:]
    rest = (sums[-1] - dot(F.array(*sums[:-1]), F.array(*map(F.lit, weights.tolist())))) / F.col("own")
    for place, weight in categories.select("place", rest).toLocalIterator():
        coefficients[place] = weight
    return LinearWeights(DenseVector(coefficients),
                         float(weights[0] + origin[-1] - origin[1:-1] @ weights[1:]), features)


def _fit_by_descent(train: DataFrame, label: str, penalty: float, features: str) -> LinearRegressionModel:
    """The same fit by L-BFGS, which builds no matrix over the features.

    Centring the features would fill the sparse vectors, so the scaling is part of the
    penalty. MLlib minimises SSE / (2 n sd) + reg / 2 * sum of (weight * deviation)^2, sd being
    the label's deviation, and takes both deviations over n - 1.
    """
    n, sd = train.agg(F.count(label), F.stddev_samp(label)).first()
    reg = penalty * (sd or 0.0) * (n - 1) / n ** 2 if n else 0.0
    return LinearRegression(featuresCol=features, labelCol=label, solver="l-bfgs", regParam=reg,
                            elasticNetParam=0.0, standardization=True, maxIter=MOST_ITERATIONS,
                            tol=TOLERANCE).fit(train)


def scaled_weights(model: LinearWeights | LinearRegressionModel, train: DataFrame, features: str = "features") -> list[float]:
    """The weights as they apply to standardised features, comparable between features."""
    n, variance = train.agg(F.count(features), Summarizer.variance(F.col(features))).first()
    deviation = (variance.toArray() * (n - 1) / n) ** 0.5
    return (model.coefficients.toArray() * deviation).tolist()
