"""Least squares and ridge from summed column products.

``products`` adds up the products of all pairs of columns in one pass over the rows. What
reaches Spark's driver is one small square matrix per group, whatever the number of rows.
Leaving out features, adding up groups and changing the penalty then need no further pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Share of a column's sum of squares below which its spread is rounding noise.
CONSTANT = 1e-12
# Share of the largest singular value below which a direction counts as missing.
MISSING_DIRECTION = 1e-12
# Coordinate descent ends when no weight moves by more than this share of the largest.
SETTLED = 1e-12
MOST_SWEEPS = 100_000


def products(df: DataFrame, columns: list[Column], by: str | None = None) -> dict:
    """Sum of x * x' over the rows of each value of ``by``, x being the ``columns``.

    Without ``by`` there is one group, ``True``. Groups without rows are absent. Columns
    should be of similar size, scaled for instance, as sums of squares lose digits otherwise.
    """
    group = F.col(by) if by else F.lit(True)
    data = df.select(group.alias("group"), F.array(*[c.cast("double") for c in columns]).alias("x"))
    size = len(columns)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for key, xs in batch.groupby("group")["x"]:
                x = np.stack(xs.to_list())
                sums[key] = sums.get(key, 0.0) + x.T @ x
        for key, total in sums.items():
            yield pd.DataFrame({"group": [key] * size ** 2, "place": range(size ** 2),
                                "value": total.ravel()})

    schema = T.StructType([data.schema["group"], T.StructField("place", T.IntegerType()),
                           T.StructField("value", T.DoubleType())])
    found: dict = {}
    for key, place, value in (data.mapInPandas(add_up, schema).groupBy("group", "place")
                              .agg(F.sum("value")).collect()):
        found.setdefault(key, np.zeros(size ** 2))[place] = value
    return {key: flat.reshape(size, size) for key, flat in found.items()}


def solve(total: np.ndarray, penalty: float = 0.0, without: set[int] = frozenset()) -> list[float]:
    """Intercept and weights from the products of (1, features..., label).

    Features are standardised over the summed rows for the fit, with ``penalty`` times the
    squared weights added to the squared errors; the returned weights apply to the features
    as they were given. Constant features and those at the positions ``without`` get 0.
    Without a penalty, dependent features share their weight (the shortest solution).
    """
    n = total[0, 0]
    means = total[0] / n
    centred = total - n * np.outer(means, means)
    spread = np.diag(centred)
    used = [i for i in range(1, len(total) - 1)
            if i - 1 not in without and spread[i] > CONSTANT * total[i, i]]
    found = np.zeros(len(total) - 1)
    if used:
        std = np.sqrt(spread[used] / n)
        matrix = centred[np.ix_(used, used)] / np.outer(std, std) + penalty * np.eye(len(used))
        found[used] = np.linalg.lstsq(matrix, centred[used, -1] / std, rcond=MISSING_DIRECTION)[0] / std
    found[0] = means[-1] - found[1:] @ means[1:-1]
    return found.tolist()


def solve_lasso(total: np.ndarray, share: float) -> list[float]:
    """Weights of an L1-penalised fit on standardised features, from products as in ``solve``.

    Minimises SSE / (2n) + penalty * sum(|b|) with a free intercept; the penalty is ``share``
    of the smallest one at which every weight is 0. Constant features get 0.
    """
    n = total[0, 0]
    means = total[0] / n
    centred = total / n - np.outer(means, means)
    spread = np.diag(centred)[1:-1]
    used = np.flatnonzero(spread > CONSTANT * np.diag(total)[1:-1] / n) + 1
    found = np.zeros(len(total) - 2)
    if not len(used):
        return found.tolist()
    std = np.sqrt(np.diag(centred)[used])
    alike, pull = centred[np.ix_(used, used)] / np.outer(std, std), centred[used, -1] / std
    penalty, b = share * np.abs(pull).max(), np.zeros(len(used))
    for _ in range(MOST_SWEEPS):
        before = b.copy()
        for j in range(len(b)):
            alone = pull[j] - alike[j] @ b + b[j]
            b[j] = np.sign(alone) * max(abs(alone) - penalty, 0.0)
        if np.abs(b - before).max() <= SETTLED * np.abs(b).max():
            break
    found[used - 1] = b
    return found.tolist()


def overlaps(total: np.ndarray) -> list[float | None]:
    """Per feature 1 / (1 - R^2) of its least-squares fit on all others; 1 means no overlap.

    ``total`` is as for ``solve``. None for constant features and those that the others
    determine.
    """
    n = total[0, 0]
    means = total[0, :-1] / n
    centred = total[:-1, :-1] - n * np.outer(means, means)
    used = [i for i in range(1, len(centred)) if centred[i, i] > CONSTANT * total[i, i]]
    found: list[float | None] = [None] * (len(centred) - 1)
    std = np.sqrt(np.diag(centred)[used])
    size, axes = np.linalg.eigh(centred[np.ix_(used, used)] / np.outer(std, std))
    missing = size <= MISSING_DIRECTION * size.max(initial=0.0)
    for row, i in zip(axes, used):
        if not (np.abs(row[missing]) > 1e-6).any():
            found[i - 1] = float((row[~missing] ** 2 / size[~missing]).sum())
    return found


def dot(x: Column, weights: Column) -> Column:
    """Sum of the products of two arrays of equal length."""
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
