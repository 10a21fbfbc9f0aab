"""Model features: indicators, the chronological split, standardisation.

Only bounded summaries reach the Spark driver: category vocabularies (checked
against a limit), one cut-off date, and two constants per feature. The rows
themselves stay distributed and are transformed with literal expressions.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest vocabulary turned into indicator columns.
MAX_CATEGORIES = 10_000


def vocabulary(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list[str]:
    """Distinct non-null values of a column in text order, failing beyond ``limit``."""
    values = [r[0] for r in df.select(column).distinct().filter(F.col(column).isNotNull())
              .limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} categories, too many for a column each; "
                         "use panelkit.operators.sparse")
    return sorted(values)


@dataclass(frozen=True)
class Indicator:
    """One 0/1 feature: ``name`` is 1 where ``column`` equals ``value``."""
    name: str
    column: str
    value: str

    def expr(self) -> Column:
        return F.when(F.col(self.column) == F.lit(self.value), 1).otherwise(0)


def drop_first_indicators(column: str, vocab: list[str], prefix: str | None = None
                          ) -> list[Indicator]:
    """Indicators for every category except the first in text order."""
    prefix = column if prefix is None else prefix
    return [Indicator(f"{prefix}_{v}", column, v) for v in vocab[1:]]


def decode_indicators(indicators: list[Indicator], baseline: str) -> Column:
    """The category whose indicator is 1 (first match), else ``baseline``."""
    return F.coalesce(*[F.when(F.col(f"`{i.name}`") == 1, F.lit(i.value)) for i in indicators],
                      F.lit(baseline))


def long_form(df: DataFrame, keys: list[str], features: dict[str, Column],
              value_type: str = "double") -> DataFrame:
    """(keys..., feature, value): one row per input row and feature."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), e.cast(value_type).alias("value"))
                      for name, e in features.items()])
    return df.select(*keys, F.inline(pairs))


@dataclass(frozen=True)
class Split:
    cutoff: dt.date
    n_dates: int
    position: int


def chronological_cutoff(df: DataFrame, ratio: float = 0.8, date: str = "date") -> Split:
    """The distinct date at zero-based position floor(n x ratio) of the sorted dates.

    Fails when that position is past the end or either side would be empty.
    """
    dates = df.select(date).distinct()
    n = dates.count()
    k = math.floor(n * ratio)
    if n == 0 or k >= n:
        raise ValueError(f"split position {k} is outside the {n} distinct dates")
    if k == 0:
        raise ValueError("the training side of the split is empty")
    cutoff = dates.orderBy(date).offset(k).limit(1).first()[0]
    return Split(cutoff, n, k)


def tag_side(df: DataFrame, split: Split, date: str = "date") -> DataFrame:
    return df.withColumn("side", F.when(F.col(date) < F.lit(split.cutoff), "train")
                         .otherwise("test"))


@dataclass(frozen=True)
class Scaler:
    """Per-feature train mean, population deviation and divisor (1 for constants)."""
    names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @property
    def divisors(self) -> tuple[float, ...]:
        return tuple(s if s != 0 else 1.0 for s in self.stds)

    def scaled(self, name: str) -> Column:
        i = self.names.index(name)
        return (F.col(f"`{name}`") - F.lit(self.means[i])) / F.lit(self.divisors[i])

    def rows(self) -> list[tuple[str, float, float, float]]:
        return list(zip(self.names, self.means, self.stds, self.divisors))


def fit_scaler(train: DataFrame, names: list[str]) -> Scaler:
    """Mean and population standard deviation of each feature, in one aggregate."""
    aggs = []
    for n in names:
        c = F.col(f"`{n}`").cast("double")
        aggs += [F.avg(c), F.stddev_pop(c)]
    row = train.agg(*aggs).first()
    means = tuple(float(row[2 * i]) for i in range(len(names)))
    stds = tuple(float(row[2 * i + 1]) for i in range(len(names)))
    return Scaler(tuple(names), means, stds)
