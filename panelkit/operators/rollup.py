"""Aggregations that roll fine-grained rows up to entity-period totals and means.

All of them are single ``groupBy().agg()`` steps whose aggregates split into a
map-side partial and a final merge, so a hot key never gathers its raw rows in
one task: only one partial row per key and input partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) / sum(weight) over rows where both are non-null.

    Null when no such row exists or the weights sum to zero.
    """
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(value) * F.col(weight))),
                        F.sum(F.when(both, F.col(weight))))


def group_mean(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Mean of each value per key (nulls skipped, null if all are null); null keys dropped."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond).groupBy(*keys).agg(*[F.avg(v).alias(v) for v in values])


def collapse_duplicates(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key holding the mean of each value over the rows sharing it."""
    return group_mean(df, keys, values)


def group_sum(df: DataFrame, keys: list[str], value: str, alias: str | None = None
              ) -> DataFrame:
    """Total of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))

