"""Entity-by-month panel operations: alignment, filling, lags, deduplication.

Window steps partition by the entity, so the work spreads over entities; a
single entity's window holds one row per month of its history, a bounded size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import months_since


def attach_annual(panel: DataFrame, annual: DataFrame, entity: str = "division",
                  date: str = "date", year: str = "year") -> DataFrame:
    """Repeat each (entity, year) value over that year's months (left join)."""
    return (panel.withColumn(year, F.year(date).cast("int"))
            .join(annual, [entity, year], "left"))


def forward_fill(df: DataFrame, columns: list[str], entity: str = "division",
                 order: str = "date") -> DataFrame:
    """Replace each null by the column's last earlier non-null value within the entity.

    The fill has no limit; leading nulls stay null.
    """
    w = (Window.partitionBy(entity).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def group_lag(df: DataFrame, columns: dict[str, str], entity: str = "division",
              order: str = "date") -> DataFrame:
    """Add ``out = value of the previous row`` within the entity (row lag, not calendar)."""
    w = Window.partitionBy(entity).orderBy(order)
    return df.withColumns({out: F.lag(src, 1).over(w) for out, src in columns.items()})


def blank_code(df: DataFrame, columns: list[str], code: float | None) -> DataFrame:
    """Replace the number ``code``, which stands for a missing value, by null; None keeps all."""
    return df if code is None else df.withColumns({c: F.nullif(F.col(c), F.lit(code)) for c in columns})


def dedupe_keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per key under an explicit order (not an arbitrary row)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def earliest(df: DataFrame, column: str = "date") -> dt.date | None:
    """Smallest value of a column: one aggregate row."""
    return df.agg(F.min(column)).first()[0]


def add_time_index(df: DataFrame, origin: dt.date, date: str = "date",
                   name: str = "time_index") -> DataFrame:
    """Whole calendar months since ``origin``."""
    return df.withColumn(name, months_since(F.col(date), F.lit(origin)))


def period_domain(df: DataFrame, date: str = "date") -> DataFrame:
    """Distinct dates ascending with their zero-based position and row count.

    The distinct dates of a monthly panel are few (one per month), so ranking
    them in one ordered window is bounded by the calendar, not by the data.
    """
    per_date = df.groupBy(date).agg(F.count(F.lit(1)).alias("divisions"))
    w = Window.orderBy(date)
    return per_date.select((F.row_number().over(w) - 1).cast("int").alias("position"),
                           date, "divisions")


def rows_by_key_count(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys that occur more than once, with how many rows and distinct non-null values."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(value).alias(f"distinct_{value}"))
            .filter(F.col("rows") > 1))
