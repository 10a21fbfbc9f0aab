"""Wide time-series tables: one row per region, one column per month."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A month column is 'm_' followed by a month-end (or any) date YYYY_MM_DD.
MONTH_COLUMN = re.compile(r"^m_(\d{4})_(\d{2})_(\d{2})$")


def canonical_name(raw: str) -> str:
    """Trim, lower-case and replace each space by '_'."""
    return raw.strip().lower().replace(" ", "_")


def month_of_column(name: str) -> dt.date | None:
    """First day of the month a canonical column name stands for, else None."""
    m = MONTH_COLUMN.match(name)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    try:
        dt.date(y, mo, d)
    except ValueError:
        return None
    return dt.date(y, mo, 1)


def canonical_headers(df: DataFrame) -> list[tuple[int, str, str, dt.date | None]]:
    """(position, raw name, canonical name, month) for every column, in table order.

    Raises ValueError if two columns get the same canonical name.
    """
    rows, seen = [], {}
    for i, raw in enumerate(df.columns, start=1):
        name = canonical_name(raw)
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both become {name!r}")
        seen[name] = raw
        rows.append((i, raw, name, month_of_column(name)))
    return rows


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name (a metadata-only projection)."""
    headers = canonical_headers(df)
    return df.toDF(*[h[2] for h in headers])


def month_columns(df: DataFrame) -> list[tuple[str, dt.date]]:
    """(column, first of month) for each month column of a canonically named table."""
    out = []
    for c in df.columns:
        m = month_of_column(c)
        if m is not None:
            out.append((c, m))
    return out


def melt_months(df: DataFrame, id_cols: list[str], value_name: str = "value",
                date_name: str = "date") -> DataFrame:
    """Unpivot the month columns into (ids..., date, value) rows, null cells kept.

    The month of each column is a literal in the plan, so no row parses a date;
    the unpivot is one generator inside whole-stage code generation.
    """
    months = month_columns(df)
    if not months:
        raise ValueError("no month columns named m_YYYY_MM_DD")
    pairs = F.array(*[
        F.struct(F.lit(m).alias(date_name), F.col(f"`{c}`").cast("double").alias(value_name))
        for c, m in months])
    return df.select(*[F.col(f"`{c}`") for c in id_cols], F.inline(pairs))
