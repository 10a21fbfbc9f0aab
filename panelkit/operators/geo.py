"""Geography lookups against the state dimension ``(fips, abbr, state_name, division)``.

The dimension has one row per state. The planner's size estimate for it comes
from its file size, so each lookup plans as a broadcast hash join with no
shuffle of the facts; adaptive execution re-checks the size at run time and
falls back to a shuffle join if the dimension ever grows past the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


NATIONAL_LABEL = "USA"


def divisions(geo: DataFrame) -> DataFrame:
    """Distinct division names of the dimension."""
    return geo.select("division").distinct()


def attach_division(df: DataFrame, geo: DataFrame, key: str, geo_key: str,
                    division_name: str = "division") -> DataFrame:
    """Left-join the division of ``df[key]`` matched exactly to ``geo[geo_key]``.

    Null or unknown keys get a null division; no row is dropped.
    """
    dim = (geo.select(F.col(geo_key).alias("_geo_key"), F.col("division").alias(division_name))
           .dropDuplicates(["_geo_key"]))
    return (df.join(dim, df[key] == dim["_geo_key"], "left").drop("_geo_key"))


def unmapped_values(df: DataFrame, key: str, geo: DataFrame, geo_key: str,
                    source: str) -> DataFrame:
    """(source, value, rows): values of ``df[key]`` that match no ``geo[geo_key]``.

    Null is a value of its own.
    """
    dim = geo.select(F.col(geo_key).alias("_geo_key")).distinct()
    missing = df.select(F.col(key).alias("value")).join(
        dim, F.col("value") == dim["_geo_key"], "left_anti")
    return (missing.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "value", "rows"))
