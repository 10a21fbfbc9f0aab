"""The model-ready panel per metro, with the annual features of the metro's state.

Index, unemployment and annual features are the same for all metros of a state, so they
are joined and filled forward once per state and month. That table has at most one row
per state and month; the large home value table is only filtered, unpivoted and joined
to it, without a window or a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.panel import attach_annual, blank_code, forward_fill
from panelkit.plans import annual, clean
from panelkit.session import run_dir
from panelkit.sources.sinks import write_csv
from panelkit.sources.tables import read_table
from panelkit.sources.wide import melt_months, month_columns, normalize_headers

METRO_COLUMNS = ["region_id", "region_name", "state", "division", "date", "zhvi", "hpi",
                 "unemployment_rate", *annual.FEATURE_COLUMNS]

# Survey estimates that could not be computed carry this number.
MISSING_CODE = -666666666.0

METRO_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType()), *(T.StructField(c, T.StringType()) for c in METRO_COLUMNS[1:4]),
    T.StructField("date", T.DateType()), *(T.StructField(c, T.DoubleType()) for c in METRO_COLUMNS[5:])])


def state_months_df(spark: SparkSession, source_dir: str, months: list,
                    missing_code: float | None = None) -> DataFrame:
    """One row per state and month of ``months`` with a price index and all six features."""
    geo = read_table(spark, source_dir, "geo_states").dropDuplicates(["abbr"])
    rows = read_table(spark, source_dir, "workbook_rows")
    index = (blank_code(clean.hpi_division_monthly_df(rows), ["hpi"], missing_code).dropna(subset=["hpi"])
             .filter(F.col("date").isin(months) & F.year("date").between(annual.FIRST_YEAR, annual.LAST_YEAR))
             .groupBy("division", "date").agg(F.avg("hpi").alias("hpi")))
    rate = blank_code(clean.unemployment_monthly_df(rows), ["unemployment_rate"], missing_code).groupBy("date").agg(
        F.avg("unemployment_rate").alias("unemployment_rate"))
    # Each state stands as a division of its own, so the division rollups give state values.
    features = annual.division_year_features_df(
        spark, source_dir, geo=geo.withColumn("division", F.col("abbr")), missing_code=missing_code
    ).withColumnRenamed("division", "state")
    grid = (geo.select(F.col("abbr").alias("state"), "division").join(index, "division")
            .join(rate, "date", "left"))
    filled = forward_fill(attach_annual(grid, features, "state"), annual.FEATURE_COLUMNS, "state")
    return filled.dropna(subset=annual.FEATURE_COLUMNS)


def metro_month_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         missing_code: float | None = None) -> DataFrame:
    """Build the metro panel, write it as CSV (replacing earlier output) and return it.

    A metro without a known state gives no row; a month without a home value keeps its
    row with a null value. Source values equal to ``missing_code`` count as missing; the
    survey writes ``MISSING_CODE`` where it has no estimate.
    """
    out = output_dir or run_dir(spark, "metro_panel")
    values = normalize_headers(clean.load_clean_sources(spark, source_dir)[0])
    metros = values.filter(F.col("region_type") == clean.METRO_TYPE).withColumnRenamed("state_name", "state")
    months = [month for _, month in month_columns(values)]
    panel = (blank_code(melt_months(metros, ["region_id", "region_name", "state"], "zhvi"), ["zhvi"], missing_code)
             .join(state_months_df(spark, source_dir, months, missing_code), ["state", "date"])
             .select(*METRO_COLUMNS))
    write_csv(panel, out)
    return spark.read.schema(panel.schema).option("header", True).option("mode", "FAILFAST").csv(out)
