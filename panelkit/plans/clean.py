"""Entry point 'clean data': raw monthly sources -> monthly base panel by division.

Jobs:

* ``home_value_headers``    canonical column names of the wide home value table
* ``home_values_long``      the wide table unpivoted to one row per region and month
* ``metro_divisions``       census division of every metro row
* ``division_home_values``  mean metro home value per division and month, plus USA
* ``hpi_series_labels``     price-index captions and the division label each yields
* ``hpi_division_monthly``  price-index workbook reshaped to (date, division, hpi)
* ``unemployment_monthly``  national unemployment grid reshaped to (date, rate)
* ``build_base_panel``      the three joined and written as the base panel
* ``panel_duplicate_keys``  division-months that the base panel holds twice
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.geo import NATIONAL_LABEL, attach_division
from panelkit.operators.panel import rows_by_key_count
from panelkit.session import run_dir
from panelkit.sources.files import read_workbooks
from panelkit.sources.sinks import write_csv, read_csv
from panelkit.plans.sqlparts import num
from panelkit.sources.tables import read_home_values, read_table
from panelkit.sources.wide import canonical_headers, melt_months, normalize_headers
from panelkit.sources.workbook import (book_sheet, hpi_series_labels as _series_labels,
                                       melt_month_grid, melt_series_sheet)

HPI_BOOK = "hpi_divisions_monthly.xlsx"
UNEMPLOYMENT_BOOK = "unemployment_rate_history.xlsx"
METRO_TYPE = "msa"
NATIONAL_REGION = "United States"

BASE_PANEL_SCHEMA = T.StructType([
    T.StructField("division", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("zhvi", T.DoubleType()),
    T.StructField("hpi", T.DoubleType()),
    T.StructField("unemployment_rate", T.DoubleType()),
])

REGION_COLUMNS = ["region_id", "region_name", "region_type", "state_name"]


# ---------------------------------------------------------------- transforms

def metro_rows(home_values: DataFrame, geo: DataFrame) -> DataFrame:
    """Metro rows of the canonically named wide table, with their division (or null)."""
    hv = normalize_headers(home_values)
    metros = hv.filter(F.col("region_type") == METRO_TYPE)
    return attach_division(metros, geo, "state_name", "abbr")


def division_home_values_df(home_values: DataFrame, geo: DataFrame) -> DataFrame:
    """(division, date, zhvi): mean of the non-null metro values per division and month.

    Metro rows and the national row (as division 'USA') are unpivoted together
    and averaged in one aggregate; its map-side partial step leaves one row per
    division, month and partition to shuffle, however many metros a state has.
    A month where every metro is empty keeps its row with a null mean.
    """
    metro = F.col("region_type") == METRO_TYPE
    national = F.col("region_name") == NATIONAL_REGION
    found = attach_division(normalize_headers(home_values).filter(metro | national),
                            geo, "state_name", "abbr")
    # One scan: a row counts for its division, for the nation, or for both.
    labels = F.array_compact(F.array(F.when(metro, F.col("division")),
                                     F.when(national, F.lit(NATIONAL_LABEL))))
    rows = found.withColumn("_labels", labels).withColumn("division", F.explode("_labels")).drop("_labels")
    return (melt_months(rows, ["division"], "zhvi")
            .groupBy("division", "date").agg(F.avg("zhvi").alias("zhvi")))


def hpi_division_monthly_df(rows: DataFrame) -> DataFrame:
    return melt_series_sheet(book_sheet(rows, HPI_BOOK), header_row=3, value_name="hpi")


def unemployment_monthly_df(rows: DataFrame) -> DataFrame:
    return melt_month_grid(book_sheet(rows, UNEMPLOYMENT_BOOK), header_row=11,
                           value_name="unemployment_rate")


def base_panel_df(home_values: DataFrame, geo: DataFrame, rows: DataFrame) -> DataFrame:
    """Inner join of division home values and price index on (date, division), then
    the national unemployment rate by date (left join)."""
    zhvi = division_home_values_df(home_values, geo)
    hpi = hpi_division_monthly_df(rows)
    rate = unemployment_monthly_df(rows)
    return (zhvi.join(hpi, ["date", "division"], "inner")
            .join(rate, "date", "left")
            .select("division", "date", "zhvi", "hpi", "unemployment_rate"))


def load_clean_sources(spark: SparkSession, source_dir: str):
    return (read_home_values(spark, source_dir), read_table(spark, source_dir, "geo_states"),
            read_table(spark, source_dir, "workbook_rows"))


# ---------------------------------------------------------------- jobs

def home_value_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the wide table: position, raw name, canonical name, month."""
    hv = read_home_values(spark, source_dir)
    rows = canonical_headers(hv)
    schema = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("raw_name", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("month", T.DateType())])
    return spark.createDataFrame(rows, schema)


def home_values_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per region and month column, empty cells kept as null."""
    hv = normalize_headers(read_home_values(spark, source_dir))
    return melt_months(hv, REGION_COLUMNS, "zhvi")


def metro_divisions(spark: SparkSession, source_dir: str) -> DataFrame:
    hv, geo, _ = load_clean_sources(spark, source_dir)
    return metro_rows(hv, geo).select("region_id", "region_name", "state_name", "division")


def division_home_values(spark: SparkSession, source_dir: str) -> DataFrame:
    hv, geo, _ = load_clean_sources(spark, source_dir)
    return division_home_values_df(hv, geo)


def hpi_series_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series captions with their label; flags labels that name a division or repeat."""
    _, geo, rows = load_clean_sources(spark, source_dir)
    labels = _series_labels(book_sheet(rows, HPI_BOOK), header_row=3)
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    names = geo.select(F.col("division").alias("_d")).distinct()
    return (labels.join(counts, "label", "left")
            .join(names, F.col("label") == F.col("_d"), "left")
            .select(F.col("pos").cast("int").alias("position"),
                    F.col("header").alias("raw_header"), "label",
                    F.col("_d").isNotNull().alias("is_division"),
                    (F.col("_n") > 1).alias("repeated")))


def hpi_division_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return hpi_division_monthly_df(read_table(spark, source_dir, "workbook_rows"))


def price_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """(book, date, division, hpi) from every price-index spreadsheet under ``folder``."""
    return melt_series_sheet(read_workbooks(spark, folder), header_row=3, value_name="hpi", keep=("book",))


def unemployment_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return unemployment_monthly_df(read_table(spark, source_dir, "workbook_rows"))


def build_base_panel(spark: SparkSession, source_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """Build the base panel, write it as CSV ordered by division and date, and
    return the written table read back with its declared schema."""
    panel = base_panel_df(*load_clean_sources(spark, source_dir))
    out = output_dir or run_dir(spark, "base_panel")
    write_csv(panel.orderBy("division", "date"), out)
    return read_csv(spark, out, BASE_PANEL_SCHEMA)


def panel_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = base_panel_df(*load_clean_sources(spark, source_dir))
    return rows_by_key_count(panel, ["division", "date"], "hpi")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the source tables; tests compare the
# jobs above with them.

_num = num


HOME_VALUES_LONG_SQL = r"""
SELECT region_id, region_name, region_type, state_name,
       make_date(CAST(substr(col, 3, 4) AS INT), CAST(substr(col, 8, 2) AS INT), 1) AS date,
       CAST(zhvi AS DOUBLE) AS zhvi
FROM (SELECT region_id, region_name, region_type, state_name,
             COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM home_values)
     UNPIVOT INCLUDE NULLS (zhvi FOR col IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
"""

METRO_DIVISIONS_SQL = """
SELECT h.region_id, h.region_name, h.state_name, g.division
FROM home_values h LEFT JOIN geo_states g ON h.state_name = g.abbr
WHERE h.region_type = 'msa'
"""

_DIVISION_HOME_VALUES = f"""
division_home_values AS (
  SELECT g.division, l.date, avg(l.zhvi) AS zhvi
  FROM ({HOME_VALUES_LONG_SQL}) l JOIN geo_states g ON l.state_name = g.abbr
  WHERE l.region_type = 'msa'
  GROUP BY g.division, l.date
  UNION ALL
  SELECT 'USA', l.date, l.zhvi FROM ({HOME_VALUES_LONG_SQL}) l
  WHERE l.region_name = 'United States')"""

DIVISION_HOME_VALUES_SQL = f"WITH {_DIVISION_HOME_VALUES} SELECT * FROM division_home_values"

_HPI_DIVISION_MONTHLY = f"""
hpi_rows AS (SELECT row_no, cells FROM workbook_rows WHERE book = 'hpi_divisions_monthly.xlsx'),
hpi_head AS (SELECT i AS pos, cells[i] AS header FROM hpi_rows,
             range(1, len(cells) + 1) t(i) WHERE row_no = 3),
hpi_date_pos AS (SELECT pos FROM hpi_head WHERE header = 'Month'),
hpi_labels AS (
  SELECT pos, CASE WHEN strpos(lbl, 'USA') > 0 THEN 'USA' ELSE lbl END AS label
  FROM (SELECT pos, regexp_replace(split_part(header, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS lbl
        FROM hpi_head WHERE header IS NOT NULL AND header <> 'Month')),
hpi_division_monthly AS (
  SELECT CAST(date_trunc('month', CAST(r.cells[(SELECT pos FROM hpi_date_pos)] AS DATE)) AS DATE)
           AS date,
         l.label AS division, {_num('r.cells[l.pos]')} AS hpi
  FROM hpi_rows r, hpi_labels l
  WHERE r.row_no > 3 AND r.cells[(SELECT pos FROM hpi_date_pos)] IS NOT NULL
    AND {_num('r.cells[l.pos]')} IS NOT NULL)"""

HPI_DIVISION_MONTHLY_SQL = f"WITH {_HPI_DIVISION_MONTHLY} SELECT * FROM hpi_division_monthly"

_UNEMPLOYMENT_MONTHLY = f"""
un_rows AS (SELECT row_no, cells FROM workbook_rows
            WHERE book = 'unemployment_rate_history.xlsx'),
un_head AS (SELECT i AS pos, cells[i] AS header FROM un_rows,
            range(1, len(cells) + 1) t(i) WHERE row_no = 11),
un_months AS (SELECT pos, CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug',
                                 'Sep','Oct','Nov','Dec'], header) AS INT) AS month
              FROM un_head WHERE header IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug',
                                            'Sep','Oct','Nov','Dec')),
un_year_pos AS (SELECT pos FROM un_head WHERE header = 'Year'),
unemployment_monthly AS (
  SELECT make_date(CAST(trunc({_num('r.cells[(SELECT pos FROM un_year_pos)]')}) AS INT),
                   m.month, 1) AS date,
         {_num('r.cells[m.pos]')} AS unemployment_rate
  FROM un_rows r, un_months m
  WHERE r.row_no > 11 AND {_num('r.cells[(SELECT pos FROM un_year_pos)]')} IS NOT NULL
    AND {_num('r.cells[m.pos]')} IS NOT NULL)"""

UNEMPLOYMENT_MONTHLY_SQL = f"WITH {_UNEMPLOYMENT_MONTHLY} SELECT * FROM unemployment_monthly"

_BASE_PANEL = f"""{_DIVISION_HOME_VALUES}, {_HPI_DIVISION_MONTHLY}, {_UNEMPLOYMENT_MONTHLY},
base_panel AS (
  SELECT z.division, z.date, z.zhvi, h.hpi, u.unemployment_rate
  FROM division_home_values z
  JOIN hpi_division_monthly h ON z.date = h.date AND z.division = h.division
  LEFT JOIN unemployment_monthly u ON z.date = u.date)"""

BUILD_BASE_PANEL_SQL = f"WITH {_BASE_PANEL} SELECT * FROM base_panel"

PANEL_DUPLICATE_KEYS_SQL = f"""WITH {_BASE_PANEL}
SELECT division, date, count(*) AS rows, count(DISTINCT hpi) AS distinct_hpi
FROM base_panel GROUP BY division, date HAVING count(*) > 1"""

HPI_SERIES_LABELS_SQL = f"""WITH {_HPI_DIVISION_MONTHLY}
SELECT CAST(l.pos - 1 AS INT) AS position, h.header AS raw_header, l.label,
       l.label IN (SELECT division FROM geo_states) AS is_division,
       (SELECT count(*) FROM hpi_labels l2 WHERE l2.label = l.label) > 1 AS repeated
FROM hpi_labels l JOIN hpi_head h ON h.pos = l.pos"""

# The chain of common table expressions ending in ``base_panel``.
BASE_PANEL_CTES = _BASE_PANEL
