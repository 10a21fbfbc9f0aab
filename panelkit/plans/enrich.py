"""Entry point 'features': base panel + annual features -> model-ready panel.

Jobs:

* ``enrich_panel``             collapse, bound to 2010-2024, attach, fill forward, drop, write
* ``panel_csv_handover``       the model-ready panel written as CSV and read back typed
* ``enrich_dropped_rows``      division-months dropped because a feature is still missing
* ``division_month_coverage``  which sources supply each division-month of 2010-2024
* ``unmapped_geographies``     source geography values that map to no division
* ``explore_panel``            the panel with lags and ratios, behind the charts
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import safe_ratio, zero_pad
from panelkit.operators.geo import NATIONAL_LABEL, divisions, unmapped_values
from panelkit.operators.panel import attach_annual, forward_fill, group_lag
from panelkit.operators.rollup import collapse_duplicates
from panelkit.plans import annual, clean
from panelkit.session import run_dir
from panelkit.sources.payloads import payload_rows, field
from panelkit.sources.sinks import load_annual_feature, read_csv, validated_load, write_csv
from panelkit.sources.survey import place_records
from panelkit.sources.tables import read_home_values, read_table
from panelkit.sources.wide import normalize_headers

FEATURE_COLUMNS = annual.FEATURE_COLUMNS
BASE_VALUES = ["zhvi", "hpi", "unemployment_rate"]
PANEL_COLUMNS = ["division", "date", *BASE_VALUES, *FEATURE_COLUMNS]
FIRST_DATE, LAST_DATE = dt.date(2010, 1, 1), dt.date(2024, 12, 31)

PANEL_SCHEMA = T.StructType(
    [T.StructField("division", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PANEL_COLUMNS[2:]])


# ---------------------------------------------------------------- transforms

def written_features_df(spark: SparkSession, source_dir: str, paths: dict[str, str]) -> DataFrame:
    """The six annual features from written CSV tables, given as feature name -> path.

    The three survey features may be left out together; the survey lines then give them.
    """
    missing = [c for c in FEATURE_COLUMNS if c not in paths]
    parts = [load_annual_feature(spark, path, c, annual.FIRST_YEAR, annual.LAST_YEAR)
             for c, path in paths.items()]
    if missing == annual.SURVEY_FEATURES:
        parts.append(annual.acs_features(spark, source_dir)
                     .filter(F.col("year").between(annual.FIRST_YEAR, annual.LAST_YEAR)))
    elif missing:
        raise ValueError(f"no written table is given for {missing}")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy("division", "year").agg(*[F.max(c).alias(c) for c in FEATURE_COLUMNS])


def filled_panel_df(spark: SparkSession, source_dir: str, base_path: str | None = None,
                    feature_paths: dict[str, str] | None = None) -> DataFrame:
    """The collapsed, bounded base panel with its annual features filled forward
    (before incomplete rows are dropped).

    ``base_path`` and ``feature_paths`` name tables written by earlier jobs; what is
    not given is built from the raw tables.
    """
    if base_path is None:
        base = clean.base_panel_df(*clean.load_clean_sources(spark, source_dir))
    else:
        base = validated_load(spark, base_path, clean.BASE_PANEL_SCHEMA, clean.BASE_PANEL_SCHEMA.names)
    collapsed = collapse_duplicates(base, ["division", "date"], BASE_VALUES)
    bounded = collapsed.filter(F.year("date").between(annual.FIRST_YEAR, annual.LAST_YEAR))
    features = (annual.division_year_features_df(spark, source_dir) if feature_paths is None
                else written_features_df(spark, source_dir, feature_paths))
    joined = attach_annual(bounded, features)
    return forward_fill(joined, FEATURE_COLUMNS).select(*PANEL_COLUMNS)


def enrich_panel_df(spark: SparkSession, source_dir: str, base_path: str | None = None,
                    feature_paths: dict[str, str] | None = None) -> DataFrame:
    """One row per division-month with all six annual features (zhvi may be null)."""
    return filled_panel_df(spark, source_dir, base_path, feature_paths).dropna(subset=FEATURE_COLUMNS)


def model_ready_df(spark: SparkSession, source_dir: str, panel_path: str | None = None) -> DataFrame:
    """The panel written at ``panel_path``, or without a path the panel built anew."""
    if panel_path is None:
        return enrich_panel_df(spark, source_dir)
    return validated_load(spark, panel_path, PANEL_SCHEMA, PANEL_COLUMNS)


def explore_panel_df(panel: DataFrame) -> DataFrame:
    """Row lags of permits and unemployment, permits per household, price to income."""
    rows = panel.filter(F.col("date").between(F.lit(FIRST_DATE), F.lit(LAST_DATE)))
    lagged = group_lag(rows, {"permits_lag1": "construction_permits",
                              "unemp_lag1": "unemployment_rate"})
    return lagged.withColumns({
        "permits_per_household": safe_ratio("construction_permits", "total_households"),
        "price_to_income": safe_ratio("zhvi", "median_income"),
    })


# ---------------------------------------------------------------- jobs

def enrich_panel(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 base_path: str | None = None, feature_paths: dict[str, str] | None = None
                 ) -> DataFrame:
    """Build the model-ready panel, write its 11 columns as CSV (replacing earlier
    output) and return the written table read back typed."""
    out = output_dir or run_dir(spark, "model_ready_panel")
    panel = enrich_panel_df(spark, source_dir, base_path, feature_paths)
    write_csv(panel.orderBy("division", "date"), out)
    return read_csv(spark, out, PANEL_SCHEMA)


def panel_csv_handover(spark: SparkSession, source_dir: str, output_dir: str | None = None
                       ) -> DataFrame:
    """Hand the panel over as header-first CSV and read it back with declared types."""
    return enrich_panel(spark, source_dir, output_dir)


def enrich_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division-months that enrichment drops, naming the features still missing."""
    filled = filled_panel_df(spark, source_dir)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURE_COLUMNS])
    any_null = None
    for c in FEATURE_COLUMNS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return filled.filter(any_null).select("division", "date", missing.alias("missing"))


def division_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every division (and USA) x month of 2010-2024 with the sources that supply it."""
    hv, geo, rows = clean.load_clean_sources(spark, source_dir)
    labels = divisions(geo).unionByName(
        spark.range(1).select(F.lit(NATIONAL_LABEL).alias("division")))
    months = F.explode(F.sequence(F.lit(dt.date(annual.FIRST_YEAR, 1, 1)),
                                  F.lit(dt.date(annual.LAST_YEAR, 12, 1)),
                                  F.expr("INTERVAL 1 MONTH")))
    grid = labels.select("division", months.alias("date"))

    def flag(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(name, F.lit(True))

    zhvi = flag(clean.division_home_values_df(hv, geo).filter(F.col("zhvi").isNotNull()),
                ["division", "date"], "has_zhvi")
    hpi = flag(clean.hpi_division_monthly_df(rows), ["division", "date"], "has_hpi")
    rate = flag(clean.unemployment_monthly_df(rows), ["date"], "has_rate")
    panel = flag(enrich_panel_df(spark, source_dir), ["division", "date"], "in_panel")
    out = (grid.join(zhvi, ["division", "date"], "left")
           .join(hpi, ["division", "date"], "left")
           .join(rate, ["date"], "left")
           .join(panel, ["division", "date"], "left"))
    return out.select("division", "date",
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                        for c in ["has_zhvi", "has_hpi", "has_rate", "in_panel"]])


def unmapped_geographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """(source, value, rows) for geography values that match no state."""
    hv = read_home_values(spark, source_dir)
    geo = read_table(spark, source_dir, "geo_states")
    rows = read_table(spark, source_dir, "workbook_rows")
    payloads = read_table(spark, source_dir, "census_payloads")
    lines = read_table(spark, source_dir, "survey_lines")
    metros = normalize_headers(hv).filter(F.col("region_type") == clean.METRO_TYPE)
    sheets = rows.filter(F.col("book") == annual.PERMITS_BOOK).select("sheet").distinct()

    def codes(dataset: str) -> DataFrame:
        recs = payload_rows(payloads.filter(F.col("dataset") == dataset), keep=("year",))
        return recs.select(zero_pad(field("state")).alias("state"))

    places = place_records(lines, geo).filter(F.col("division").isNull())
    parts = [
        unmapped_values(metros, "state_name", geo, "abbr", "home_values"),
        unmapped_values(sheets, "sheet", geo, "abbr", "permits"),
        unmapped_values(codes("rental_vacancy"), "state", geo, "fips", "rental_vacancy"),
        unmapped_values(codes("households"), "state", geo, "fips", "households"),
        places.groupBy(F.col("state_name").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("survey").alias("source"), "value", "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explore_panel(spark: SparkSession, source_dir: str, panel_path: str | None = None) -> DataFrame:
    return explore_panel_df(model_ready_df(spark, source_dir, panel_path))


# ---------------------------------------------------------------- reference SQL

_FILL = ",\n".join(
    f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in FEATURE_COLUMNS)

_ENRICH = f"""
collapsed AS (
  SELECT division, date, avg(zhvi) AS zhvi, avg(hpi) AS hpi,
         avg(unemployment_rate) AS unemployment_rate
  FROM base_panel WHERE division IS NOT NULL AND date IS NOT NULL GROUP BY division, date),
filled_panel AS (
  SELECT c.division, c.date, c.zhvi, c.hpi, c.unemployment_rate,
         {_FILL.replace(chr(10), chr(10) + '         ')}
  FROM collapsed c LEFT JOIN division_year_features f
    ON c.division = f.division AND year(c.date) = f.year
  WHERE year(c.date) BETWEEN 2010 AND 2024
  WINDOW w AS (PARTITION BY c.division ORDER BY c.date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
enrich_panel AS (
  SELECT * FROM filled_panel
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURE_COLUMNS)})"""

# Every source CTE up to and including ``enrich_panel``.
ENRICH_PANEL_CTES = f"{clean.BASE_PANEL_CTES}, {annual.ANNUAL_FEATURE_CTES}, {_ENRICH}"

ENRICH_PANEL_SQL = f"WITH {ENRICH_PANEL_CTES} SELECT * FROM enrich_panel"
PANEL_CSV_HANDOVER_SQL = ENRICH_PANEL_SQL

ENRICH_DROPPED_ROWS_SQL = f"""WITH {ENRICH_PANEL_CTES}
SELECT division, date,
       concat_ws(',', {', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in FEATURE_COLUMNS)})
         AS missing
FROM filled_panel
WHERE {' OR '.join(f'{c} IS NULL' for c in FEATURE_COLUMNS)}"""

_EXPLORE = """
explore_panel AS (
  SELECT *,
         lag(construction_permits) OVER (PARTITION BY division ORDER BY date) AS permits_lag1,
         lag(unemployment_rate) OVER (PARTITION BY division ORDER BY date) AS unemp_lag1,
         construction_permits / nullif(total_households, 0) AS permits_per_household,
         zhvi / nullif(median_income, 0) AS price_to_income
  FROM enrich_panel WHERE date BETWEEN DATE '2010-01-01' AND DATE '2024-12-31')"""

EXPLORE_PANEL_CTES = f"{ENRICH_PANEL_CTES}, {_EXPLORE}"
EXPLORE_PANEL_SQL = f"WITH {EXPLORE_PANEL_CTES} SELECT * FROM explore_panel"

DIVISION_MONTH_COVERAGE_SQL = f"""WITH {ENRICH_PANEL_CTES},
labels AS (SELECT DISTINCT division FROM geo_states UNION SELECT 'USA'),
grid AS (SELECT l.division, CAST(d AS DATE) AS date
         FROM labels l, unnest(generate_series(DATE '2010-01-01', DATE '2024-12-01',
                                               INTERVAL 1 MONTH)) t(d))
SELECT g.division, g.date,
       EXISTS (SELECT 1 FROM division_home_values z WHERE z.division = g.division
               AND z.date = g.date AND z.zhvi IS NOT NULL) AS has_zhvi,
       EXISTS (SELECT 1 FROM hpi_division_monthly h WHERE h.division = g.division
               AND h.date = g.date) AS has_hpi,
       EXISTS (SELECT 1 FROM unemployment_monthly u WHERE u.date = g.date) AS has_rate,
       EXISTS (SELECT 1 FROM enrich_panel e WHERE e.division = g.division
               AND e.date = g.date) AS in_panel
FROM grid g"""


def _codes_sql(dataset: str) -> str:
    pad = ("CASE WHEN length(record[list_position(header, 'state')]) >= 2 "
           "THEN record[list_position(header, 'state')] "
           "ELSE lpad(record[list_position(header, 'state')], 2, '0') END")
    return (f"SELECT '{dataset}' AS source, {pad} AS value FROM payload_rows "
            f"WHERE dataset = '{dataset}'")


UNMAPPED_GEOGRAPHIES_SQL = f"""WITH {annual.ANNUAL_FEATURE_CTES},
raw AS (
  SELECT 'home_values' AS source, state_name AS value FROM home_values
  WHERE region_type = 'msa' AND (state_name IS NULL OR state_name NOT IN (SELECT abbr FROM geo_states))
  UNION ALL
  SELECT DISTINCT 'permits', sheet FROM workbook_rows
  WHERE book = 'building_permits_by_state.xlsx' AND sheet NOT IN (SELECT abbr FROM geo_states)
  UNION ALL
  SELECT * FROM ({_codes_sql('rental_vacancy')}) v
  WHERE value IS NULL OR value NOT IN (SELECT fips FROM geo_states)
  UNION ALL
  SELECT * FROM ({_codes_sql('households')}) h
  WHERE value IS NULL OR value NOT IN (SELECT fips FROM geo_states)
  UNION ALL
  SELECT 'survey', state_name FROM survey_places WHERE division IS NULL)
SELECT source, value, count(*) AS rows FROM raw GROUP BY source, value"""
