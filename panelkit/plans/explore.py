"""Tables behind the exploration charts, computed from the exploration panel.

Jobs:

* ``correlation_matrix``     Pearson r among home value and six measures
* ``trend_fits``             pooled lines of home value on three drivers
* ``division_trend_fits``    one line of home value on permits per division
* ``trend_confidence_band``  95% band around each of those lines
* ``trend_resampled_band``   the same band from lines refitted on resampled rows
* ``division_series``        monthly home value and price to income per division
* ``described_relations``    fits and correlations the project describes in prose
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.stats import (confidence_band, grouped_line_fits, line_fits, pearson_matrix,
                                      resampled_band)
from panelkit.plans import enrich
from panelkit.session import checkpointed

CORRELATION_COLUMNS = ["zhvi", "median_income", "bachelors_pct", "total_households",
                       "construction_permits", "rental_vacancy_rate", "unemployment_rate"]
TREND_DRIVERS = ["permits_per_household", "bachelors_pct", "unemp_lag1"]
DESCRIBED_DRIVERS = ["hpi", "permits_per_household"]
DIVISION_DRIVER = "construction_permits"


def _explore(spark: SparkSession, source_dir: str, panel_path: str | None) -> DataFrame:
    """The exploration panel, materialised once so each statistic scans a small table."""
    return checkpointed(enrich.explore_panel(spark, source_dir, panel_path))


def correlation_matrix(spark: SparkSession, source_dir: str, panel_path: str | None = None
                       ) -> DataFrame:
    return pearson_matrix(_explore(spark, source_dir, panel_path), CORRELATION_COLUMNS)


def trend_fits(spark: SparkSession, source_dir: str, panel_path: str | None = None
               ) -> DataFrame:
    return line_fits(_explore(spark, source_dir, panel_path), "zhvi", TREND_DRIVERS,
                     ("n", "slope", "intercept", "r2"))


def division_trend_fits(spark: SparkSession, source_dir: str, panel_path: str | None = None
                        ) -> DataFrame:
    return grouped_line_fits(_explore(spark, source_dir, panel_path), "division", "zhvi", DIVISION_DRIVER,
                             ("n", "slope", "intercept", "r2"))


def described_relations(spark: SparkSession, source_dir: str, panel_path: str | None = None
                        ) -> DataFrame:
    return line_fits(_explore(spark, source_dir, panel_path), "zhvi", DESCRIBED_DRIVERS,
                     ("n", "slope", "intercept", "r"))


def trend_points(panel: DataFrame) -> DataFrame:
    """(fit, x_name, division, date, x, y) for the pooled and per-division fits."""
    pooled = [panel.select(F.lit("pooled").alias("fit"), F.lit(x).alias("x_name"), "division",
                           "date", F.col(x).cast("double").alias("x"), F.col("zhvi").alias("y"))
              for x in TREND_DRIVERS]
    per_division = panel.select(F.col("division").alias("fit"),
                                F.lit(DIVISION_DRIVER).alias("x_name"), "division", "date",
                                F.col(DIVISION_DRIVER).alias("x"), F.col("zhvi").alias("y"))
    out = per_division
    for p in pooled:
        out = out.unionByName(p)
    return out


def trend_confidence_band(spark: SparkSession, source_dir: str, panel_path: str | None = None
                          ) -> DataFrame:
    return confidence_band(trend_points(_explore(spark, source_dir, panel_path)))


def trend_resampled_band(spark: SparkSession, source_dir: str, panel_path: str | None = None,
                         refits: int = 1000) -> DataFrame:
    return resampled_band(trend_points(_explore(spark, source_dir, panel_path)), refits)


def division_series(spark: SparkSession, source_dir: str, panel_path: str | None = None
                    ) -> DataFrame:
    panel = _explore(spark, source_dir, panel_path)
    return panel.groupBy("division", "date").agg(F.avg("zhvi").alias("zhvi"),
                                                 F.avg("price_to_income").alias("price_to_income"))


# ---------------------------------------------------------------- reference SQL

def _fit_sql(x: str, last: str) -> str:
    ok = f"regr_count(zhvi, {x}) >= 2 AND regr_sxx(zhvi, {x}) <> 0"
    slope = f"regr_sxy(zhvi, {x}) / regr_sxx(zhvi, {x})"
    last_expr = {
        "r2": f"CASE WHEN {ok} AND regr_syy(zhvi, {x}) <> 0 THEN "
              f"regr_sxy(zhvi, {x}) ^ 2 / (regr_sxx(zhvi, {x}) * regr_syy(zhvi, {x})) END",
        "r": f"CASE WHEN {ok} AND regr_syy(zhvi, {x}) <> 0 THEN "
             f"regr_sxy(zhvi, {x}) / sqrt(regr_sxx(zhvi, {x}) * regr_syy(zhvi, {x})) END",
    }[last]
    return (f"regr_count(zhvi, {x}) AS n, CASE WHEN {ok} THEN {slope} END AS slope, "
            f"CASE WHEN {ok} THEN regr_avgy(zhvi, {x}) - {slope} * regr_avgx(zhvi, {x}) END "
            f"AS intercept, {last_expr} AS {last}")


TREND_FITS_SQL = f"WITH {enrich.EXPLORE_PANEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, {_fit_sql(x, 'r2')} FROM explore_panel" for x in TREND_DRIVERS)

DESCRIBED_RELATIONS_SQL = f"WITH {enrich.EXPLORE_PANEL_CTES} " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, {_fit_sql(x, 'r')} FROM explore_panel" for x in DESCRIBED_DRIVERS)

DIVISION_TREND_FITS_SQL = (
    f"WITH {enrich.EXPLORE_PANEL_CTES} SELECT division, {_fit_sql(DIVISION_DRIVER, 'r2')} "
    f"FROM explore_panel GROUP BY division HAVING regr_count(zhvi, {DIVISION_DRIVER}) >= 1")


def _corr_pair(x: str, y: str) -> str:
    ok = (f"regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) <> 0 "
          f"AND regr_syy({y}, {x}) <> 0")
    r = "1.0" if x == y else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {ok} THEN {r} END AS r FROM explore_panel"


CORRELATION_MATRIX_SQL = f"WITH {enrich.EXPLORE_PANEL_CTES} " + " UNION ALL ".join(
    _corr_pair(x, y) for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS)

DIVISION_SERIES_SQL = f"""WITH {enrich.EXPLORE_PANEL_CTES}
SELECT division, date, avg(zhvi) AS zhvi, avg(price_to_income) AS price_to_income
FROM explore_panel GROUP BY division, date"""

_POINTS = " UNION ALL ".join(
    [f"SELECT division AS fit, '{DIVISION_DRIVER}' AS x_name, division, date, "
     f"{DIVISION_DRIVER} AS x, zhvi AS y FROM explore_panel"]
    + [f"SELECT 'pooled', '{x}', division, date, CAST({x} AS DOUBLE), zhvi FROM explore_panel"
       for x in TREND_DRIVERS])

TREND_CONFIDENCE_BAND_SQL = f"""WITH {enrich.EXPLORE_PANEL_CTES},
points AS (SELECT * FROM ({_POINTS}) WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
  SELECT fit, x_name, count(*) AS n, avg(x) AS xbar, regr_sxx(y, x) AS sxx,
         CASE WHEN count(*) >= 2 AND regr_sxx(y, x) <> 0
              THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
         CASE WHEN count(*) >= 2 AND regr_sxx(y, x) <> 0
              THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept
  FROM points GROUP BY fit, x_name),
fitted AS (SELECT p.*, l.n, l.xbar, l.sxx, l.intercept + l.slope * p.x AS y_hat
           FROM points p JOIN lines l USING (fit, x_name)),
resid AS (SELECT fit, x_name, sum((y - y_hat) ^ 2) AS sse FROM fitted GROUP BY fit, x_name),
band AS (
  SELECT f.*, CASE WHEN f.n >= 3 THEN 1.96 * sqrt(r.sse / (f.n - 2))
                    * sqrt(1.0 / f.n + (f.x - f.xbar) ^ 2 / nullif(f.sxx, 0)) END AS half
  FROM fitted f JOIN resid r USING (fit, x_name))
SELECT fit, x_name, division, date, x, y_hat, y_hat - half AS lower, y_hat + half AS upper
FROM band"""
