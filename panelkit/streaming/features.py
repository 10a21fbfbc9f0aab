"""Division-year features kept current while survey extracts and payloads land.

* survey extracts: population total and population-weighted income and
  bachelor's share per division and year, as the batch survey rollup computes;
* survey payloads: housing-unit-weighted vacancy rate and household totals.

Both keep weighted means as two additive sums (value x weight, weight), so the
partial of each micro-batch merges exactly with the earlier ones. The lines of a
member may land in several files: lines wait until their member's header has come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import annual
from panelkit.sources.survey import member_year, place_records
from panelkit.sources.tables import CENSUS_PAYLOADS, SURVEY_LINES
from panelkit.streaming.incremental import FILES_PER_BATCH, landed_stream, run_incremental, sum_partials

_SURVEY_SUMS = ["total_population", "income_weighted", "income_weight",
                "bachelors_weighted", "bachelors_weight"]


def _weighted(value: str, weight: str):
    ok = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return (F.sum(F.when(ok, F.col(value) * F.col(weight))),
            F.sum(F.when(ok, F.col(weight))))


def survey_partials(geo: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def run(batch: DataFrame) -> DataFrame:
        recs = place_records(batch, geo).dropna(subset=["division", "population"])
        inc_w, inc = _weighted("median_income", "population")
        bach_w, bach = _weighted("bachelors_pct", "population")
        return recs.groupBy("division", "year").agg(
            F.sum("population").alias("total_population"),
            inc_w.alias("income_weighted"), inc.alias("income_weight"),
            bach_w.alias("bachelors_weighted"), bach.alias("bachelors_weight"))
    return run


def hold_headless(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to count now, lines to keep) of the counted members.

    Kept are the lines whose member has no header yet, and one header per member for the
    lines that land later. Headers give no record, so none counts twice.
    """
    member = ["archive", "member"]
    counted = lines.filter(member_year("member").isNotNull())
    headers = counted.filter(F.col("line_no") == 0).dropDuplicates(member)
    records = counted.filter(F.col("line_no") > 0)
    known = headers.select(*member)
    return (headers.unionByName(records.join(known, member, "left_semi").select(*lines.columns)),
            headers.unionByName(records.join(known, member, "left_anti").select(*lines.columns)))


def survey_finish(parts: DataFrame) -> DataFrame:
    s = sum_partials(parts, ["division", "year"], _SURVEY_SUMS)
    return s.select("division", "year", "total_population",
                    F.try_divide("income_weighted", "income_weight").alias("median_income"),
                    F.try_divide("bachelors_weighted", "bachelors_weight").alias("bachelors_pct"))


def survey_feature_stream(spark: SparkSession, landing: str, geo: DataFrame,
                          state_dir: str, output_dir: str,
                          files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every survey-line file landed under ``landing`` not yet processed."""
    run_incremental(spark, landed_stream(spark, landing, SURVEY_LINES, files_per_batch),
                    survey_partials(geo), survey_finish, ["division", "year"], _SURVEY_SUMS,
                    state_dir, output_dir, hold_headless)


def payload_partials(geo: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def run(batch: DataFrame) -> DataFrame:
        vac = annual.vacancy_state_year_df(batch, geo).dropna(
            subset=["division", "rental_vacancy_rate", "total_housing_units"])
        vac = vac.groupBy("year", "division").agg(
            F.sum(F.col("rental_vacancy_rate") * F.col("total_housing_units")).alias("num"),
            F.sum("total_housing_units").alias("den")).withColumn(
            "dataset", F.lit("rental_vacancy"))
        hh = annual.households_state_year_df(batch, geo).dropna(
            subset=["division", "total_households"])
        hh = hh.groupBy("year", "division").agg(
            F.sum("total_households").alias("num"), F.lit(None).cast("double").alias("den")
        ).withColumn("dataset", F.lit("households"))
        return vac.unionByName(hh)
    return run


def payload_finish(parts: DataFrame) -> DataFrame:
    s = sum_partials(parts, ["dataset", "year", "division"], ["num", "den"])
    value = F.when(F.col("dataset") == "rental_vacancy", F.try_divide("num", "den")).otherwise(
        F.col("num"))
    return s.select("dataset", "year", "division", value.alias("value"))


def payload_feature_stream(spark: SparkSession, landing: str, geo: DataFrame,
                           state_dir: str, output_dir: str) -> None:
    """Process every payload file landed under ``landing`` not yet processed."""
    run_incremental(spark, landed_stream(spark, landing, CENSUS_PAYLOADS),
                    payload_partials(geo), payload_finish, ["dataset", "year", "division"],
                    ["num", "den"], state_dir, output_dir)
