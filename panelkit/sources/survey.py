"""Zipped yearly survey extracts, landed as one row per member line.

A member's line 0 names its fields; the naming changed in 2016 (``S0201_006E``
became ``S0201_0006E``), and column order varies by year. Field positions are
resolved once per member from its header and joined onto the member's records,
so each record is split and read by position inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions import csv_fields, decimal_number, last_token
from panelkit.session import run_dir

DATA_SUFFIX = ".S0201-Data.csv"
# A counted member contains this pattern; its four digits are the survey year.
MEMBER_YEAR_PATTERN = r"ACSSPP1Y(\d{4})\.S0201-Data\.csv"

# Output measure -> candidate field names, the pre-2016 name first.
MEASURE_FIELDS = {
    "population": ("S0201_006E", "S0201_0006E"),
    "bachelors_pct": ("S0201_099E", "S0201_0099E"),
    "median_income": ("S0201_214E", "S0201_0214E"),
}
LABEL_ROW_ID = "Geography"


def member_year(member) -> Column:
    """Survey year of a counted member name, else null."""
    m = F.col(member) if isinstance(member, str) else member
    year = F.regexp_extract(m, MEMBER_YEAR_PATTERN, 1)
    return F.when(F.endswith(m, F.lit(DATA_SUFFIX)) & (year != ""), year.cast("int"))


def _first_present(header: Column, names: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.when(F.array_contains(header, n), F.lit(n)) for n in names])


def member_catalogue(lines: DataFrame) -> DataFrame:
    """One row per (archive, member): lines, counted, year and the chosen field names."""
    counts = lines.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("lines"))
    heads = (lines.filter(F.col("line_no") == 0)
             .select("archive", "member", csv_fields("line").alias("header"))
             .dropDuplicates(["archive", "member"]))
    cat = counts.join(heads, ["archive", "member"], "left").withColumn(
        "year", member_year("member"))
    cols = [F.col("archive"), F.col("member"), F.col("lines"),
            F.col("year").isNotNull().alias("counted"), F.col("year")]
    for measure, names in MEASURE_FIELDS.items():
        out = {"population": "population_field", "bachelors_pct": "bachelors_field",
               "median_income": "income_field"}[measure]
        cols.append(F.when(F.col("year").isNotNull(),
                           _first_present(F.col("header"), names)).alias(out))
    return cat.select(*cols)


def member_fields(lines: DataFrame) -> DataFrame:
    """Counted members with the 1-based position of each field they use.

    A counted member whose header holds neither name of a measure fails the job.
    """
    heads = (lines.filter(F.col("line_no") == 0)
             .withColumn("year", member_year("member"))
             .filter(F.col("year").isNotNull())
             .select("archive", "member", "year", csv_fields("line").alias("header"))
             .dropDuplicates(["archive", "member"]))

    def pos(name: str) -> Column:
        return F.array_position("header", F.lit(name)).cast("int")

    cols = [F.col("archive"), F.col("member"), F.col("year"),
            pos("GEO_ID").alias("geo_pos"), pos("NAME").alias("name_pos")]
    for measure, names in MEASURE_FIELDS.items():
        first = F.coalesce(*[F.when(pos(n) > 0, pos(n)) for n in names])
        cols.append(F.when(
            first.isNull(),
            F.raise_error(F.concat(F.lit(f"member has no field {' or '.join(names)}: "),
                                   F.col("member")))).otherwise(first).cast("int")
                    .alias(f"{measure}_pos"))
    return heads.select(*cols)


def _at(fields: Column, pos_col: str) -> Column:
    p = F.col(pos_col)
    return F.when(p > 0, F.try_element_at(fields, p))


def place_records(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Typed place records of the counted members, with state name and division.

    Every line after the header gives a row, except label rows whose GEO_ID is
    'Geography'; repeated records stay repeated.
    """
    # One row per member, written once: the planner sees its true size, broadcasts it
    # while it is small and otherwise lets adaptive execution split skewed members.
    # The line is split once, before the join, so filters pushed into the join
    # read the split fields instead of repeating the split.
    path = run_dir(lines.sparkSession, "member-fields")
    found = member_fields(lines)
    found.write.parquet(path)
    fields = lines.sparkSession.read.schema(found.schema).parquet(path)
    recs = (lines.filter(F.col("line_no") > 0)
            .select("archive", "member", csv_fields("line").alias("_f"))
            .join(fields, ["archive", "member"]))
    recs = recs.select(
        "archive", "member", "year",
        _at(F.col("_f"), "geo_pos").alias("geo_id"),
        _at(F.col("_f"), "name_pos").alias("name"),
        *[decimal_number(_at(F.col("_f"), f"{m}_pos")).alias(m) for m in MEASURE_FIELDS])
    recs = recs.filter(~F.col("geo_id").eqNullSafe(LABEL_ROW_ID))
    states = geo.select("state_name", "division")
    return (recs.withColumn("state_name", last_token("name"))
            .join(states, "state_name", "left")
            .select("archive", "member", "year", "geo_id", "name", "state_name", "division",
                    "population", "bachelors_pct", "median_income"))
