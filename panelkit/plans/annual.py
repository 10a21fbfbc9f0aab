"""Annual division features from the landed survey, permit and payload sources.

Jobs:

* ``permits_state_year``      permit counts per state sheet and year
* ``division_permits``        permits summed per division and year (written)
* ``payload_records``         header-first JSON payloads flattened to record fields
* ``vacancy_state_year``      typed rental vacancy records
* ``households_state_year``   typed household records
* ``division_vacancy``        housing-unit-weighted vacancy rate per division-year (written)
* ``division_households``     households summed per division-year (written)
* ``survey_members``          catalogue of archive members and their chosen fields
* ``survey_place_records``    typed place records of the counted members
* ``survey_value_quality``    usable numbers versus codes per year and measure
* ``acs_features``            population, weighted income and bachelor's share per division-year
* ``division_year_features``  the six annual features side by side
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.geo import attach_division
from panelkit.operators.panel import blank_code
from panelkit.operators.rollup import group_sum, weighted_mean
from panelkit.session import run_dir
from panelkit.sources.payloads import payload_records as _payload_records, typed_state_records
from panelkit.sources.sinks import write_and_reload
from panelkit.sources.survey import MEASURE_FIELDS, member_catalogue, place_records
from panelkit.plans.sqlparts import num
from panelkit.sources.tables import read_table
from panelkit.sources.workbook import positional_extract

PERMITS_BOOK = "building_permits_by_state.xlsx"
FIRST_YEAR, LAST_YEAR = 2010, 2024
FEATURE_COLUMNS = ["total_population", "median_income", "bachelors_pct",
                   "total_households", "construction_permits", "rental_vacancy_rate"]
SURVEY_FEATURES = FEATURE_COLUMNS[:3]


# ---------------------------------------------------------------- transforms

def permits_state_year_df(rows: DataFrame, geo: DataFrame, lo: int = FIRST_YEAR,
                          hi: int = LAST_YEAR) -> DataFrame:
    """(state, division, year, construction_permits) from the state sheets.

    A sheet counts when its name is a state abbreviation; the job fails when
    none does. Cell 1 is the year and cell 3 the units; identical rows count once.
    """
    book = rows.filter(F.col("book") == PERMITS_BOOK)
    states = geo.select(F.col("abbr").alias("sheet"), "division")
    counted = book.join(states, "sheet")
    if counted.select("sheet").limit(1).count() == 0:
        raise ValueError(f"no sheet of {PERMITS_BOOK} names a state")
    return (positional_extract(counted, 1, 3, lo, hi, "year", "construction_permits",
                               keep=("sheet", "division"))
            .select(F.col("sheet").alias("state"), "division", "year", "construction_permits")
            .distinct())


def division_permits_df(rows: DataFrame, geo: DataFrame, missing_code: float | None = None) -> DataFrame:
    """Permits per division and year; equal (year, division, units) triples count once."""
    per_state = blank_code(permits_state_year_df(rows, geo), ["construction_permits"], missing_code).dropna(
        subset=["construction_permits"])
    return per_state.groupBy("year", "division").agg(
        F.sum_distinct("construction_permits").alias("construction_permits"))


def vacancy_state_year_df(payloads: DataFrame, geo: DataFrame) -> DataFrame:
    recs = typed_state_records(payloads, "rental_vacancy",
                               {"rental_vacancy_rate": "DP04_0005E",
                                "total_housing_units": "DP04_0001E"})
    return attach_division(recs, geo, "state", "fips")


def households_state_year_df(payloads: DataFrame, geo: DataFrame) -> DataFrame:
    recs = typed_state_records(payloads, "households", {"total_households": "DP02_0001E"})
    return attach_division(recs, geo, "state", "fips")


def division_vacancy_df(payloads: DataFrame, geo: DataFrame, missing_code: float | None = None) -> DataFrame:
    """sum(rate x units) / sum(units) per year and division over complete records."""
    measures = ["rental_vacancy_rate", "total_housing_units"]
    recs = blank_code(vacancy_state_year_df(payloads, geo), measures, missing_code).dropna(
        subset=["division", *measures])
    return recs.groupBy("year", "division").agg(
        weighted_mean("rental_vacancy_rate", "total_housing_units").alias("rental_vacancy_rate"))


def division_households_df(payloads: DataFrame, geo: DataFrame, missing_code: float | None = None) -> DataFrame:
    recs = blank_code(households_state_year_df(payloads, geo), ["total_households"], missing_code).dropna(
        subset=["division", "total_households"])
    return group_sum(recs, ["year", "division"], "total_households")


def acs_features_df(lines: DataFrame, geo: DataFrame, missing_code: float | None = None) -> DataFrame:
    """Population total and population-weighted income and bachelor's share per
    division and year, over records with a division and a population."""
    recs = blank_code(place_records(lines, geo), list(MEASURE_FIELDS), missing_code).dropna(
        subset=["division", "population"])
    return recs.groupBy("division", "year").agg(
        F.sum("population").alias("total_population"),
        weighted_mean("median_income", "population").alias("median_income"),
        weighted_mean("bachelors_pct", "population").alias("bachelors_pct"))


def value_quality_df(lines: DataFrame, geo: DataFrame) -> DataFrame:
    """Per year and measure: records, numeric values and the rest."""
    recs = place_records(lines, geo)
    per_year = recs.groupBy("year").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(m).alias(m) for m in MEASURE_FIELDS])
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("numeric"))
                        for m in MEASURE_FIELDS])
    return (per_year.select("year", "records", F.inline(stacked))
            .select("year", "measure", "records", "numeric",
                    (F.col("records") - F.col("numeric")).alias("non_numeric")))


def division_year_features_df(spark: SparkSession, source_dir: str,
                              lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                              geo: DataFrame | None = None, missing_code: float | None = None) -> DataFrame:
    """The six features per division-year present in any source, nulls where absent.

    ``geo`` replaces the state dimension; its ``division`` column decides what the
    states are grouped into. Source values equal to ``missing_code`` count as missing.
    The four sources are stacked and grouped once (one shuffle) instead of three
    full outer joins; each source has at most one row per key.
    """
    geo = read_table(spark, source_dir, "geo_states") if geo is None else geo
    rows = read_table(spark, source_dir, "workbook_rows")
    payloads = read_table(spark, source_dir, "census_payloads")
    lines = read_table(spark, source_dir, "survey_lines")
    parts = [acs_features_df(lines, geo, missing_code), division_households_df(payloads, geo, missing_code),
             division_permits_df(rows, geo, missing_code), division_vacancy_df(payloads, geo, missing_code)]
    stacked = None
    for p in parts:
        p = p.filter(F.col("year").between(lo, hi))
        stacked = p if stacked is None else stacked.unionByName(p, allowMissingColumns=True)
    return (stacked.groupBy("division", "year")
            .agg(*[F.max(c).alias(c) for c in FEATURE_COLUMNS])
            .select("division", F.col("year").cast("int").alias("year"), *FEATURE_COLUMNS))


# ---------------------------------------------------------------- jobs

def _sources(spark, source_dir, *names):
    return [read_table(spark, source_dir, n) for n in names]


def permits_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, geo = _sources(spark, source_dir, "workbook_rows", "geo_states")
    return permits_state_year_df(rows, geo)


def division_permits(spark: SparkSession, source_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    rows, geo = _sources(spark, source_dir, "workbook_rows", "geo_states")
    return write_and_reload(spark, division_permits_df(rows, geo),
                            output_dir or run_dir(spark, "division_permits"), ["year", "division"])


def payload_records(spark: SparkSession, source_dir: str) -> DataFrame:
    (payloads,) = _sources(spark, source_dir, "census_payloads")
    return _payload_records(payloads)


def vacancy_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, geo = _sources(spark, source_dir, "census_payloads", "geo_states")
    return vacancy_state_year_df(payloads, geo).select(
        "year", "state", "name", "rental_vacancy_rate", "total_housing_units", "division")


def households_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    payloads, geo = _sources(spark, source_dir, "census_payloads", "geo_states")
    return households_state_year_df(payloads, geo).select(
        "year", "state", "name", "total_households", "division")


def division_vacancy(spark: SparkSession, source_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    payloads, geo = _sources(spark, source_dir, "census_payloads", "geo_states")
    return write_and_reload(spark, division_vacancy_df(payloads, geo),
                            output_dir or run_dir(spark, "division_vacancy"), ["year", "division"])


def division_households(spark: SparkSession, source_dir: str, output_dir: str | None = None
                        ) -> DataFrame:
    payloads, geo = _sources(spark, source_dir, "census_payloads", "geo_states")
    return write_and_reload(spark, division_households_df(payloads, geo),
                            output_dir or run_dir(spark, "division_households"),
                            ["year", "division"])


def survey_members(spark: SparkSession, source_dir: str) -> DataFrame:
    (lines,) = _sources(spark, source_dir, "survey_lines")
    return member_catalogue(lines)


def survey_place_records(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, geo = _sources(spark, source_dir, "survey_lines", "geo_states")
    return place_records(lines, geo)


def survey_value_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, geo = _sources(spark, source_dir, "survey_lines", "geo_states")
    return value_quality_df(lines, geo)


def acs_features(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, geo = _sources(spark, source_dir, "survey_lines", "geo_states")
    return acs_features_df(lines, geo)


def division_year_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return division_year_features_df(spark, source_dir)


# ---------------------------------------------------------------- reference SQL

_num = num


_PERMITS_STATE_YEAR = f"""
permits_state_year AS (
  SELECT DISTINCT w.sheet AS state, g.division,
         CAST(trunc({_num('w.cells[2]')}) AS INT) AS year, {_num('w.cells[4]')} AS construction_permits
  FROM workbook_rows w JOIN geo_states g ON w.sheet = g.abbr
  WHERE w.book = 'building_permits_by_state.xlsx'
    AND {_num('w.cells[2]')} BETWEEN 2010 AND 2024 AND {_num('w.cells[4]')} IS NOT NULL)"""

PERMITS_STATE_YEAR_SQL = f"WITH {_PERMITS_STATE_YEAR} SELECT * FROM permits_state_year"

_DIVISION_PERMITS = """
division_permits AS (
  SELECT year, division, sum(construction_permits) AS construction_permits
  FROM (SELECT DISTINCT year, division, construction_permits FROM permits_state_year)
  GROUP BY year, division)"""

DIVISION_PERMITS_SQL = f"WITH {_PERMITS_STATE_YEAR}, {_DIVISION_PERMITS} SELECT * FROM division_permits"

_PAYLOAD_RECORDS = """
payload_json AS (SELECT path, dataset, year, from_json(body, '[["VARCHAR"]]') AS a
                 FROM census_payloads),
payload_rows AS (SELECT path, dataset, year, a[1] AS header, CAST(i - 1 AS INT) AS record_no,
                        a[i] AS record
                 FROM payload_json, range(2, len(a) + 1) t(i)),
payload_records AS (SELECT path, dataset, year, record_no, header[j] AS field, record[j] AS value
                    FROM payload_rows, range(1, len(record) + 1) t(j))"""

PAYLOAD_RECORDS_SQL = f"""WITH {_PAYLOAD_RECORDS}
SELECT path, dataset, year, record_no, field, value FROM payload_records"""


def _field(name: str) -> str:
    return f"record[list_position(header, '{name}')]"


def _pad(expr: str) -> str:
    return f"CASE WHEN length({expr}) >= 2 THEN {expr} ELSE lpad({expr}, 2, '0') END"


_VACANCY_STATE_YEAR = f"""
vacancy_state_year AS (
  SELECT r.year, {_pad(_field('state'))} AS state, {_field('NAME')} AS name,
         {_num(_field('DP04_0005E'))} AS rental_vacancy_rate,
         {_num(_field('DP04_0001E'))} AS total_housing_units, g.division
  FROM payload_rows r LEFT JOIN geo_states g ON {_pad(_field('state'))} = g.fips
  WHERE r.dataset = 'rental_vacancy')"""

VACANCY_STATE_YEAR_SQL = (f"WITH {_PAYLOAD_RECORDS}, {_VACANCY_STATE_YEAR} "
                          "SELECT * FROM vacancy_state_year")

_HOUSEHOLDS_STATE_YEAR = f"""
households_state_year AS (
  SELECT r.year, {_pad(_field('state'))} AS state, {_field('NAME')} AS name,
         {_num(_field('DP02_0001E'))} AS total_households, g.division
  FROM payload_rows r LEFT JOIN geo_states g ON {_pad(_field('state'))} = g.fips
  WHERE r.dataset = 'households')"""

HOUSEHOLDS_STATE_YEAR_SQL = (f"WITH {_PAYLOAD_RECORDS}, {_HOUSEHOLDS_STATE_YEAR} "
                             "SELECT * FROM households_state_year")

_DIVISION_VACANCY = """
division_vacancy AS (
  SELECT year, division,
         sum(rental_vacancy_rate * total_housing_units) / nullif(sum(total_housing_units), 0)
           AS rental_vacancy_rate
  FROM vacancy_state_year
  WHERE division IS NOT NULL AND rental_vacancy_rate IS NOT NULL
    AND total_housing_units IS NOT NULL
  GROUP BY year, division)"""

DIVISION_VACANCY_SQL = (f"WITH {_PAYLOAD_RECORDS}, {_VACANCY_STATE_YEAR}, {_DIVISION_VACANCY} "
                        "SELECT * FROM division_vacancy")

_DIVISION_HOUSEHOLDS = """
division_households AS (
  SELECT year, division, sum(total_households) AS total_households
  FROM households_state_year
  WHERE division IS NOT NULL AND total_households IS NOT NULL
  GROUP BY year, division)"""

DIVISION_HOUSEHOLDS_SQL = (f"WITH {_PAYLOAD_RECORDS}, {_HOUSEHOLDS_STATE_YEAR}, {_DIVISION_HOUSEHOLDS} "
                           "SELECT * FROM division_households")

_CSV = r"""',("[^"]*(?:""[^"]*)*"|[^,]*)'"""


def _unquote(expr: str) -> str:
    inner = f"""replace(regexp_replace({expr}, '^"|"$', '', 'g'), '""', '"')"""
    value = f"""CASE WHEN starts_with({expr}, '"') THEN {inner} ELSE {expr} END"""
    return f"nullif({value}, '')"


_SURVEY = f"""
survey_split AS (
  SELECT archive, member, line_no,
         list_transform(regexp_extract_all(',' || line, {_CSV}, 1), lambda x: {_unquote('x')}) AS f,
         CASE WHEN ends_with(member, '.S0201-Data.csv')
                AND regexp_matches(member, 'ACSSPP1Y[0-9]{{4}}\\.S0201-Data\\.csv')
              THEN CAST(regexp_extract(member, 'ACSSPP1Y([0-9]{{4}})\\.S0201-Data\\.csv', 1) AS INT)
         END AS year
  FROM survey_lines),
survey_heads AS (
  SELECT archive, member, year, f AS header,
         CASE WHEN list_contains(f, 'S0201_006E') THEN 'S0201_006E'
              WHEN list_contains(f, 'S0201_0006E') THEN 'S0201_0006E' END AS population_field,
         CASE WHEN list_contains(f, 'S0201_099E') THEN 'S0201_099E'
              WHEN list_contains(f, 'S0201_0099E') THEN 'S0201_0099E' END AS bachelors_field,
         CASE WHEN list_contains(f, 'S0201_214E') THEN 'S0201_214E'
              WHEN list_contains(f, 'S0201_0214E') THEN 'S0201_0214E' END AS income_field
  FROM survey_split WHERE line_no = 0),
survey_place_records AS (
  SELECT s.archive, s.member, s.year,
         s.f[list_position(h.header, 'GEO_ID')] AS geo_id,
         s.f[list_position(h.header, 'NAME')] AS name,
         regexp_replace(split_part(s.f[list_position(h.header, 'NAME')], ',', -1),
                        '^\\s+|\\s+$', '', 'g') AS state_name,
         {_num("s.f[list_position(h.header, h.population_field)]")} AS population,
         {_num("s.f[list_position(h.header, h.bachelors_field)]")} AS bachelors_pct,
         {_num("s.f[list_position(h.header, h.income_field)]")} AS median_income
  FROM survey_split s JOIN survey_heads h ON s.archive = h.archive AND s.member = h.member
  WHERE s.year IS NOT NULL AND s.line_no > 0
    AND s.f[list_position(h.header, 'GEO_ID')] IS DISTINCT FROM 'Geography'),
survey_places AS (
  SELECT p.*, g.division FROM survey_place_records p
  LEFT JOIN geo_states g ON p.state_name = g.state_name)"""

SURVEY_PLACE_RECORDS_SQL = f"""WITH {_SURVEY}
SELECT archive, member, year, geo_id, name, state_name, division, population, bachelors_pct,
       median_income FROM survey_places"""

SURVEY_MEMBERS_SQL = f"""WITH {_SURVEY}
SELECT l.archive, l.member, l.lines, h.year IS NOT NULL AS counted, h.year,
       CASE WHEN h.year IS NOT NULL THEN h.population_field END AS population_field,
       CASE WHEN h.year IS NOT NULL THEN h.bachelors_field END AS bachelors_field,
       CASE WHEN h.year IS NOT NULL THEN h.income_field END AS income_field
FROM (SELECT archive, member, count(*) AS lines FROM survey_lines GROUP BY ALL) l
LEFT JOIN survey_heads h ON l.archive = h.archive AND l.member = h.member"""

SURVEY_VALUE_QUALITY_SQL = f"""WITH {_SURVEY}
SELECT year, measure, records, numeric, records - numeric AS non_numeric FROM (
  SELECT year, 'population' AS measure, count(*) AS records, count(population) AS numeric
  FROM survey_places GROUP BY year
  UNION ALL SELECT year, 'bachelors_pct', count(*), count(bachelors_pct)
  FROM survey_places GROUP BY year
  UNION ALL SELECT year, 'median_income', count(*), count(median_income)
  FROM survey_places GROUP BY year)"""

_ACS_FEATURES = """
acs_features AS (
  SELECT division, year, sum(population) AS total_population,
         sum(CASE WHEN median_income IS NOT NULL THEN median_income * population END)
           / nullif(sum(CASE WHEN median_income IS NOT NULL THEN population END), 0)
           AS median_income,
         sum(CASE WHEN bachelors_pct IS NOT NULL THEN bachelors_pct * population END)
           / nullif(sum(CASE WHEN bachelors_pct IS NOT NULL THEN population END), 0)
           AS bachelors_pct
  FROM survey_places WHERE division IS NOT NULL AND population IS NOT NULL
  GROUP BY division, year)"""

ACS_FEATURES_SQL = f"WITH {_SURVEY}, {_ACS_FEATURES} SELECT * FROM acs_features"

_DIVISION_YEAR_FEATURES = """
feature_keys AS (
  SELECT division, year FROM acs_features WHERE year BETWEEN 2010 AND 2024
  UNION SELECT division, year FROM division_households WHERE year BETWEEN 2010 AND 2024
  UNION SELECT division, year FROM division_permits WHERE year BETWEEN 2010 AND 2024
  UNION SELECT division, year FROM division_vacancy WHERE year BETWEEN 2010 AND 2024),
division_year_features AS (
  SELECT k.division, CAST(k.year AS INT) AS year, a.total_population, a.median_income,
         a.bachelors_pct, h.total_households, p.construction_permits, v.rental_vacancy_rate
  FROM feature_keys k
  LEFT JOIN acs_features a ON a.division = k.division AND a.year = k.year
  LEFT JOIN division_households h ON h.division = k.division AND h.year = k.year
  LEFT JOIN division_permits p ON p.division = k.division AND p.year = k.year
  LEFT JOIN division_vacancy v ON v.division = k.division AND v.year = k.year)"""

# Every annual source, in dependency order, ending with the side-by-side table.
ANNUAL_FEATURE_CTES = ", ".join([
    _SURVEY, _ACS_FEATURES, _PERMITS_STATE_YEAR, _DIVISION_PERMITS, _PAYLOAD_RECORDS,
    _VACANCY_STATE_YEAR, _DIVISION_VACANCY, _HOUSEHOLDS_STATE_YEAR, _DIVISION_HOUSEHOLDS,
    _DIVISION_YEAR_FEATURES])

DIVISION_YEAR_FEATURES_SQL = f"WITH {ANNUAL_FEATURE_CTES} SELECT * FROM division_year_features"
