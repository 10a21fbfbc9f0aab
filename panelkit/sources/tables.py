"""Readers for the landed source tables, with declared schemas.

Each table is one parquet dataset ``<source_dir>/<name>.parquet``. Declaring the
schema keeps a drifted file from silently changing types; parquet still prunes
columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.sources.wide import canonical_name, month_of_column

GEO_STATES = T.StructType([
    T.StructField("fips", T.StringType()),
    T.StructField("abbr", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("division", T.StringType()),
])

WORKBOOK_ROWS = T.StructType([
    T.StructField("book", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

CENSUS_PAYLOADS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SURVEY_LINES = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Region columns of the wide home value table; every month column is a double.
HOME_VALUE_REGION_COLUMNS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("size_rank", T.LongType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_type", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("metro", T.StringType()),
    T.StructField("county_name", T.StringType()),
])

SCHEMAS = {
    "geo_states": GEO_STATES,
    "workbook_rows": WORKBOOK_ROWS,
    "census_payloads": CENSUS_PAYLOADS,
    "survey_lines": SURVEY_LINES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def home_value_schema(found: T.StructType) -> T.StructType:
    """The declared types of region and month columns; other columns stay as found."""
    declared = {f.name: f for f in HOME_VALUE_REGION_COLUMNS.fields}
    return T.StructType([
        declared[f.name] if f.name in declared
        else T.StructField(f.name, T.DoubleType()) if month_of_column(canonical_name(f.name)) is not None
        else f for f in found.fields])


def read_home_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the wide home value table: declared region columns plus one double per month.

    The month columns are discovered from the file's own schema (a footer read,
    no data scan) because the source adds a column every month.
    """
    path = table_path(source_dir, "home_values")
    return spark.read.schema(home_value_schema(spark.read.parquet(path).schema)).parquet(path)


def read_home_value_text(spark: SparkSession, path: str) -> DataFrame:
    """The wide home value table from delimited text with a header row.

    A line with too few or unreadable fields fails the job and names its file.
    """
    found = spark.read.option("header", True).csv(path).schema
    return (spark.read.option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
            .schema(home_value_schema(found)).csv(path))
