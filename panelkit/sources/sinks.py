"""Delimited-text sinks and typed reads, the hand-over format between entry points."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import trim_ws, written_number


MARKER_SCHEMA = "number long, version string"


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as header-first CSV, replacing earlier output at ``path``.

    Row order within and across part files follows ``df``'s sort, if any.
    """
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header-first CSV with a declared schema; empty fields load as null."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(schema).csv(path))


def checked_header(spark: SparkSession, path: str, required: list[str]) -> list[str]:
    """Column names of a written table.

    Raises FileNotFoundError when nothing is at ``path`` and ValueError naming the
    ``required`` columns that are absent.
    """
    try:
        header = spark.read.option("header", True).csv(path).columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"no table has been written to {path}; run the stage before this one first") from exc
        raise
    missing = sorted(set(required) - set(header))
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; write them or rename its header")
    return header


def validated_load(spark: SparkSession, path: str, schema: T.StructType,
                   required: list[str]) -> DataFrame:
    """Read a written panel by its column names, failing as ``checked_header`` does.

    Extra columns are allowed and read as text.
    """
    header = checked_header(spark, path, required)
    declared = {f.name: f for f in schema.fields}
    fields = [declared.get(c, T.StructField(c, T.StringType())) for c in header]
    return read_csv(spark, path, T.StructType(fields))


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     order: list[str] | None = None) -> DataFrame:
    """Write ``df`` as CSV at ``path`` (sorted by ``order``) and read it back typed."""
    write_csv(df.orderBy(*order) if order else df, path)
    return read_csv(spark, path, df.schema)


def load_annual_feature(spark: SparkSession, path: str, value_col: str,
                        first_year: int = 2010, last_year: int = 2024) -> DataFrame:
    """(division, year, value) from a written division-year table.

    Every column is read as text and coerced: year and value must be numbers
    (the year is truncated to an integer), the division must be present, and
    only years ``first_year`` to ``last_year`` are kept.
    """
    checked_header(spark, path, ["division", "year", value_col])
    raw = spark.read.option("header", True).csv(path)
    typed = raw.select(trim_ws("division").alias("division"),
                       written_number(trim_ws("year")).alias("_year"),
                       written_number(trim_ws(value_col)).alias(value_col))
    return (typed.filter(F.col("division").isNotNull() & (F.col("division") != "")
                         & F.col("_year").isNotNull() & F.col(value_col).isNotNull())
            .withColumn("year", F.col("_year").cast("int"))
            .filter(F.col("year").between(first_year, last_year))
            .select("division", "year", value_col))


def publish(df: DataFrame, path: str, order: list[str]) -> None:
    """Make ``df``, sorted by ``order``, the current version of the table at ``path``.

    The rows go to a new folder. Only when they are complete does a small marker file name
    that folder as current, so a job that dies leaves the earlier version readable. One
    writer at a time; earlier versions stay until their owner removes them.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    write_csv(df.orderBy(*order), f"{path}/versions/{version}")
    markers = _markers(spark, path)
    number = 1 + max((n for n, _ in markers), default=0)
    (spark.createDataFrame([(number, version)], MARKER_SCHEMA).coalesce(1)
     .write.json(f"{path}/current/{number:010d}-{version}"))


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a published table."""
    markers = _markers(spark, path)
    if not markers:
        raise FileNotFoundError(f"no table has been published at {path}")
    return read_csv(spark, f"{path}/versions/{max(markers)[1]}", schema)


def _markers(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    try:
        found = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", True).json(f"{path}/current")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [tuple(r) for r in found.collect()]
