"""Stable row names, so that a decision about a row finds that row again.

``doc_id`` can be null or repeated in a raw table. A row of a Parquet file has a
lasting place (file, row index), which names it however the scan is split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import run_dir

ROW_KEY = "__row_key"
FILTER_BITS = 1 << 23


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` plus a unique string ``__row_key``; a frame that no file backs is written first."""
    key = F.concat(F.hex(F.xxhash64("_metadata.file_path")), F.lit(":"),
                   F.col("_metadata.row_index").cast("string"))
    try:
        keyed = df.withColumn(ROW_KEY, key)
        keyed.schema
        return keyed
    except AnalysisException:
        path = run_dir(df.sparkSession, "rows")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).withColumn(ROW_KEY, key)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage in a way that survives lost executors, and gives later
    joins a true size to plan from.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _possible(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """``keyed`` plus ``__possible``: false where the row's key is surely not in ``keys``.

    A bitmap of ``FILTER_BITS`` hashed keys, at most 2 MB, is broadcast. So only rows that
    may match, not all texts, are shuffled by the exact join that follows.
    """
    place = lambda: F.pmod(F.xxhash64(ROW_KEY), F.lit(FILTER_BITS))
    bitmap = keys.select(place().alias("h")).groupBy(
        F.floor(F.col("h") / 64).alias("__part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h % 64 as int))")).alias("__bits"))
    return (keyed.withColumn("__place", place())
            .withColumn("__part", F.floor(F.col("__place") / 64))
            .join(F.broadcast(bitmap), "__part", "left")
            .withColumn("__possible", F.expr("coalesce(getbit(__bits, cast(__place % 64 as int)) = 1, false)"))
            .drop("__part", "__place", "__bits"))


def likely_rows(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in ``chosen``, and maybe some others; shuffles no row."""
    return _possible(keyed, chosen.select(ROW_KEY)).where("__possible").drop("__possible")


def only_rows(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is in ``chosen``."""
    return likely_rows(keyed, chosen).join(chosen.select(ROW_KEY), ROW_KEY, "left_semi")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not in ``dropped``, without the key."""
    dropped = dropped.select(ROW_KEY)
    rows = _possible(keyed, dropped)
    kept = rows.where("not __possible").unionByName(
        rows.where("__possible").join(dropped, ROW_KEY, "left_anti"))
    return kept.select(*(F.col(f"`{c}`") for c in keyed.columns if c != ROW_KEY))
