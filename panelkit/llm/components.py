"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.rows import written


def components(edges: DataFrame) -> DataFrame:
    """The least member of each node's component: one row (node, component) per node.

    ``edges`` has columns ``a`` and ``b`` of one type; direction, repeats and loops
    don't matter. Alternates two steps until nothing changes, each an aggregate and a
    join: larger neighbours move to the least neighbour, then smaller ones do. A
    component of n nodes settles in about log n rounds.
    """
    edges = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a")
        after = written(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                        .unionByName(down.select("a", F.col("m").alias("b"))).distinct(), "edges")
        if _same(edges, after):
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _same(before: DataFrame, after: DataFrame) -> bool:
    marks = [df.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
             .first() for df in (before, after)]
    return marks[0] == marks[1]
