"""Exact deduplication that removes frequent texts before the shuffle.

A Misra-Gries summary of the text digests finds every digest that holds more than
``2 / counters`` of the rows. Those groups, however large, are settled by a broadcast
of one row each; all other digests go through an ordinary shuffled aggregate.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.rows import ROW_KEY, with_row_key, without_rows, written
from panelkit.sources.tables import read_table

WHITE_SPACE = b"\t\n\x0b\x0c\r "
COUNTERS = 1000


def text_digests(keyed: DataFrame) -> DataFrame:
    """One row per document: key, doc_id, code points, SHA-256 of the text without white space."""
    def digest(batches):
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text").cast(pa.binary()))
            digests = [hashlib.sha256((t or b"").translate(None, WHITE_SPACE)).digest()
                       for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("doc_id"), batch.column("n_points"),
                 pa.array(digests, pa.binary())], ["row_key", "doc_id", "n_points", "digest"])

    texts = keyed.select(ROW_KEY, "doc_id", "text",
                         F.coalesce(F.length("text"), F.lit(0)).alias("n_points"))
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        digest, f"row_key string, doc_id {kind}, n_points int, digest binary")


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each that holds over 2 / counters of the rows.

    Every task keeps a Misra-Gries summary of its rows; summaries add up, and a
    summed count is short by at most rows / counters.
    """
    def summary(batches):
        held: dict[bytes, int] = {}
        for batch in batches:
            for d in batch.column(0).to_pylist():
                if d in held:
                    held[d] += 1
                elif len(held) < counters:
                    held[d] = 1
                else:
                    held = {k: n - 1 for k, n in held.items() if n > 1}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
            ["digest", "n"])

    least = digests.count() / counters
    return (digests.select("digest").mapInArrow(summary, "digest binary, n bigint")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .where(F.col("n") > max(least, 1)).select("digest"))


def duplicate_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Needs ``doc_id`` and ``text``. One row per document: row_key, doc_id, keep_id
    (doc_id of the row that stays: most code points, then smallest doc_id),
    group_size, kept, text_sha256. Null is an empty text; all empty texts are one
    group. Of rows equal in everything, exactly one stays. An empty table gives none.
    """
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    digests = written(text_digests(keyed), "digests")
    best = F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                          "doc_id", "row_key"))
    groups = lambda rows: rows.groupBy("digest").agg(
        best.alias("best"), F.count("*").alias("group_size"))

    frequent = F.broadcast(frequent_digests(digests, counters))
    winners = F.broadcast(written(groups(digests.join(frequent, "digest", "left_semi")), "winners"))
    rare = digests.join(winners, "digest", "left_anti")
    settled = digests.join(winners, "digest").unionByName(rare.join(groups(rare), "digest"))
    return settled.select(
        "row_key", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("best.row_key")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; columns stay as they are."""
    keyed = with_row_key(docs)
    groups = duplicate_groups(keyed)
    dropped = groups.where("not kept").select(F.col("row_key").alias(ROW_KEY))
    return without_rows(keyed, written(dropped, "copies"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row of ``documents`` stands for each text, and which rows it replaces."""
    return duplicate_groups(read_table(spark, source_dir, "documents")).drop("row_key")
