"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change. A small versioned table maps
slots to shards; rebalancing edits that table, so only records of moved slots move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.rows import ROW_KEY, with_row_key, written
from panelkit.sources.tables import read_table

SLOTS = 4096
SHARDS = 16
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint, n_rows bigint"


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per document: row_key, doc_id, size in bytes plus one, text_crc32, virtual_slot.

    doc_id alone decides the slot; rows without one spread by their place in the table.
    """
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    name = F.coalesce(F.col("doc_id").cast("string"), F.col(ROW_KEY))
    return keyed.select(
        F.col(ROW_KEY).alias("row_key"), "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(name), F.lit(slots)).cast("int").alias("virtual_slot"))


def rebalanced(slot_bytes: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot-to-shard map until all shards hold nearly equal bytes.

    A shard over the mean gives up its smallest slots until it is not; the freed
    slots, and those of shards beyond ``shards``, go to the emptiest shard, largest first.
    """
    mean = sum(slot_bytes.values()) / shards
    load = [0] * shards
    freed = []
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        shard = shard_of.get(slot, shards)
        if shard < shards and load[shard] + slot_bytes[slot] <= mean:
            load[shard] += slot_bytes[slot]
        else:
            freed.append(slot)
    edited = dict(shard_of)
    for slot in freed:
        shard = min(range(shards), key=load.__getitem__)
        load[shard] += slot_bytes[slot]
        edited[slot] = shard
    return edited


def next_map(rows: DataFrame, shards: int, previous: DataFrame | None = None,
             slots: int = SLOTS) -> DataFrame:
    """The next version of the slot map for the sizes in ``rows`` (from ``slotted``).

    Without a previous map, version 1 deals the slots out in equal ranges before
    the edit. At most ``slots`` sums reach the Spark driver.
    """
    found = {r.virtual_slot: r for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n_rows")).collect()}
    if previous is None:
        version, shard_of = 1, {s: s * shards // slots for s in range(slots)}
    else:
        old = previous.collect()
        version, shard_of = old[0].version + 1, {r.virtual_slot: r.shard for r in old}
    edited = rebalanced({s: found[s].bytes if s in found else 0 for s in shard_of}, shard_of, shards)
    return rows.sparkSession.createDataFrame(
        [(version, s, edited[s], found[s].bytes if s in found else 0,
          found[s].n_rows if s in found else 0) for s in sorted(edited)], MAP_SCHEMA)


def placed(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give every slotted row its shard and its position there, counted from 0 without gaps.

    Rows are ranked within their virtual slot and shifted by the rows of the shard's
    earlier slots, so no task ever sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard",
                             F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "row_key")
    return (rows.withColumn("rank", F.row_number().over(inside))
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("start") + F.col("rank") - 1).drop("start", "rank"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of nearly equal bytes for every document (null text: one byte).

    Repeated rows count one by one; an empty table gives no rows. The slot map is
    written to the shared folder as the version that later runs edit.
    """
    rows = written(slotted(docs), "slotted")
    return placed(rows, written(next_map(rows, shards), "slot-map"))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every row of ``documents`` in 16 shards of equal size."""
    return shard_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
