"""Bounded samples of labelled documents, from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no classifier may learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int, fold: int) -> DataFrame:
    """Up to ``per_class`` labelled texts of each class, copies and near copies once.

    Returns doc_id, text and y (0 or 1). Rows are chosen by a hash of doc_id, never
    from the held-out fold. Documents with one label and the same least hash of three
    words in a row count as copies, of which the least doc_id stays.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .where(~held_out("doc_id", folds, fold))
             .groupBy("doc_id").agg(F.max(label).alias("y")))
    chosen = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    words = F.split(F.lower("text"), r"\s+")
    least = F.array_min(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2))))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id")
            .withColumn("words", words).withColumn("least", least)
            .groupBy("y", "least").agg(F.min(F.struct("doc_id", "text")).alias("kept"))
            .select("kept.doc_id", "kept.text", "y"))
