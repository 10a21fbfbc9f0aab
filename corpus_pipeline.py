"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

``run(spark, source_dir)`` applies the stages to the table ``documents``. Each stage reads
what the one before it wrote, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import without_contamination
from panelkit.llm.exact_duplicates import without_exact_duplicates
from panelkit.llm.near_duplicates import without_near_duplicates
from panelkit.llm.pieces import PieceTable, encoded_and_checked, model_path
from panelkit.llm.rows import written
from panelkit.llm.toxicity import without_toxic
from panelkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents whose nearest labelled examples are toxic."""
    return without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts that differ in white space at most."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most of their word runs in order."""
    return without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of benchmark items; leave out documents that are mostly such passages."""
    return without_contamination(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn the remaining texts into piece ids."""
    return encoded_and_checked(docs, PieceTable(model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
