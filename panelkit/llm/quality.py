"""Text quality from supervised subword embeddings.

Every word, every run of three and of five bytes inside a word, and every word that
repeats the one before it hash to a learned vector. A document is the mean of its
vectors; a softmax layer turns the mean into a probability. Training is plain
stochastic gradient descent in NumPy on a bounded sample. As the model is linear in
the mean, scoring needs one number per hash bucket, which is what tasks receive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.labels import held_out, labelled_sample
from panelkit.llm.textbytes import grouped_sum, text_runs, word_hashes
from panelkit.sources.tables import read_table

BITS = 18
DIMENSIONS = 8
SAMPLE_PER_CLASS = 1500
FOLDS, HELD_OUT_FOLD = 4, 2
KEEP_AT = 0.7


def hashed_features(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, first) per kind of feature; ``first`` delimits each text's buckets."""
    shift = np.uint32(32 - BITS)
    words, first = word_hashes(data, starts)
    kinds = [((words >> np.uint64(64 - BITS)).astype(np.int64), first)]
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, first)]
    kinds.append((np.full(len(again), 1, np.int64), np.searchsorted(again, first)))
    blank = data <= 32
    wide = data.astype(np.uint32)
    for n, seed in ((3, 0x9E3779B1), (5, 0x85EBCA77)):
        if len(data) < n:
            continue
        size = len(data) - n + 1
        h = np.full(size, seed, np.uint32)
        broken = np.zeros(size, bool)
        for i in range(n):
            h = (h ^ wide[i:size + i]) * np.uint32(0x01000193 + 2 * n)
            if 0 < i < n - 1:
                broken |= blank[i:size + i]
        at = np.flatnonzero(~broken)
        kinds.append((((h[at] * np.uint32(0xC2B2AE3D)) >> shift).astype(np.int64),
                      np.searchsorted(at, starts - 1)))
    return kinds


def feature_counts(sample: DataFrame) -> DataFrame:
    """Per labelled text: y, its distinct buckets and their shares of its features."""
    def counts(batches):
        for batch in batches:
            y, buckets, shares = batch.column("y").to_pylist(), [], []
            for data, starts in text_runs(batch.column("text"), limit=1):
                found = np.concatenate([b for b, _ in hashed_features(data, starts)])
                bucket, n = np.unique(found, return_counts=True)
                buckets.append(bucket.astype(np.int32))
                shares.append((n / max(1, n.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(y, pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], ["y", "buckets", "shares"])

    return sample.select("text", "y").mapInArrow(
        counts, "y int, buckets array<int>, shares array<float>")


def train(examples: pa.Table, epochs: int = 12, rate: float = 2.0, batch: int = 32,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn the embeddings; return each bucket's log-odds contribution and the bias.

    Both classes weigh the same, however many examples they have. Without any example
    every text scores one half.
    """
    random = np.random.default_rng(seed)
    width = 1 << BITS
    vectors = random.normal(0, 0.1, (width, DIMENSIONS)).astype(np.float32)
    layer = np.stack([np.linspace(-1, 1, DIMENSIONS), np.linspace(1, -1, DIMENSIONS)]).astype(np.float32)
    bias = np.zeros(2, np.float32)
    step = np.full(width, 1e-6, np.float32)
    y = np.array(examples["y"], np.int64) if len(examples) else np.zeros(0, np.int64)
    weigh = len(y) / (2 * np.maximum(np.bincount(y, minlength=2), 1))
    buckets = [np.array(b.values) for b in _scalars(examples, "buckets")]
    shares = [np.array(b.values) for b in _scalars(examples, "shares")]
    for epoch in range(epochs):
        order = random.permutation(len(y))
        pace = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            index = np.concatenate([buckets[i] for i in rows])
            share = np.concatenate([shares[i] for i in rows])
            doc = np.repeat(np.arange(len(rows)), [len(buckets[i]) for i in rows])
            mean = np.stack([np.bincount(doc, share * vectors[index, d], len(rows))
                             for d in range(DIMENSIONS)], 1)
            logits = mean @ layer.T + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weigh[y[rows]][:, None]
            back = (error @ layer).astype(np.float32)
            layer -= pace * 0.1 * (error.T @ mean).astype(np.float32) / len(rows)
            bias -= pace * 0.01 * error.mean(0).astype(np.float32)
            used, where = np.unique(index, return_inverse=True)
            slope = np.stack([np.bincount(where, share * back[doc, d], len(used))
                              for d in range(DIMENSIONS)], 1).astype(np.float32)
            step[used] += (slope ** 2).mean(1)
            vectors[used] -= pace * 0.1 * slope / np.sqrt(step[used])[:, None]
    return (vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0])


def _scalars(table: pa.Table, name: str):
    return [x for x in table[name]] if len(table) else []


def scored(docs: DataFrame, contributions: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and score of every text; the whole text counts, an empty one gets the bias."""
    model = docs.sparkSession.sparkContext.broadcast((contributions, bias))

    def score(batches):
        weights, base = model.value
        for batch in batches:
            out = []
            for data, starts in text_runs(batch.column("text")):
                total, n = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
                for bucket, first in hashed_features(data, starts):
                    total += grouped_sum(weights[bucket], first)
                    n += np.diff(first)
                out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + base, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(out) if out else [], pa.float64())],
                ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels.quality`` and score every document from 0 to 1 (1: worth keeping).

    At most ``SAMPLE_PER_CLASS`` texts per class are learned from. Null texts score as
    empty ones; repeated rows score alike; an empty table gives no rows.
    """
    sample = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS, FOLDS, HELD_OUT_FOLD)
    # Training follows the order of its examples, which must not depend on the partitions.
    return scored(docs, *train(feature_counts(sample.orderBy("doc_id", "text")).toArrow()))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every row of ``documents`` and whether to keep it."""
    scores = quality_scores(read_table(spark, source_dir, "documents"),
                            read_table(spark, source_dir, "labels"))
    return scores.select("doc_id", held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
                         "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
