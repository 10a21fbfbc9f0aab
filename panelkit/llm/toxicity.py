"""Toxicity from the nearest labelled examples.

Words and word beginnings that are far more frequent in toxic examples than in clean ones
form the vocabulary. Documents and examples are TF-IDF vectors over it, in which a term
weighs the less the more its lean may be chance. An inverted index
keeps, per term and block of examples, the largest weight; it bounds the cosine of a
whole block, so blocks that cannot hold one of the nearest examples are skipped and the
result stays exact. The neighbours vote, weighted by similarity, and are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.labels import held_out, labelled_sample
from panelkit.llm.rows import ROW_KEY, with_row_key, without_rows, written
from panelkit.sources.tables import read_table

SAMPLE_PER_CLASS = 4000
FOLDS, HELD_OUT_FOLD = 5, 0
BEGINNINGS = (4, 5, 6)
LEAST_EVIDENCE = 4.0  # what chance alone reaches for one term in twenty
SURE_EVIDENCE = 25.0  # evidence at which a term weighs a quarter of its TF-IDF
LEAST_RATIO = 5.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 0.5
REJECT_AT = 0.5
SEEN_WORDS = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """The terms a word counts for: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def toxic_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that speak for toxicity, with their evidence by a likelihood-ratio test over labelled texts."""
    def count(batches):
        found = (Counter(), Counter())
        for batch in batches:
            for text, y in zip(batch.column("text").to_pylist(), batch.column("y").to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                found[y].update({t for w in words for t in terms_of(w)})
        terms = list(found[1].keys() | found[0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in found)],
            ["term", "clean", "toxic"])

    n = dict(sample.groupBy("y").count().collect())
    if len(n) < 2:
        return {}
    expected = (F.col("clean") + F.col("toxic")) / float(n[0] + n[1])
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / (expected * of))).otherwise(0.0)
    rate = lambda seen, of: (seen + 0.5) / (of + 1.0)
    return {r.term: r.evidence for r in sample.select("text", "y").mapInArrow(count, "term string, clean bigint, toxic bigint")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("evidence", 2 * (part(F.col("toxic"), float(n[1])) + part(F.col("clean"), float(n[0]))))
            .where((F.col("evidence") >= LEAST_EVIDENCE)
                   & (rate(F.col("toxic"), n[1]) >= LEAST_RATIO * rate(F.col("clean"), n[0])))
            .orderBy(F.desc("evidence"), "term").collect()}


class _TermIds(dict):
    """Word to the vocabulary ids of its terms, worked out once per word."""

    def __init__(self, ids: dict[str, int]):
        super().__init__()
        self.ids = ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.ids[t] for t in terms_of(word) if t in self.ids)
        if len(self) < SEEN_WORDS:
            self[word] = found
        return found


def term_counts(keyed: DataFrame, terms: list[str]) -> DataFrame:
    """row_key, doc_id and the vocabulary terms of the whole text with their counts."""
    shared = keyed.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches):
        ids = _TermIds(shared.value)
        for batch in batches:
            found = [Counter(i for own in map(ids.__getitem__, _WORD.findall(text.lower())) if own
                             for i in own) if text else {} for text in (t.as_py() for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW_KEY), batch.column("doc_id"),
                 pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))],
                ["row_key", "doc_id", "terms", "counts"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.select(ROW_KEY, "doc_id", "text").mapInArrow(
        count, f"row_key string, doc_id {kind}, terms array<int>, counts array<int>")


class ExampleIndex:
    """Inverted index of example vectors with the largest weight per term and block."""

    def __init__(self, idf: np.ndarray, examples: list[tuple], block: int = BLOCK):
        self.idf, self.block = idf, block
        vectors = [(self.vector(terms, counts), name, y) for name, y, terms, counts in examples if terms]
        # neighbours in the index share their heaviest term, which keeps block bounds tight
        vectors.sort(key=lambda v: (int(v[0][0][v[0][1].argmax()]), str(v[1])))
        self.names = [v[1] for v in vectors]
        self.y = np.array([v[2] for v in vectors], float)
        blocks = -(-len(vectors) // block)
        self.largest = np.zeros((len(idf), blocks), np.float32)
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for place, ((terms, weights), _, _) in enumerate(vectors):
            for t, w in zip(terms.tolist(), weights.tolist()):
                at, own = self.postings.setdefault((t, place // block), ([], []))
                at.append(place % block)
                own.append(w)
                self.largest[t, place // block] = max(self.largest[t, place // block], w)
        self.postings = {k: (np.array(a), np.array(w)) for k, (a, w) in self.postings.items()}

    def vector(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """Term ids and weights of unit length."""
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * self.idf[terms]
        return terms, weights / np.sqrt((weights ** 2).sum())

    def nearest(self, terms, counts, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above 0, best first: their places and cosines."""
        terms, weights = self.vector(terms, counts)
        bound = weights @ self.largest[terms] * (1 + 1e-5)
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable").tolist():
            if bound[b] <= 0 or len(cosines) == k and bound[b] < cosines[-1]:
                break
            total = np.zeros(self.block)
            for t, w in zip(terms.tolist(), weights.tolist()):
                if (t, b) in self.postings:
                    at, own = self.postings[t, b]
                    total[at] += w * own
            at = np.flatnonzero(total)
            places = np.concatenate([places, b * self.block + at])
            cosines = np.concatenate([cosines, total[at]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1 (1: toxic) by its nearest labelled examples.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``. Returns
    row_key, doc_id, score and evidence, the nearest examples with their similarity.
    At most ``SAMPLE_PER_CLASS`` examples per class are indexed; term frequencies come from
    all documents. A text without any vocabulary term (null, empty, most clean ones)
    gets the share of toxic examples among those without one. Without labels of both
    classes nothing scores above 0. Equal similarities prefer the earlier example.
    """
    spark = docs.sparkSession
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    sample = written(labelled_sample(keyed, labels, "toxic", SAMPLE_PER_CLASS, FOLDS, HELD_OUT_FOLD),
                     "toxicity-examples")
    evidence_of = toxic_terms(sample)
    terms, evidence = list(evidence_of), np.array(list(evidence_of.values()))
    counted = written(term_counts(keyed, terms), "term-counts")

    frequency = np.zeros(len(terms))
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        frequency[term] = n
    idf = np.log((1 + counted.count()) / (1 + frequency)) + 1
    idf *= (evidence / (evidence + SURE_EVIDENCE)) ** 2
    examples = term_counts(sample.withColumn(ROW_KEY, F.col("y").cast("string")), terms).collect()
    rows = [(r.doc_id, int(r.row_key), r.terms, r.counts) for r in examples]
    index = ExampleIndex(idf, rows)
    known = labels.where(~held_out("doc_id", FOLDS, HELD_OUT_FOLD) & F.col("toxic").isin(0, 1))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = [totals.get(y, 0) / max(1, sum(r[1] == y for r in rows)) for y in (0, 1)]
    bare = [share[y] * sum(r[1] == y and not r[2] for r in rows) for y in (0, 1)]
    prior = bare[1] / sum(bare) if terms and sum(bare) else 0.0
    shared = spark.sparkContext.broadcast((index, np.array(share), prior))

    kind = docs.schema["doc_id"].dataType
    reasons_type = f"array<struct<doc_id:{kind.simpleString()},toxic:int,similarity:double>>"

    def score(batches):
        found, weigh, base = shared.value
        for batch in batches:
            scores, reasons = [], []
            for own, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                places, cosines = found.nearest(own, counts) if own else ((), np.zeros(0))
                y = found.y[places] if len(places) else np.zeros(0)
                votes = cosines * weigh[y.astype(int)]
                scale = weigh.mean() * PRIOR_WEIGHT
                scores.append((float(votes @ y) + scale * base) / (float(votes.sum()) + scale)
                              if len(places) else base)
                reasons.append([{"doc_id": found.names[p], "toxic": int(found.y[p]), "similarity": c}
                                for p, c in zip(places[:3], cosines[:3].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array(reasons, pa.list_(pa.struct([
                     ("doc_id", batch.schema.field("doc_id").type), ("toxic", pa.int32()),
                     ("similarity", pa.float64())])))],
                ["row_key", "doc_id", "score", "evidence"])

    return counted.mapInArrow(
        score, f"row_key string, doc_id {kind.simpleString()}, score double, evidence {reasons_type}")


def without_toxic(docs: DataFrame, labels: DataFrame, reject_at: float = REJECT_AT) -> DataFrame:
    """``docs`` without the rows that score ``reject_at`` or more; columns stay as they are."""
    keyed = with_row_key(docs)
    rejected = toxicity_scores(keyed, labels).where(F.col("score") >= reject_at)
    return without_rows(keyed, written(rejected.select(F.col("row_key").alias(ROW_KEY)), "toxic"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, with the examples that speak for it."""
    scores = toxicity_scores(read_table(spark, source_dir, "documents"),
                             read_table(spark, source_dir, "labels"))
    return scores.select("doc_id", held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "evidence")
