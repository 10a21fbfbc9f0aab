"""Ranked lexical search of all documents for a set of query texts.

The index has one row per slice of documents: the documents' lengths and, term by term,
who holds the term how often. Terms belong to a few owners, the rarest terms to the first.
A bundle of queries passes from owner to owner and carries, for each slice of documents,
the scores summed so far. Each owner adds what its terms contribute, in whole numbers.
Scores that can't reach the best ones any more are left behind, so little travels on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.rows import written
from panelkit.llm.textbytes import WORD_TABLE, text_runs, word_hashes
from panelkit.sources.tables import read_table

BEST = 10
OWNERS = 3
OWNER_GROWTH = 20  # each owner adds about so many times the scores of the one before
BUNDLE_QUERIES = 256
BLOCK_TERMS = 1_000_000  # query terms searched for at once; more queries take further rounds
SLICE_DOCS = 10_000
_ROUNDED = 1_000_000_000  # contributions are whole numbers of this fineness
_SCORES = "bundle int, slice bigint, query array<int>, doc array<int>, score array<bigint>"


def _one(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column with one list."""
    return pa.array([values], pa.list_(kind))


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query text: query (its row), item_id, term (a 64-bit hash)."""
    def split(batches):
        for batch in batches:
            ids, terms = [], []
            for data, starts in text_runs(batch.column("text"), WORD_TABLE):
                hashes, first = word_hashes(data, starts)
                for i, j in zip(first[:-1], first[1:]):
                    terms.append(np.unique(hashes[i:j]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))],
                ["query", "item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("query", "item_id", "text").mapInArrow(
        split, f"query bigint, item_id {kind}, terms array<bigint>")


def term_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """The documents by slice, with the postings of the sorted ``terms``.

    A row holds up to ``SLICE_DOCS`` documents that have terms: ``doc_ids``, their ``lengths``
    in terms, and per posting the number of the term, the document's place and the count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def index(batches):
        known = shared.value
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_DOCS):
                part = batch.slice(begin, SLICE_DOCS)
                lengths, keys, counts, done = [], [], [], 0
                for data, starts in text_runs(part.column("text"), WORD_TABLE):
                    words, first = word_hashes(data, starts)
                    own = np.diff(first)
                    place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                    hit = known[place] == words if len(known) else np.zeros(len(words), bool)
                    doc = np.repeat(np.arange(done, done + len(own)), own)
                    key, count = np.unique(place[hit] * SLICE_DOCS + doc[hit], return_counts=True)
                    lengths.append(own)
                    keys.append(key)
                    counts.append(count)
                    done += len(own)
                if not done:
                    continue
                key, count = np.concatenate(keys), np.concatenate(counts)
                order = np.argsort(key, kind="stable")
                key, count = key[order], count[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id")),
                     _one(np.concatenate(lengths), pa.int64()), _one(key // SLICE_DOCS, pa.int32()),
                     _one(key % SLICE_DOCS, pa.int32()), _one(count, pa.int32())],
                    ["doc_ids", "lengths", "term", "doc", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{kind}>, lengths array<bigint>, term array<int>, doc array<int>, times array<int>"
    ).withColumn("slice", F.monotonically_increasing_id())


def document_frequencies(index: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column("term").flatten()), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "n"])

    found = np.zeros(n_terms, np.int64)
    rows = index.select("term").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for row in rows.toLocalIterator():
        found[row.term] = row.n
    return found


class Bundles:
    """Queries in bundles, their terms' weights, and the owner of every term."""

    def __init__(self, names: list[int], queries: list[np.ndarray], frequency: np.ndarray, n_docs: int, n_words: int):
        self.names, self.n_docs, self.n_words = np.array(names, np.int64), n_docs, n_words
        self.size = BUNDLE_QUERIES
        count = -(-len(queries) // self.size)
        self.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                                for df in frequency.tolist()], np.int64)
        query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        term = np.concatenate(queries) if queries else np.zeros(0, np.int64)
        order = np.lexsort((query, term))
        self.query, self.first = query[order], np.searchsorted(term[order], np.arange(len(frequency) + 1))
        self.held = [np.unique(term[query // self.size == i]) for i in range(count)]
        # rare terms first: owner i holds a share of all additions that is OWNER_GROWTH times that of i - 1
        work = frequency * np.diff(self.first)
        rare = np.argsort(frequency, kind="stable")
        share = np.empty(len(frequency))
        share[rare] = np.cumsum(work[rare]) / max(work.sum(), 1)
        limits = np.array([float(OWNER_GROWTH) ** (i - OWNERS + 1) for i in range(OWNERS - 1)])
        self.owner = np.searchsorted(limits, share)
        # what a query can still gain from the owners after each one
        self.gain = np.zeros((OWNERS, len(queries)), np.int64)
        for i in range(OWNERS):
            later = self.owner[term] > i
            np.add.at(self.gain[i], query[later], self.weight[term[later]] * (_ROUNDED // 1000))

    def asking(self, term: int, bundle: int) -> np.ndarray:
        """The queries of a bundle that hold a term, counted within the bundle."""
        own = self.query[self.first[term]:self.first[term + 1]]
        return own[own // self.size == bundle] % self.size


def _owned(shared, owner: int):
    """Each bundle's postings of one owner's terms, slice by slice."""
    def pick(batches):
        bundles = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                term, doc, times = (np.asarray(batch.column(c)[row].values) for c in ("term", "doc", "times"))
                lengths = np.asarray(batch.column("lengths")[row].values)
                own = bundles.owner[term] == owner
                term, doc, times = term[own], doc[own], times[own]
                for bundle, held in enumerate(bundles.held):
                    mine = np.isin(term, held)
                    if mine.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([bundle], pa.int32()), batch.column("slice").slice(row, 1),
                             _one(lengths, pa.int64()), *(_one(x[mine], pa.int32()) for x in (term, doc, times))],
                            ["bundle", "slice", "lengths", "term", "doc", "times"])
    return pick


def _adding(shared, owner: int, best: int):
    """Add one owner's contributions to the scores that a bundle carries for a slice."""
    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        bundles = shared.value
        key = carried if carried.num_rows else postings
        bundle, part = key.column("bundle")[0].as_py(), key.column("slice")[0].as_py()
        n_docs = len(postings.column("lengths")[0]) if postings.num_rows else 1 + max(
            np.asarray(x.values).max(initial=0) for x in carried.column("doc"))
        total = np.zeros((bundles.size, n_docs), np.int64)
        for row in range(carried.num_rows):
            query, doc, score = (np.asarray(carried.column(c)[row].values) for c in ("query", "doc", "score"))
            total[query, doc] = score
        for row in range(postings.num_rows):
            lengths, term, doc, times = (np.asarray(postings.column(c)[row].values).astype(np.int64)
                                         for c in ("lengths", "term", "doc", "times"))
            m = 10 + 90 * lengths * bundles.n_docs // max(bundles.n_words, 1)
            gain = bundles.weight[term] * (_ROUNDED * times // (1000 * times + 8 * m[doc]))
            starts = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term))
            for i, j in zip(starts[:-1].tolist(), starts[1:].tolist()):
                for query in bundles.asking(int(term[i]), bundle).tolist():
                    total[query, doc[i:j]] += gain[i:j]
        at = np.partition(total, max(n_docs - best, 0), axis=1)[:, max(n_docs - best, 0)] if n_docs >= best else 0
        own = bundles.gain[owner][bundle * bundles.size:(bundle + 1) * bundles.size]
        gain = np.zeros(bundles.size, np.int64)
        gain[:len(own)] = own
        query, doc = np.nonzero((total > 0) & (total + gain[:, None] >= np.reshape(at, (-1, 1))))
        return pa.table({"bundle": pa.array([bundle], pa.int32()), "slice": pa.array([part], pa.int64()),
                         "query": _one(query, pa.int32()), "doc": _one(doc, pa.int32()),
                         "score": _one(total[query, doc], pa.int64())})
    return add


def _choosing(shared, best: int):
    """The best documents of each query within a slice, with their ids."""
    def choose(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                query, doc, score = (np.asarray(batch.column(c)[row].values) for c in ("query", "doc", "score"))
                ids = batch.column("doc_ids")[row].values
                rank = np.empty(len(ids), np.int64)
                rank[np.asarray(pc.sort_indices(ids, null_placement="at_end"))] = np.arange(len(ids))
                order = np.lexsort((rank[doc], -score, query))
                query, doc, score = query[order], doc[order], score[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < best
                names = shared.value.names[batch.column("bundle")[row].as_py() * shared.value.size + query[kept]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), ids.take(pa.array(doc[kept])), pa.array(score[kept], pa.int64())],
                    ["query", "doc_id", "score"])
    return choose


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each query: query, item_id, rank, doc_id, score.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``. A term is a run
    of letters, digits and characters beyond ASCII; A-Z count as a-z. Rare terms weigh more, and
    a term counts less the longer the document and the more often it holds the term
    already. Equal scores rank by ascending doc_id, a null one last. Documents and
    queries without terms find nothing; repeated rows are ranked one by one.
    """
    numbered = written(query_terms(queries.select("item_id", "text").withColumn(
        "query", F.monotonically_increasing_id())), "query-terms")
    found = None
    for block in _blocks(numbered):
        part = _search(docs, block, best)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = _search(docs, [], best)
    found = found.join(numbered.select("query", "item_id"), "query")
    return found.select("query", "item_id", "rank", "doc_id", "score")


def _blocks(numbered: DataFrame):
    """The queries in blocks of at most ``BLOCK_TERMS`` terms, a longer query alone."""
    block, size = [], 0
    for row in numbered.where(F.size("terms") > 0).select("query", "terms").toLocalIterator():
        if block and size + len(row.terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row.query, np.array(row.terms, np.int64)))
        size += len(row.terms)
    if block:
        yield block


def _search(docs: DataFrame, queries: list[tuple[int, np.ndarray]], best: int) -> DataFrame:
    """``best_documents`` for one block of queries: query, rank, doc_id, score."""
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([t for _, t in queries]).view(np.uint64)) if queries else np.zeros(0, np.uint64)
    index = written(term_index(docs, terms), "term-index")
    total = index.select(F.expr("size(filter(lengths, n -> n > 0))").alias("docs"),
                         F.expr("aggregate(lengths, 0L, (s, n) -> s + n)").alias("words")).agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    numbers = [np.searchsorted(terms, t.view(np.uint64)) for _, t in queries]
    shared = spark.sparkContext.broadcast(Bundles(
        [q for q, _ in queries], numbers, document_frequencies(index, len(terms)), int(total[0]), int(total[1])))

    scores = spark.createDataFrame([], _SCORES)
    for owner in range(OWNERS):
        postings = index.select("slice", "lengths", "term", "doc", "times").mapInArrow(
            _owned(shared, owner), "bundle int, slice bigint, lengths array<bigint>, term array<int>, "
                                   "doc array<int>, times array<int>")
        scores = scores.groupBy("bundle", "slice").cogroup(postings.groupBy("bundle", "slice")).applyInArrow(
            _adding(shared, owner, best), _SCORES)

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (scores.join(index.select("slice", "doc_ids"), "slice").select("bundle", "query", "doc", "score", "doc_ids")
            .mapInArrow(_choosing(shared, best), f"query bigint, doc_id {kind}, score bigint")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
            .select("query", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents of the whole table for each benchmark item."""
    return best_documents(read_table(spark, source_dir, "documents"),
                          read_table(spark, source_dir, "benchmark")).select("item_id", "rank", "doc_id", "score")
