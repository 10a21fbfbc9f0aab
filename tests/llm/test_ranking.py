"""Ranked search against scores worked out for every document and query."""

from __future__ import annotations

import math
import random
import re

import pytest

from panelkit.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, best=10):
    split = [(i, terms(t)) for i, t in docs]
    n_docs, n_words = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    df = {}
    for _, own in split:
        for t in set(own):
            df[t] = df.get(t, 0) + 1
    out = []
    for item, text in queries:
        scores = []
        for i, own in split:
            m = 10 + 90 * len(own) * n_docs // n_words if n_words else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t in set(terms(text)) if t in own)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:best])]
    return out


@pytest.mark.parametrize("slice_docs, bundle, block", [(10_000, 256, 10**6), (7, 3, 20)])
def test_ranks_equal_all_scores(spark, table, monkeypatch, slice_docs, bundle, block):
    monkeypatch.setattr(ranking, "SLICE_DOCS", slice_docs)
    monkeypatch.setattr(ranking, "BUNDLE_QUERIES", bundle)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.sample(words, rng.randint(1, 60)))) for i in range(150)]
    docs += [(200 + i, "Equal COPIES, of one text w1") for i in range(15)]
    docs += [(300, None), (301, ""), (302, " .,; "), (303, "w1 " * 5000), (304, "café 中文 x"), (None, "no id w2 copies")]
    queries = [(f"q{i}", " ".join(rng.sample(words, 8))) for i in range(8)]
    queries += [("copies", "copies of w1"), ("none", "nowhere"), ("empty", None), ("mixed", "CAFÉ café 中文 copies")]
    got = ranking.best_documents(table(docs), spark.createDataFrame(queries, "item_id string, text string"))
    assert sorted(map(str, ((r.item_id, r.rank, r.doc_id, r.score) for r in got.collect()))) == sorted(
        map(str, expected(docs, queries)))


def test_empty_tables_find_nothing(spark, table):
    queries = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert ranking.best_documents(table([]), queries).count() == 0
    assert ranking.best_documents(table([(1, "some words")]), queries.limit(0)).count() == 0
