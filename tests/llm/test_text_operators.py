"""Text corpus operators on small tables: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import hashlib
import itertools
import pickle
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import (decontamination, exact_duplicates, near_duplicates, packing, pages, pieces,
                          quality, secrets, sharding, toxicity)
from panelkit.llm.components import components
from panelkit.llm.labels import held_out
from panelkit.llm.rows import with_row_key, written
from panelkit.llm.textbytes import WORD_TABLE, text_runs

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeimnorstu", k=RANDOM.randint(2, 9))) for _ in range(900)]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


# Empty, blank, unbroken, null-id and repeated rows, all made up for the tests.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "!!! ???"), (904, "a" * 5000), (None, "no id here"),
       (905, "twice the same row"), (905, "twice the same row"), (906, "héé 🙂  two  blanks\n\n")]


def test_exact_duplicates_keep_the_longest_then_the_least_id(table):
    docs = table([(3, "a b"), (1, "ab"), (2, "a  b"), (4, "ab c"), *ODD])
    got = exact_duplicates.duplicate_groups(docs, counters=2).collect()
    assert len(got) == 4 + len(ODD)
    by = {r.doc_id: r for r in got}
    assert (by[1].keep_id, by[2].keep_id, by[3].keep_id, by[1].group_size) == (2, 2, 2, 3)
    assert by[4].kept and by[4].text_sha256 == hashlib.sha256(b"abc").hexdigest()
    assert by[900].keep_id == by[901].keep_id == by[902].keep_id == 902
    assert sum(r.kept for r in got if r.doc_id == 905) == 1
    left = exact_duplicates.without_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == sum(r.kept for r in got)


def test_near_duplicates_find_edited_copies_and_nothing_else(table):
    rows = []
    for group in range(6):
        base = prose(300, group)
        rows.append((group * 10, " ".join(base)))
        for copy in range(1, 4):
            edited = list(base)
            edited[40 * copy] = "edited"
            rows.append((group * 10 + copy, " ".join(edited).upper()))
        rows.append((group * 10 + 5, " ".join(base[150:] + base[:60])))
    docs = table(rows + ODD)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    for i, _ in rows:
        assert got[i].group_id == (i if i % 10 == 5 else i // 10 * 10)
        assert got[i].group_size == (1 if i % 10 == 5 else 4)
    assert all(got[i].kept and got[i].group_size == 1 for i in (900, 901, 902, 903, 904))
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 12 + len(ODD) - 1


def test_near_duplicates_join_copies_that_are_like_the_original_only(table):
    base, rows = prose(200, 77), []
    for copy in range(300):
        edited = list(base)
        for place in random.Random(copy).sample(range(200), 4):
            edited[place] = f"edit{copy}"
        rows.append((copy, " ".join(edited)))
    got = near_duplicates.near_duplicate_groups(table([*rows, (500, " ".join(base))])).collect()
    assert {(r.group_id, r.group_size) for r in got} == {(0, 301)}


def test_near_duplicates_equal_a_search_of_all_pairs(table):
    line, rows = prose(60, 1), []  # a line that 150 unlike texts share, some of them with edited copies
    for i in range(150):
        text = prose(90, 1000 + i) + line
        rows.append((2 * i, " ".join(text)))
        if i % 3 == 0:
            text[i % 80] = text[i % 70 + 3] = "edited"
            rows.append((2 * i + 1, " ".join(text)))
    number = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in t.split()], np.uint32) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if near_duplicates.aligned_similarity(texts[i], texts[j]) >= near_duplicates.SIMILARITY:
            group = [group[i] if g == group[j] else g for g in group]
    want = {i: min(rows[k][0] for k, g in enumerate(group) if g == group[n]) for n, (i, _) in enumerate(rows)}
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(rows)).collect()}
    assert len(set(want.values())) == 150
    assert got == want


@pytest.mark.parametrize("size", [24, 60])
def test_near_duplicates_lose_no_link_at_the_threshold(table, size):
    """Chains of texts, each just near enough to the next, that sketches alone leave in pieces."""
    rows = []
    for chain in range(60):
        words = prose(size, 5000 + chain)
        for step in range(6):
            rows.append((10 * chain + step, " ".join(words)))
            words = words[size // 12:] + prose(size // 12, 9000 + 10 * chain + step)
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table(rows)).collect()}
    number = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in t.split()], np.uint32) for _, t in rows]
    for i, j in itertools.combinations(range(len(rows)), 2):
        near = (rows[i][0] // 10 == rows[j][0] // 10
                and near_duplicates.aligned_similarity(texts[i], texts[j]) >= near_duplicates.SIMILARITY)
        assert not near or got[rows[i][0]] == got[rows[j][0]]
        assert got[rows[i][0]] != got[rows[j][0]] or rows[i][0] // 10 == rows[j][0] // 10


def test_versions_too_different_to_be_near_are_not_paired(spark, table):
    rows = [(900, " ".join(prose(200, 7000))), (901, " ".join(prose(200, 7000)[2:]))]
    for i in range(50):
        words = prose(200, 7100 + i)
        rows.append((2 * i, " ".join(words)))
        words[::10] = [f"edit{i}"] * 20
        rows.append((2 * i + 1, " ".join(words)))
    keyed = with_row_key(table(rows).select("doc_id", "text"))
    texts = written(near_duplicates.signatures(keyed), "signatures")
    unlinked = spark.createDataFrame([], "node string, component string")
    names = {r.row_key: r.doc_id for r in texts.collect()}
    pairs = near_duplicates.pairs_between(texts, keyed, unlinked).collect()
    assert [{names[r.a], names[r.b]} for r in pairs] == [{900, 901}]


def test_the_corpus_keeps_one_text_of_each_chain_of_near_copies(spark, table):
    rows = []
    for chain in range(60):
        words = prose(24, 5000 + chain)
        for step in range(6):
            rows.append((10 * chain + step, " ".join(words)))
            words = words[2:] + prose(2, 9000 + 10 * chain + step)
    left = corpus_pipeline.drop_near_duplicates(spark, table(rows), "unused")
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 600, 10))


def test_aligned_similarity_counts_runs_kept_in_order():
    a = np.arange(100, dtype=np.uint32)
    b = np.delete(a, 50)
    kept = 46 + 45  # runs wholly before and wholly after the deleted word, of 96 and 95
    assert near_duplicates.aligned_similarity(a, b) == pytest.approx(kept / (96 + 95 - kept))
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, a[::-1]) == 0


def test_aligned_similarity_equals_the_longest_common_order_of_runs():
    """Few different words, so that the alignment with the fewest edits is often not the best."""
    rng, near = random.Random(3), 0
    for _ in range(1500):
        a = [rng.randrange(20) for _ in range(rng.randint(24, 60))]
        b = list(a)
        for _ in range(2):
            at, cut = rng.randrange(len(b)), rng.randint(1, 3)
            b = rng.choice([b[:at] + b[at + 1:], b[:at] + [rng.randrange(20)] + b[at:],
                            b[cut:] + [rng.randrange(20) for _ in range(cut)]])
        runs_a, runs_b = ([tuple(t[i:i + 5]) for i in range(len(t) - 4)] for t in (a, b))
        best = [0] * (len(runs_b) + 1)
        for x in runs_a:
            row = [0]
            for j, y in enumerate(runs_b):
                row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
            best = row
        want = best[-1] / (len(runs_a) + len(runs_b) - best[-1])
        got = near_duplicates.aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32))
        assert (got >= near_duplicates.SIMILARITY) == (want >= near_duplicates.SIMILARITY)
        near += want >= near_duplicates.SIMILARITY
    assert near > 100


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (60, 60)], "a int, b int")
    got = dict(components(edges).collect())
    assert got == {**{i: 0 for i in range(21)}, 50: 50, 51: 50}


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_contamination_equals_a_search_for_every_window(spark, table, monkeypatch, block_words):
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (block_words,))
    items = [(1, " ".join(prose(25, 1))), (2, " ".join(prose(25, 2))), (3, "Only Four Short Words"), (4, None)]
    rows = [(i, " ".join(prose(30, 100 + i) + prose(25, 1)[i:i + 8 + i] + prose(9, i))) for i in range(8)]
    rows += [(20, "x, " + items[2][1].lower() + "! " + items[0][1] + " end"), *ODD]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(i, tuple(w[j:j + 10])) for i, t in items if (w := words(t)) for j in range(max(1, len(w) - 9))}
    docs = table(rows)
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    expected = []
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for (item, window), j in itertools.product(windows, range(len(w))):
            if tuple(w[j:j + len(window)]) == window:
                hit.update(range(j, j + len(window)))
                found.add(str(item))
        expected.append((i, len(w), len(hit), len(found),
                         hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)
    left = decontamination.without_contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert left.columns == docs.columns
    assert left.where("doc_id = 20").count() == 0 and left.where("doc_id = 900").count() == 1


def test_pieces_equal_the_model_and_come_back(table):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    rows = [(1, "  hi  there\n\nyou "), (2, "ab1" * 60), (3, " ".join(prose(200, 9))), *ODD]
    got = pieces.encoded_and_checked(table(rows), pieces.PieceTable(pieces.model_path())).collect()
    assert all(r.restored for r in got)
    assert sorted(r.piece_ids for r in got) == sorted(model.encode(t or "") for _, t in rows)


def test_the_piece_table_takes_little_memory_in_a_worker():
    assert len(pickle.dumps(pieces.PieceTable(pieces.model_path()), 5)) < 8_000_000


def test_an_encoder_remembers_most_words_of_a_large_vocabulary(monkeypatch):
    segmented = []
    segment = pieces.PieceTable.segment
    monkeypatch.setattr(pieces.PieceTable, "segment",
                        lambda self, words: segmented.append(len(words)) or segment(self, words))
    encoder = pieces.PieceTable(pieces.model_path()).encoder
    texts = [" ".join(f"{i:x}" for i in range(j, j + 50_000)) for j in range(0, 150_000, 50_000)]
    first = [encoder.encode([t])[0].tolist() for t in texts]
    learnt = sum(segmented)
    segmented.clear()
    assert [encoder.encode([t])[0].tolist() for t in texts] == first
    assert sum(segmented) < learnt / 3


def test_long_columns_of_texts_are_copied_in_small_parts():
    column = pa.array([f"{i} some words " * 100 for i in range(10_000)])
    tracemalloc.start()
    try:
        read = sum(starts[-1] - starts[0] for _, starts in text_runs(column, WORD_TABLE))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert read == pc.sum(pc.binary_length(column)).as_py() + len(column)
    assert most < column.nbytes / 4


def test_packed_sequences_hold_every_id_once(table):
    docs = table([(i, " ".join(prose(20 + 90 * i, i))) for i in range(12)] + ODD[:5])
    model = pieces.PieceTable(pieces.model_path())
    got: dict = {}
    for r in packing.packed_sequences(docs, model, length=64).collect():
        ids, ends = np.frombuffer(r.ids, "<u2"), r.cumulative_lengths
        assert len(ids) == 64 and ends[-1] == r.n_ids and ends[:-1] == r.position_resets
        for name, offset, begin, end in zip(r.doc_ids, r.doc_offsets, ends, ends[1:]):
            got.setdefault(name, {})[offset] = ids[begin:end].tolist()
    for r in pieces.encoded(docs, model).collect():
        joined = [i for _, part in sorted(got[r.doc_id].items()) for i in part]
        assert joined == r.piece_ids + [model.end_id]


def test_best_fit_takes_the_tightest_space():
    assert packing.best_fit(np.array([7, 6, 3, 4]), 10) == [[0, 2], [1, 3]]


def test_shards_are_even_and_gapless_and_edits_move_little(table):
    rows = sharding.shard_documents(table([(i, "x" * (i % 50)) for i in range(2000)] + ODD), 4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 100
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    even = {i: i % 4 for i in range(100)}
    grown = sharding.rebalanced({i: 10 for i in range(100)}, even, 5)
    assert {grown[i] for i in grown if grown[i] != even[i]} == {4}


def labelled(spark, table, spoil, column):
    """400 texts, every fourth spoiled and labelled so."""
    rows = [(i, " ".join(spoil(prose(60, i)) if i % 4 == 0 else prose(60, i))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1)],
                                   f"doc_id bigint, {column} int")
    return table(rows + ODD), labels


def test_quality_separates_held_out_texts(spark, table):
    docs, labels = labelled(spark, table, lambda w: [x + "%%" for x in w], "quality")
    scores = quality.quality_scores(docs, labels).collect()
    assert len(scores) == 400 + len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score > 0.5) == (r.doc_id % 4 == 0) for r in scores if r.doc_id is not None and r.doc_id < 400)


def test_quality_scores_do_not_depend_on_the_partitions(spark, table):
    docs, labels = labelled(spark, table, lambda w: [x + "%%" for x in w], "quality")
    one, many = ({str(r.doc_id): r.score for r in quality.quality_scores(docs.repartition(n), labels).collect()}
                 for n in (1, 31))
    assert one == many


def test_held_out_labels_change_no_toxicity_score(spark, table):
    docs, labels = labelled(spark, table, lambda w: w[:30] + ["nastyword"] + w[30:], "toxic")
    turned = labels.withColumn("toxic", F.when(
        held_out("doc_id", toxicity.FOLDS, toxicity.HELD_OUT_FOLD), 1).otherwise(F.col("toxic")))
    before, after = (sorted((str(r.doc_id), r.score) for r in toxicity.toxicity_scores(docs, known).collect())
                     for known in (labels, turned))
    assert before == after


def test_few_labels_suffice_for_an_insult(spark, table):
    rows = [(i, " ".join(prose(60, i) + ["nastyword"] * (i % 8 == 0))) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    got = toxicity.toxicity_scores(table(rows), labels).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 8 == 0) for r in got)


def test_toxicity_separates_held_out_texts_and_names_examples(spark, table):
    # "nastyword" stands for an insult.
    docs, labels = labelled(spark, table, lambda w: w[:30] + ["nastyword"] + w[30:], "toxic")
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == 400 + len(ODD)
    assert all((r.score >= 0.5) == (r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0) for r in got)
    assert all(r.evidence[0].toxic == 1 for r in got if r.score >= 0.5)


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(3)
    examples = [(i, i % 2, rng.choice(40, 5, False).tolist(), rng.integers(1, 5, 5).tolist()) for i in range(500)]
    index = toxicity.ExampleIndex(rng.uniform(1, 4, 40), examples, block=16)
    for _, _, terms, counts in examples[:50]:
        query = np.zeros(40)
        query[terms] = index.vector(terms, counts)[1]
        every = []
        for _, _, t, c in examples:
            other = np.zeros(40)
            other[t] = index.vector(t, c)[1]
            every.append(query @ other)
        assert np.allclose(index.nearest(terms, counts)[1], sorted(every, reverse=True)[:15])


ARTICLE = """<html><head><title>T</title></head><body><nav>Menu</nav><article><h1>Head</h1><p>One &amp;
 two<br>three<div class="comments"><p>Nice!</div><p>Last<b>word</b></article><footer>F</footer></body></html>"""


def test_pages_use_markup_or_the_nearest_page(spark):
    plain = "<body><div>Site name</div><div>{}</div><div>Imprint</div></body>"
    rows = [(1, "http://a.org/x/1", ARTICLE), (2, "http://b.org/n/1", plain.format("First story")),
            (3, "http://b.org/n/2", plain.format("Second story")), (4, None, None), (5, "http://c.org/", "")]
    got = pages.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1))
    text = {r.page_id: r.text for r in got.collect()}
    assert text[1] == "Head One & two three Lastword" and text[4] == text[5] == ""
    assert "First story" in text[2] and "Second story" in text[3]


def test_page_parts_with_doubtful_names_stay_unless_shared(spark):
    article = ("<article><p>{0} begins.</p><section id='related-work'>{0} earlier work.</section>"
               "<div class='notice-period'>Three months.</div><div class='share-price'>{0} closed higher.</div>"
               "<div class='share-buttons'>Send this</div><div id='cookie-notice'>We use them</div>"
               "<div class='comments'>First!</div></article>")
    rows = [(i, f"http://a.org/n/{i}", article.format(name)) for i, name in enumerate(["Acme", "Bolt"])]
    schema = "page_id bigint, url string, html string, lines string"
    got = pages.main_texts(spark.createDataFrame([(*r, "extra") for r in rows], schema).coalesce(1))
    assert {r.page_id: r.text for r in got.collect()} == {
        0: "Acme begins. Acme earlier work. Acme closed higher.", 1: "Bolt begins. Bolt earlier work. Bolt closed higher."}
    alone = pages.main_texts(spark.createDataFrame([(*rows[0], "extra")] * 2, schema)).collect()
    assert [r.text for r in alone] == ["Acme begins. Acme earlier work. Three months. Acme closed higher."] * 2
    assert pages.main_texts(spark.createDataFrame([], schema)).count() == 0


def test_every_page_is_compared_with_its_neighbour(monkeypatch):
    """Also pages whose markup settles every line; these keep article lines that others share."""
    page = "<nav>Menu</nav><article><p>Shared start.</p><p>Story {}.</p></article><footer>Imprint {}</footer>"
    rows = [{"page_id": i, "host": "a.org", "path": f"n/{i}"} for i in range(3)]
    for i, row in enumerate(rows):
        row["lines"], row["marks"] = pages.page_lines(page.format(i, i))
    assert rows[0]["lines"] == ["Menu", "Shared start.", "Story 0.", "Imprint 0"]
    found, compare = [], pages.shared_lines

    def noted(a, b):
        shared = compare(a, b)
        if len(a) == 4:
            found.append(shared.tolist())
        return shared

    monkeypatch.setattr(pages, "shared_lines", noted)
    assert [r["lines"] for r in pages._differences(iter(rows))] == [["Shared start.", f"Story {i}."] for i in range(3)]
    assert found == [[True, True, False, False]] * 3


def test_shared_lines_lie_on_a_longest_common_subsequence():
    assert pages.shared_lines(list("abcxd"), list("zacdb")).tolist() == [True, False, True, False, True]


def test_secret_scan_removes_look_alikes(spark):
    # Made-up credentials: random hexadecimal digits.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    findings = [("p", key(i), b, "is", int(b == "token")) for i in range(60) for b in ("token", "commit")]
    texts = [(1, "p", f"the token = \"{key(901)}\" is here"), (2, "p", f"see commit {key(902)} is good"),
             (3, None, None), (4, "p", "")]
    got = secrets.secret_findings(
        spark.createDataFrame(texts, "doc_id bigint, path string, text string"),
        spark.createDataFrame(findings, "path string, value string, before string, after string, is_secret int"))
    assert {r.doc_id: r.is_secret for r in got.collect()} == {1: True, 2: False}


def test_secret_scan_without_findings_or_labels(spark):
    texts = spark.createDataFrame([(1, "p", "a made-up key 1234-abcd-5678-wxyz here", 0)] * 2 + [(2, "p", "no key", 0)],
                                  "doc_id bigint, path string, text string, value int")
    labels = spark.createDataFrame([], "path string, value string, before string, after string, is_secret int")
    got = secrets.secret_findings(texts, labels).collect()
    assert [(r.doc_id, r.masked, r.before, r.probability, r.is_secret) for r in got] == [(1, "1234...", "key", 0.5, True)] * 2
    assert secrets.secret_findings(texts.where("doc_id > 5"), labels).count() == 0


def test_secret_candidates_are_all_runs_of_a_token(spark):
    # Made-up credentials.
    one, two = "AKIA" + "Q7" * 8, "0123456789abcdef01"
    texts = [(1, f'{{"aws_key":"{one}","id":5}}'), (2, f"https://host/v1?token={two}&page=2"),
             (3, "postgres://app:pass9word7x@db:5432/app"), (4, f"{one},{two}"), (5, f'the token = "{two}" is'),
             (6, f"api_key_1={one}"), (7, "secret: c2VjcmV0dmFsdWU9MQ==")]
    found = secrets.candidates(spark.createDataFrame(texts, "doc_id int, text string")
                               .withColumn("path", F.lit("p"))).collect()
    got = {(r.doc_id, r.value, r.before) for r in found}
    assert got >= {(1, one, "awskey"), (2, two, "token"), (3, "pass9word7x", "app"), (4, one, ""), (4, two, ""),
                   (5, two, "token"), (6, one, "apikey"), (7, "c2VjcmV0dmFsdWU9MQ==", "secret")}


def test_empty_tables_give_no_rows(spark, table):
    none = table([]).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id int, text string")
    model = pieces.PieceTable(pieces.model_path())
    for result in (exact_duplicates.duplicate_groups(none), near_duplicates.near_duplicate_groups(none),
                   sharding.shard_documents(none), quality.quality_scores(none, labels),
                   toxicity.toxicity_scores(none, labels), decontamination.contamination(none, items),
                   pieces.encoded_and_checked(none, model), packing.packed_sequences(none, model)):
        assert result.count() == 0
