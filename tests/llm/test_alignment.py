"""Alignment of two tokenizers against a plain comparison of all byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from panelkit.llm import alignment
from panelkit.llm.byte_pieces import byte_encoding
from panelkit.llm.pieces import PieceTable, model_path

ROWS = [(1, "the houses' values rose, naïvely 🙂"), (2, None), (3, ""), (4, "  two  blanks\n\n\tand a tab "),
        (5, "word mark ▁ inside"), (6, "<|endoftext|> </s> <s>"), (7, "supercalifragilistic " * 300),
        (8, "same"), (8, "same"), (None, "no id 中文字"), (9, "x" * 900), (10, "\u0000 zero")]


def models():
    path = os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_MODEL)
    return byte_encoding(alignment.byte_level_ranks(path)), PieceTable(model_path())


def expected(rows):
    """Every text's tokens by the tokenizers' own libraries, and all pairs of overlapping ranges."""
    a_model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_MODEL))
    a_model.encode_special_tokens = True
    raw = {i: t for t, i in alignment.byte_level_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_MODEL)).items()}
    b_model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    out = []
    for i, text in rows:
        if not text or "▁" in text:
            out.append((i, 0, 0, 0, [], ""))
            continue
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        size_b = [1 if b_model.is_byte(x) else len(b_model.id_to_piece(x).replace("▁", " ").encode()) for x in b]
        end_a, end_b = np.cumsum([len(raw[x]) for x in a]), np.cumsum(size_b)
        begin_a, begin_b = np.append(0, end_a[:-1]), np.append(0, end_b[:-1])
        x, y = np.nonzero((begin_a[:, None] < end_b) & (begin_b < end_a[:, None]))
        cuts = sorted(set(end_a.tolist()) & set(end_b.tolist()))
        groups, start = [], 0
        for cut in cuts:
            inside = [[str(t) for t, e in zip(ids, ends) if start < e <= cut] for ids, ends in ((a, end_a), (b, end_b))]
            groups.append("|".join(",".join(part) for part in inside))
            start = cut
        out.append((i, len(a), len(b), len(cuts), [(a[p], b[q]) for p, q in zip(x, y)], ";".join(groups)))
    return out


@pytest.mark.parametrize("at_once", [300, 10_000])
def test_links_groups_and_counts_equal_all_overlaps(table, at_once):
    encoding, pieces = models()
    rows = alignment.aligned(table(ROWS), encoding, pieces)
    got = alignment.with_pair_counts(rows, alignment.pair_counts(rows, len(pieces.bytes_of)), at_once).collect()
    want = expected(ROWS)
    count = Counter(link for row in want for link in row[4])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
                  for r in got) == sorted(
        (str(i), a, b, g, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), text)
        for i, a, b, g, links, text in want)


def test_lanes_change_nothing():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes = rng.integers(1, 400, 6)
        ends = [np.concatenate([np.append(np.sort(rng.choice(np.arange(1, n), rng.integers(0, n), replace=False))
                                          if n > 1 else np.zeros(0, int), n) + start
                                for n, start in zip(sizes, np.cumsum(sizes) - sizes)]).astype(np.int64)
                for _ in range(2)]
        texts = np.searchsorted(ends[0], np.cumsum(sizes) - sizes, side="right")
        links = [sorted(zip(*alignment.merged(*ends, texts, lane)[:2])) for lane in (5, 100_000)]
        assert links[0] == links[1] and len(set(links[0])) == len(links[0])


def test_an_empty_table_gives_no_rows(table):
    encoding, pieces = models()
    rows = alignment.aligned(table([]), encoding, pieces)
    assert alignment.with_pair_counts(rows, alignment.pair_counts(rows, len(pieces.bytes_of))).count() == 0
