"""Alignment of two tokenizers over the same texts.

Tokens of both tokenizers are byte ranges of one text. All texts of a batch are merged in
lockstep: one state vector holds a pair of pointers for each text, every step links the
two tokens pointed at and moves the pointer whose token ends first. Where both end
together, the text is cut into groups. Finished texts leave the vector. A long text takes
several places in it, so that it doesn't keep the others waiting.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.byte_pieces import byte_encoding, int_lists
from panelkit.llm.pieces import Decoder, PieceTable, model_path, text_slices
from panelkit.llm.rows import ROW_KEY, with_row_key, written
from panelkit.sources.tables import read_table

BYTE_MODEL = "byte_bpe_50k.json"
LANE_TOKENS = 512
PAIRS_AT_ONCE = 4_000_000  # pair counts broadcast at a time: 13 bytes each


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE model file, without its special tokens.

    Such files spell bytes that print by themselves and give the others, in order, the
    characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items()
            if token not in special}


def lane_starts(ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """First A tokens of the stretches merged side by side.

    Those are the ``texts`` and, about every ``size`` tokens, the next token that begins
    where a B token begins too.
    """
    at = np.arange(size, len(ends_a), size)
    found = []
    for _ in range(size):
        if not len(at):
            break
        before = ends_a[at - 1]
        place = np.minimum(np.searchsorted(ends_b, before), len(ends_b) - 1)
        shared = ends_b[place] == before
        found.append(at[shared])
        at = at[~shared] + 1
        at = at[at < len(ends_a)]
    return np.unique(np.concatenate([texts, *found]))


def merged(ends_a: np.ndarray, ends_b: np.ndarray, texts: np.ndarray,
           lane: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of texts laid end to end.

    ``ends_a`` and ``ends_b`` are the rising byte offsets at which tokens end; ``texts``
    are the first A tokens of the non-empty texts. Returns the linked A and B tokens, and
    the last A and the last B token of each group, in order.
    """
    if not len(ends_a):
        return (np.zeros(0, np.int64),) * 4
    a = lane_starts(ends_a, ends_b, texts, lane)
    stop = np.append(a[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return (np.concatenate(links_a), np.concatenate(links_b),
            np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b)))


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, encoding: tiktoken.Encoding, table: PieceTable):
        self.encoding, self.table = encoding, table
        self.size_a = np.array([len(encoding.decode_single_token_bytes(i)) if i in ids else 0
                                for ids in [set(encoding._mergeable_ranks.values())]
                                for i in range(encoding.n_vocab)], np.int64)
        self.decoder = Decoder(table.bytes_of)
        self.size_b = self.decoder.size
        if len(self.size_a) * len(self.size_b) >= 1 << 31:
            raise ValueError("the vocabularies are too large for pairs of 32 bits")
        # ids as text, each followed by what separates it from the next token
        self.spelled = [f"{i}{mark}" for i in range(max(len(self.size_a), len(self.size_b))) for mark in ",|;"]

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and the number of tokens per text; none where their bytes differ from it."""
        ids_b, starts = self.table.encoder.encode(texts)
        same = np.array([bool(t) and back == t.encode()
                         for t, back in zip(texts, self.decoder.decode(ids_b, starts))], bool)
        n_b = np.diff(starts)
        ids_b = ids_b[np.repeat(same, n_b)]
        lists = [self.encoding.encode_to_numpy(" " + t) if ok else np.zeros(0, np.uint32)
                 for t, ok in zip(texts, same)]
        return (np.concatenate(lists).astype(np.int64), np.array([len(x) for x in lists]),
                ids_b.astype(np.int64), np.where(same, n_b, 0))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Columns of ``aligned`` for the texts."""
        ids_a, n_a, ids_b, n_b = self.tokens(texts)
        first_a = np.concatenate([[0], np.cumsum(n_a)])
        link_a, link_b, last_a, last_b = merged(
            np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b]), first_a[:-1][n_a > 0])
        of_text = np.repeat(np.arange(len(texts)), n_a)

        pair = ids_a[link_a] * len(self.size_b) + ids_b[link_b]
        pair, times = np.unique(of_text[link_a] << 31 | pair, return_counts=True)
        held = np.searchsorted(pair >> 31, np.arange(len(texts) + 1))
        split = lambda x: int_lists(np.split(x, held[1:-1])) if len(texts) > 1 else int_lists([x])
        return {"n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                "n_groups": pa.array(np.bincount(of_text[last_a], minlength=len(texts)), pa.int64()),
                "n_links": pa.array(np.bincount(of_text[link_a], minlength=len(texts)), pa.int64()),
                "groups": pa.array(self._groups(ids_a, ids_b, last_a, last_b, n_a + n_b), pa.large_string()
                                   ).cast(pa.string()),
                "pairs": split(pair & ((1 << 31) - 1)), "times": split(times)}

    def _groups(self, ids_a, ids_b, last_a, last_b, sizes) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        for ids, last, other, mark in ((ids_a, last_a, np.concatenate([[0], last_b + 1])[:-1], 1),
                                       (ids_b, last_b, last_a + 1, 2)):
            code = ids * 3
            code[last] += mark
            order[np.arange(len(ids)) + np.repeat(other, np.diff(last, prepend=-1))] = code
        words = list(map(self.spelled.__getitem__, order.tolist()))
        ends = np.cumsum(sizes).tolist()
        return ["".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def aligned(docs: DataFrame, encoding: tiktoken.Encoding, table: PieceTable) -> DataFrame:
    """Every text in the tokens of both tokenizers, cut where tokens of both end.

    ``docs`` needs ``doc_id`` and ``text``. Returns row_key, doc_id, the numbers of tokens (n_a,
    n_b), groups and links, the ``groups`` as text, and the distinct ``pairs`` of linked ids
    with their ``times``; a pair is the A id times the size of B's vocabulary plus the B id.
    Null and empty texts and those that B doesn't give back byte by byte (they hold its
    word mark) have no tokens. An empty table gives no rows.
    """
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    shared = docs.sparkSession.sparkContext.broadcast((encoding, table))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches):
        aligner = Aligner(*shared.value)
        for batch in batches:
            for part in text_slices(batch):
                found = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(ROW_KEY), part.column("doc_id"), *found.values()],
                                                 ["row_key", "doc_id", *found])

    return keyed.select(ROW_KEY, "doc_id", "text").mapInArrow(
        align, f"row_key string, doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
               "groups string, pairs array<int>, times array<int>")


def pair_counts(rows: DataFrame, n_b: int) -> DataFrame:
    """How many links hold each pair, and whether no other pair of its B id has more: pair, n, best."""
    def count(batches):
        for batch in batches:
            pairs, times = (np.asarray(batch.column(c).flatten()) for c in ("pairs", "times"))
            found, place = np.unique(pairs, return_inverse=True)
            n = np.bincount(place, times, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    totals = written(rows.select("pairs", "times").mapInArrow(count, "pair int, n bigint")
                     .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % n_b), "pair-counts")
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_pair_counts(rows: DataFrame, counts: DataFrame, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """``rows`` plus ``n_best`` (links whose pair is its B id's best) and ``count_sum`` (counts over all links).

    The vocabularies bound the number of pairs, yet it may be large. So the counts are sent
    to the tasks ``at_once`` at a time, each time in one pass over the pairs of the rows.
    """
    counts = written(counts, "best-pairs")
    slices = max(1, -(-counts.count() // at_once))
    rows = rows.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for i in range(slices):
        own = counts.where(F.pmod(F.hash("pair"), F.lit(slices)) == i).orderBy("pair").toArrow()
        shared = rows.sparkSession.sparkContext.broadcast(
            tuple(own.column(c).to_numpy() for c in ("pair", "n", "best")))
        rows = rows.mapInArrow(_adding(shared), rows.schema)
        if i + 1 < slices:
            rows = written(rows, "counted-links")
    return rows


def _adding(shared):
    def add(batches):
        known, n, best = shared.value
        for batch in batches:
            pairs, times = (np.asarray(batch.column(c).flatten()) for c in ("pairs", "times"))
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            times = np.where(known[place] == pairs, times, 0) if len(known) else times * 0
            row = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column("pairs").value_lengths()))
            own = {"n_best": times * best[place] if len(known) else times,
                   "count_sum": times * n[place] if len(known) else times}
            for name, value in own.items():
                total = np.asarray(batch.column(name)).copy()
                np.add.at(total, row, value)
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total, pa.int64()))
            yield batch
    return add


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per row of ``documents``: how its tokens align and how usual its links are in the whole table."""
    table = PieceTable(model_path())
    encoding = byte_encoding(byte_level_ranks(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = written(aligned(read_table(spark, source_dir, "documents"), encoding, table)
                   .withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = pair_counts(rows, len(table.bytes_of))
    return with_pair_counts(rows, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
