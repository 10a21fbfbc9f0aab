"""Find and remove passages of test items by a generalised suffix automaton.

The automaton holds every run of words of all test items. A document streams through
it word by word; the state tells the longest run ending there that some item
contains, so one pass finds all windows of all items at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelkit.llm.rows import written
from panelkit.llm.textbytes import WORD_TABLE
from panelkit.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 200_000
MOST_COVERED = 0.5
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

FOUND = "__found"
FOUND_FIELDS = ("n_words bigint, n_hit bigint, items array<string>, hit_words array<int>, "
                "clean string")
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.string()]


class ItemAutomaton:
    """Generalised suffix automaton over the words of some items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        encoded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                   for name, words in items if words]
        for _, words in encoded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # windows[s]: (length, item names) of the whole windows that end in state s
        self.windows: dict[int, tuple[int, set[str]]] = {}
        for name, words in encoded:
            size = min(window, len(words))
            for state, length in self._follow(words):
                if length >= size:
                    state = self._suffix(state, size)
                    self.windows.setdefault(state, (size, set()))[1].update([name] if name is not None else [])
        self.shortest = min((min(window, len(w)) for _, w in encoded), default=0)
        # ends[s]: the nearest state on the suffix path of s, s included, that holds a window
        self.ends = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[state] = state if state in self.windows else self.ends[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            other = self.next[last][word]
            same = self.length[other] == self.length[last] + 1
            self.link[new] = other if same else self._split(last, word, other)
        return new

    def _split(self, last: int, word: int, other: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[other]))
        self.link[copy], self.link[other] = self.link[other], copy
        while last >= 0 and self.next[last].get(word) == other:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _suffix(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _follow(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def scan(self, words: list[bytes]) -> tuple[np.ndarray | None, set[str]]:
        """Which words lie in a window of an item, and the items whose windows occur."""
        if not self.shortest or len(words) < self.shortest:
            return None, set()
        ids = np.array(list(map(self.vocabulary.get, words, repeat(-1))), np.int32)
        edges = np.flatnonzero(np.diff(np.concatenate([[-1], ids, [-1]]) >= 0))
        hit, names = None, set()
        for begin, end in zip(edges[::2], edges[1::2]):
            if end - begin < self.shortest:
                continue
            for place, (state, length) in enumerate(self._follow(ids[begin:end].tolist()), begin + 1):
                state = self.ends[state]
                while state > 0:
                    size, found = self.windows[state]
                    if length >= size:
                        hit = np.zeros(len(words), bool) if hit is None else hit
                        hit[place - size:place] = True
                        names |= found
                    state = self.ends[self.link[state]]
        return hit, names


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list]:
    """Items as (item_id, words), in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = (item.text or "").encode().translate(WORD_TABLE).split()
        block.append((item.item_id, words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def marked(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` plus a struct column ``__found`` with the occurrences of item windows.

    A window is ``window`` words in a row of an item, or all words of a shorter one.
    Fields: n_words; n_hit, the words inside any window; items, the ids found, in text
    order; hit_words, begin and end of each run of hit words; clean, the text without
    those runs (null if there are none). Items beyond one automaton's size are searched
    in further passes, which add to the earlier ones.
    """
    spark = docs.sparkSession
    automata = (spark.sparkContext.broadcast(ItemAutomaton(block, window))
                for block in item_blocks(items))
    found = _pass(docs, next(automata, spark.sparkContext.broadcast(ItemAutomaton([]))))
    for automaton in automata:
        found = _pass(written(found, "contamination"), automaton)
    return found


def _pass(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    columns = [f for f in docs.schema if f.name != FOUND]
    schema = StructType([*columns, StructField(FOUND, StructType.fromDDL(FOUND_FIELDS))])
    earlier = FOUND in docs.columns

    def scan(batches):
        search = automaton.value
        for batch in batches:
            rows = []
            texts = (t.as_py() for t in batch.column("text").cast(pa.binary()))
            before = batch.column(FOUND).to_pylist() if earlier else repeat(None)
            for text, old in zip(texts, before):
                plain = (text or b"").translate(WORD_TABLE)
                words = plain.split()
                hit, names = search.scan(words)
                if old and old["hit_words"]:
                    hit = np.zeros(len(words), bool) if hit is None else hit
                    for begin, end in zip(old["hit_words"][::2], old["hit_words"][1::2]):
                        hit[begin:end] = True
                    names = names.union(old["items"])
                if hit is None:
                    rows.append((len(words), 0, [], [], None))
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                rows.append((len(words), int(hit.sum()), sorted(names), edges.tolist(),
                             _cut(text, plain, edges)))
            fields = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in columns),
                 pa.StructArray.from_arrays(fields, ["n_words", "n_hit", "items", "hit_words", "clean"])],
                [*(f.name for f in columns), FOUND])

    return docs.mapInArrow(scan, schema)


def _cut(text: bytes, plain: bytes, edges: np.ndarray) -> str:
    """The text without the given runs of words."""
    places = [m.span() for m in _WORD.finditer(plain)]
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How far each document repeats test items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. One row
    per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids)
    and contaminated. Null has no words; items without words never occur, those without
    an id mark words but aren't counted; repeated items count once.
    """
    found = F.col(FOUND)
    return marked(docs.select("doc_id", "text"), items, window).select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]).cast("binary"), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"))


def without_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                          most_covered: float = MOST_COVERED) -> DataFrame:
    """``docs`` with the passages of test items cut out of their texts.

    A document of which more than ``most_covered`` lies in such passages goes altogether;
    one without any stays as it is. Columns stay as they are.
    """
    found = F.col(FOUND)
    rows = marked(docs, items, window).where(found.n_hit <= most_covered * found.n_words)
    return rows.withColumn("text", F.coalesce(found.clean, "text")).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of ``benchmark`` items in every row of ``documents``."""
    return contamination(read_table(spark, source_dir, "documents"),
                         read_table(spark, source_dir, "benchmark"))
