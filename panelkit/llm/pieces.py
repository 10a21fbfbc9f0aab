"""SentencePiece encoding and decoding of whole tables, from a lattice of pieces.

All substrings of a word up to the longest piece are looked up in the piece table;
the matches are the edges of the word's lattice. A fold over the lattice then joins
neighbouring symbols, best piece first, which is how merge-ordered models segment.
Each task does this for all its new words of one length at once, and keeps the
words it has seen, so that a frequent word costs one look-up.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from panelkit.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
PIECE_IDS = "piece_ids"
RESTORED = "restored_text"
LONG_WORD = 48
SEEN_IDS = 2_000_000  # of the words that an encoder remembers
HASHED_WORDS = 8192
RUN_BYTES = 2_000_000
ENCODED_BYTES = 1 << 19  # of text that is encoded at once; the work arrays take many times that
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_SHIFT = np.uint64(44)  # a hash's upper 20 bits are its slot
_WORD_SHIFT = np.uint64(45)  # the same for a word's hash: upper 19 bits
_POWERS = np.cumprod(np.full(LONG_WORD, _BASE))
_NONE = np.int32(1 << 30)


class PieceTable:
    """The pieces of a merge-ordered SentencePiece model with byte fallback.

    A blank stands for the model's word mark. No piece may reach over a word's end.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.id_of: dict[str, int] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.id_of[piece] = i
                self.bytes_of.append(piece.encode())
        if any("\n" in p or " " in p.lstrip(" ") for p in self.id_of):
            raise ValueError(f"{model_file}: pieces that reach over a word's end are not supported")
        scores = np.array([model.get_score(i) for i in range(len(self.bytes_of))])
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], _NONE).astype(np.int32)
        self.longest = max(map(len, self.id_of))
        names = sorted(self.id_of, key=len)
        hashes = np.array([self._hash(p) for p in names], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([self.id_of[p] for p in names], np.int32)[order]
        slots, first, held = np.unique(self.hashes >> _SLOT_SHIFT, return_index=True, return_counts=True)
        self.most_held = int(held.max())
        self.slot = np.full(1 << 64 - int(_SLOT_SHIFT), -1, np.int32)
        self.slot[slots] = first

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(_BASE) + ord(c) + 1) * int(_BASE) & 0xFFFFFFFFFFFFFFFF
        return h

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder per process, so that tasks share the words it has seen."""
        return Encoder(self)

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of words of one length, at most ``LONG_WORD``: a row of code points each.

        Returns the order in which words finished, their numbers of ids, and all ids.
        """
        size = words.shape[1]
        edges = self._lattice(words + np.uint64(1))
        row = np.arange(len(words))
        bounds = np.tile(np.arange(size + 1), (len(words), 1))
        order, sizes, ids = [], [], []
        while len(row):
            width = bounds[:, 2:] - bounds[:, :-2]
            best, done = np.zeros(len(row), np.int64), np.ones(len(row), bool)
            if width.shape[1]:
                joined = edges[row[:, None], bounds[:, :-2], np.minimum(width, self.longest + 1) - 1]
                rank = self.rank[joined]
                best = rank.argmin(1)
                done = rank[np.arange(len(row)), best] == _NONE
            if done.any():
                at = bounds[done]
                found = edges[row[done][:, None], at[:, :-1], np.diff(at) - 1]
                strange = (found < 0).any(1)
                for i in np.flatnonzero(strange):
                    ids.append(self._with_bytes(found[i], _spelled(words[row[done][i]]), at[i]))
                    order.append(row[done][i:i + 1])
                    sizes.append(np.array([len(ids[-1])]))
                ids.append(found[~strange].ravel())
                order.append(row[done][~strange])
                sizes.append(np.full(len(order[-1]), found.shape[1]))
                row, bounds, best = row[~done], bounds[~done], best[~done]
            keep = np.ones(bounds.shape, bool)
            keep[np.arange(len(row)), best + 1] = False
            bounds = bounds[keep].reshape(len(row), bounds.shape[1] - 1)
        return np.concatenate(order), np.concatenate(sizes), np.concatenate(ids)

    def _lattice(self, codes: np.ndarray) -> np.ndarray:
        """Piece id of every substring: edges[word, start, length - 1], -1 for none."""
        n, size = codes.shape
        edges = np.full((n, size, self.longest + 1), -1, np.int32)  # the last length is too long
        h = np.zeros((n, size), np.uint64)
        for length in range(1, min(size, self.longest) + 1):
            h = (h[:, :size - length + 1] * _BASE + codes[:, length - 1:]) * _BASE
            word, start = np.nonzero(self.slot[h >> _SLOT_SHIFT] >= 0)
            asked = h[word, start]
            at = self.slot[asked >> _SLOT_SHIFT]
            for _ in range(self.most_held - 1):  # a slot holds its least hash; the next ones follow it
                at = np.minimum(at + (self.hashes[at] < asked), len(self.hashes) - 1)
            real = self.hashes[at] == asked
            edges[word[real], start[real], length - 1] = self.ids[at[real]]
        return edges

    def _with_bytes(self, ids: np.ndarray, word: str, bounds: np.ndarray) -> np.ndarray:
        """Replace characters that are no piece by the pieces of their bytes."""
        out: list[int] = []
        for i, start, end in zip(ids.tolist(), bounds[:-1], bounds[1:]):
            out += [i] if i >= 0 else [self.byte_ids[b] for b in word[start:end].encode()]
        return np.array(out, np.int32)

    def segment_long(self, word: str) -> np.ndarray:
        """The same for one word of any length, with a queue of possible joins."""
        end = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            right = end[left]
            if right < len(word) and end[right] - left <= self.longest:
                i = self.id_of.get(word[left:end[right]])
                if i is not None:
                    heapq.heappush(queue, (int(self.rank[i]), left, end[right]))

        for left in range(len(word)):
            offer(left)
        while queue:
            _, left, stop = heapq.heappop(queue)
            right = end[left]
            if right <= left or right >= len(word) or end[right] != stop:
                continue
            end[left], end[right] = stop, -1
            if stop < len(word):
                before[stop] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        bounds = [0]
        while bounds[-1] < len(word):
            bounds.append(end[bounds[-1]])
        ids = np.array([self.id_of.get(word[a:b], -1) for a, b in zip(bounds, bounds[1:])], np.int32)
        return self._with_bytes(ids, word, np.array(bounds))


class Encoder:
    """Encodes texts with a piece table and remembers the words it has seen.

    A word is known by a 64-bit hash, whose upper bits are its slot in the store. A new
    word takes the slot of an older one, so frequent words are seldom missing for long.
    """

    def __init__(self, table: PieceTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << 64 - int(_WORD_SHIFT), np.uint64)
        self.known[0] = ~np.uint64(0)  # belongs to another slot, so no word is known yet
        self.start, self.size = np.zeros((2, len(self.known)), np.int32)
        self.pool, self.used = np.zeros(0, np.int32), 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of the texts, and where each text's ids begin (one more entry)."""
        if self.used > SEEN_IDS:
            self._forget()
        marked = [" " + t.replace("▁", " ") if t else "" for t in texts]
        bounds = np.cumsum([0, *map(len, marked)])
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), bounds
        begins = _word_begins(codes, bounds)
        lengths = np.diff(begins, append=len(codes))
        word = _word_hashes(codes, begins, lengths)
        slot = word >> _WORD_SHIFT
        start, size = self.start[slot], self.size[slot]
        missing = np.flatnonzero(self.known[slot] != word)
        if len(missing):
            new, first, back = np.unique(word[missing], return_index=True, return_inverse=True)
            found = self._learn(codes, begins[missing[first]], lengths[missing[first]])
            slot = new >> _WORD_SHIFT
            self.known[slot], self.start[slot], self.size[slot] = new, *found
            start[missing], size[missing] = found[0][back], found[1][back]
        stop = np.cumsum(size, dtype=np.int64)
        ids = self.pool[np.repeat(start - stop + size, size) + np.arange(stop[-1])]
        return ids, np.concatenate([[0], stop])[np.searchsorted(begins, bounds)]

    def _learn(self, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment new words; returns where in the pool their ids begin, and how many they are."""
        order, sizes, ids = [], [], []
        for length in np.unique(lengths).tolist():
            group = np.flatnonzero(lengths == length)
            step = max(1, 60_000 // length) if length <= LONG_WORD else 1
            for i in range(0, len(group), step):
                part = group[i:i + step]
                if length > LONG_WORD:
                    found = self.table.segment_long(_spelled(codes[begins[part[0]]:][:length]))
                    own, size = np.zeros(1, np.int64), np.array([len(found)])
                else:
                    own, size, found = self.table.segment(codes[begins[part, None] + np.arange(length)])
                order.append(part[own])
                sizes.append(size)
                ids.append(found)
        order, size, ids = map(np.concatenate, (order, sizes, ids))
        start, own = np.empty((2, len(order)), np.int32)
        start[order] = self.used + np.cumsum(size) - size
        own[order] = size
        if self.used + len(ids) > len(self.pool):
            grown = np.empty(max(SEEN_IDS, 2 * (self.used + len(ids))), np.int32)
            grown[:self.used] = self.pool[:self.used]
            self.pool = grown
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return start, own


def _word_begins(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin: at a text's start, at the first of some blanks, at and behind a line's end."""
    blank, line = codes == 32, codes == 10
    begins = blank | line
    begins[1:] &= ~blank[:-1] | line[1:]
    begins[1:] |= line[:-1]
    begins[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    return np.flatnonzero(begins)


def _word_hashes(codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words, made from some thousand words at a time to keep the arrays small."""
    hashes = np.empty(len(begins), np.uint64)
    for i in range(0, len(begins), HASHED_WORDS):
        begin, length = begins[i:i + HASHED_WORDS], lengths[i:i + HASHED_WORDS]
        part = codes[begin[0]:begin[-1] + length[-1]]
        place = np.arange(begin[0], begin[0] + len(part)) - np.repeat(begin, length)
        hashes[i:i + HASHED_WORDS] = np.add.reduceat(
            (part + np.uint64(1)) * _POWERS.take(place, mode="clip"), begin - begin[0])
    for i in np.flatnonzero(lengths > LONG_WORD):
        text = codes[begins[i]:begins[i] + lengths[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
    return hashes


def _spelled(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def text_slices(batch: pa.RecordBatch, limit: int = RUN_BYTES):
    """``batch`` in slices of about ``limit`` bytes of text."""
    begin, size = 0, 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= limit:
            yield batch.slice(begin, i + 1 - begin)
            begin, size = i + 1, 0
    if begin < batch.num_rows:
        yield batch.slice(begin)


class Decoder:
    """Turns piece ids back into bytes of text, many texts at once."""

    def __init__(self, pieces: list[bytes]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        self.size = np.array(list(map(len, pieces)), np.int64)
        self.start = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The text of each ``ids[starts[i]:starts[i + 1]]``, without the leading word mark."""
        size = self.size[ids]
        stop = np.cumsum(size)
        data = self.data[np.repeat(self.start[ids] - stop + size, size) + np.arange(size.sum())].tobytes()
        ends = np.concatenate([[0], stop])[starts].tolist()
        return [data[i + 1:j] for i, j in zip(ends, ends[1:])]


def encoded(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``docs`` plus ``piece_ids``, the ids of the whole ``text``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = [f.name for f in docs.schema if f.name != PIECE_IDS]

    def encode(batches):
        for batch in batches:
            for part in text_slices(batch, ENCODED_BYTES):
                ids, starts = shared.value.encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), _lists(ids, starts)], [*names, PIECE_IDS])

    return docs.select(*names).mapInArrow(encode, StructType(
        [docs.schema[n] for n in names] + [StructField(PIECE_IDS, ArrayType(IntegerType()))]))


def _lists(ids: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))


def decoded(rows: DataFrame, table: PieceTable) -> DataFrame:
    """``rows`` with ``piece_ids`` turned back into text, in the column ``restored_text``.

    Null ids give an empty text. Bytes that form no character become replacement characters.
    """
    shared = rows.sparkSession.sparkContext.broadcast(table.bytes_of)
    names = [f.name for f in rows.schema if f.name != RESTORED]

    def decode(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            lists = batch.column(PIECE_IDS)
            starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))])
            texts = decoder.decode(np.asarray(lists.flatten()), starts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names),
                 pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], [*names, RESTORED])

    return rows.select(*names).mapInArrow(decode, StructType(
        [rows.schema[n] for n in names] + [StructField(RESTORED, StringType())]))


def encoded_and_checked(docs: DataFrame, table: PieceTable) -> DataFrame:
    """doc_id, piece_ids, n_pieces, and whether decoding gives the text back.

    Decodes in the task that encodes, so no text travels twice. Repeated rows are encoded
    one by one; an empty table gives no rows. Only a text that holds the word mark U+2581
    itself does not come back: it returns as a blank.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def check(batches):
        decoder = Decoder(shared.value.bytes_of)
        for batch in batches:
            for part in text_slices(batch, ENCODED_BYTES):
                texts = part.column("text").to_pylist()
                ids, starts = shared.value.encoder.encode(texts)
                same = [(t or "").encode() == back for t, back in zip(texts, decoder.decode(ids, starts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(ids, starts), pa.array(np.diff(starts), pa.int32()),
                     pa.array(same, pa.bool_())], ["doc_id", PIECE_IDS, "n_pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        check, f"doc_id {kind}, {PIECE_IDS} array<int>, n_pieces int, restored boolean")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every row of ``documents``, checked by decoding."""
    return encoded_and_checked(read_table(spark, source_dir, "documents"), PieceTable(model_path()))
