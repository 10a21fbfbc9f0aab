"""Byte-level BPE encoding and decoding of whole tables, long texts in overlapping chunks.

A text is first split into pre-tokens by a pattern, and each pre-token is encoded by
itself. A long text is cut into chunks, so that several tasks share it. Neighbouring
chunks overlap: the overlap is split twice, once as the earlier chunk sees it and once
from the start of the later chunk. Where both splits meet in a boundary they agree from
there on, so the chunks are stitched at that boundary and give the ids of the whole text.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.pieces import text_slices
from panelkit.llm.rows import ROW_KEY, with_row_key
from panelkit.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the published rank files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
DECODED_ROWS = 256
LOOK_AHEAD = 3  # characters after a match's start that can still change it: 're, 've, 'll


def byte_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank per line) with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoding without special tokens: their names inside a text are plain text."""
    return tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class _Classes(dict):
    """Replaces letters and digits beyond ASCII by one of their kind.

    ``regex`` and the encoder know different versions of Unicode. So the encoder's own
    pattern language decides what a letter or digit is.
    """

    def __init__(self):
        super().__init__({i: i for i in range(128)})
        one_byte = {bytes([i]): i for i in range(256)}
        self.kinds = [(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=one_byte,
                                         special_tokens={}), stands)
                      for pattern, stands in ((r"\p{L}", ord("é")), (r"\p{N}", ord("²")), (r"\s", 0x2003))]

    def __missing__(self, code: int) -> int:
        self[code] = next((stands for kind, stands in self.kinds if kind.encode_ordinary(chr(code))), ord("¤"))
        return self[code]


_SPLIT = regex.compile(PRE_TOKENS)
_BLANKS_END = regex.compile(r"(?<=\s)(?=\S)")
_CLASSES = _Classes()


def _boundaries(text: str, start: int, end: int) -> set[int]:
    """Ends of the pre-tokens of ``text[start:end]`` that the text after ``end`` can't change.

    Leaves out where white space meets other characters: the last of several blanks is a
    pre-token of its own only while the next character is in sight.
    """
    ends = set()
    seen = text[start:end].translate(_CLASSES)
    for match in _SPLIT.finditer(seen):
        if end < len(text) and max(match.end(), match.start() + LOOK_AHEAD) >= end - start:
            break
        if not _BLANKS_END.match(seen, match.end()):
            ends.add(start + match.end())
    return ends


def stitch(text: str, at: int, overlap: int = OVERLAP_CHARS) -> int:
    """The first boundary after ``at`` in which the splits of both neighbouring chunks meet.

    One split starts ``overlap`` characters before ``at``, inside the earlier chunk, the
    other at ``at``. The overlap doubles while an unbroken run of characters fills it.
    """
    width = overlap
    while True:
        end = min(len(text), at + width)
        common = _boundaries(text, max(0, at - overlap), end) & _boundaries(text, at, end)
        if common:
            return min(common)
        if end == len(text):
            return end
        width *= 2


def chunks_of(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters that split into the pre-tokens of the whole."""
    cuts = [0]
    while cuts[-1] + size < len(text):
        cuts.append(stitch(text, cuts[-1] + size, overlap))
    if cuts[-1] < len(text) or len(cuts) == 1:
        cuts.append(len(text))
    return [text[i:j] for i, j in zip(cuts, cuts[1:])]


def int_lists(lists: list[np.ndarray]) -> pa.ListArray:
    """Integer arrays as one Arrow list column."""
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])]) if lists else np.zeros(1)
    values = np.concatenate(lists) if lists else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.astype(np.int32)))


def encoded_bytes(docs: DataFrame, encoding: tiktoken.Encoding, chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> DataFrame:
    """The token ids of every whole text: row_key, doc_id, ids.

    ``docs`` needs ``doc_id`` and ``text``. Null and empty texts have no ids; repeated rows
    are encoded one by one; an empty table gives no rows. Only texts longer than ``chunk``
    characters are shuffled, chunk by chunk, and put together again in order.
    """
    keyed = docs if ROW_KEY in docs.columns else with_row_key(docs.select("doc_id", "text"))
    shared = docs.sparkSession.sparkContext.broadcast(encoding)
    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def cut(batches):
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                parts = chunks_of(text.as_py(), chunk, overlap)
                key, doc = (batch.column(c).take(pa.array([i] * len(parts))) for c in (ROW_KEY, "doc_id"))
                yield pa.RecordBatch.from_arrays(
                    [key, doc, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                    ["row_key", "doc_id", "part", "text"])

    def encode(batches):
        for part in (part for batch in batches for part in text_slices(batch)):
            ids = int_lists([shared.value.encode_to_numpy(t or "") for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], "ids"])

    whole = keyed.where(~is_long).select(F.col(ROW_KEY).alias("row_key"), "doc_id", "text").mapInArrow(
        encode, f"row_key string, doc_id {kind}, ids array<int>")
    parts = (keyed.where(is_long).select(ROW_KEY, "doc_id", "text")
             .mapInArrow(cut, f"row_key string, doc_id {kind}, part int, text string")
             .repartition("row_key", "part")
             .mapInArrow(encode, f"row_key string, doc_id {kind}, part int, ids array<int>"))
    joined = parts.groupBy("row_key").agg(
        F.first("doc_id").alias("doc_id"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("ids"))
    return whole.unionByName(joined)


def decoded_bytes(rows: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """``row_key``, ``doc_id`` and ``ids`` of ``rows`` plus ``decoded``, the bytes of all tokens in order."""
    shared = rows.sparkSession.sparkContext.broadcast(encoding)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(begin, DECODED_ROWS)
                texts = [shared.value.decode_bytes(ids.as_py() or []) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return rows.select("row_key", "doc_id", "ids").mapInArrow(
        decode, f"row_key string, doc_id {kind}, ids array<int>, decoded binary")


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def document_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the token ids of every row of ``documents`` and of the bytes they decode to."""
    encoding = byte_encoding(byte_ranks(rank_path()))
    rows = decoded_bytes(encoded_bytes(read_table(spark, source_dir, "documents"), encoding), encoding)
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
