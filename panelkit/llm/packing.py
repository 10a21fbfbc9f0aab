"""Fixed-length training sequences of token ids, packed by best fit decreasing.

Documents become piece ids with an end mark. Longer ones are split into full sequences
and a rest, so nothing is lost or cut off. Each piece then goes, longest first, into
the sequence whose free space fits it best; a segment tree over free space finds that
sequence in logarithmic time. Tasks pack their own documents in blocks of bounded
size, so no shuffle is needed and a block leaves only its last sequences part empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.pieces import ENCODED_BYTES, PieceTable, model_path, text_slices
from panelkit.sources.tables import read_table

SEQUENCE = 2048
BLOCK_IDS = 4_000_000
PAD_ID = 0


class FreeSpace:
    """Open sequences by free space, with a segment tree over the sizes that occur."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, sequence) of the tightest sequence that holds ``size``."""
        node = size + self.width
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.tree[2 * node])
        free = node - self.width
        self._count(free, -1)
        return free, self.open[free].pop()

    def _count(self, free: int, by: int) -> None:
        node = free + self.width
        while node:
            self.tree[node] += by
            node >>= 1


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items into sequences of ``capacity``: item numbers per sequence."""
    space = FreeSpace(capacity)
    packed: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        free, sequence = space.take(size) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(item)
        if free > size:
            space.add(free - size, sequence)
    return packed


PACKED = ("ids binary, n_ids int, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<{0}>, doc_offsets array<bigint>")


def packed_sequences(docs: DataFrame, table: PieceTable, length: int = SEQUENCE) -> DataFrame:
    """Pack the whole ``text`` of every row into rows of ``length`` ids.

    Needs ``doc_id`` and ``text``. ``ids`` is one row of the id matrix, little-endian
    unsigned integers of two bytes (four if the model has over 65,536 ids), padded with
    ``PAD_ID`` behind ``n_ids``. Segment i spans ``cumulative_lengths[i]`` to
    ``[i + 1]``, its positions restart at ``position_resets[i]``, and it continues
    document ``doc_ids[i]`` from id ``doc_offsets[i]``. Null and empty texts are a lone
    end mark; repeated rows are packed one by one; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        encoder, held, size = shared.value.encoder, [], 0
        for batch in batches:
            for part in text_slices(batch, ENCODED_BYTES):
                held.append((part.column("doc_id"), *_marked(*encoder.encode(
                    part.column("text").to_pylist()), shared.value.end_id)))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield _block(held, length, len(shared.value.bytes_of))
                    held, size = [], 0
        if held:
            yield _block(held, length, len(shared.value.bytes_of))

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED.format(kind))


def _marked(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put an end mark behind every document's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def _block(held: list, length: int, vocabulary: int) -> pa.RecordBatch:
    names = pa.concat_arrays([h[0] for h in held])
    ids = np.concatenate([h[1] for h in held])
    sizes = np.concatenate([np.diff(h[2]) for h in held])
    begins = np.cumsum(sizes) - sizes
    parts = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), parts)
    offset = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    size = np.minimum(sizes[doc] - offset, length)
    packed = best_fit(size, length)

    order = np.fromiter((i for row in packed for i in row), np.int64, len(doc))
    counts = np.fromiter(map(len, packed), np.int64, len(packed))
    ends = np.cumsum(size[order])
    first = np.concatenate([[0], np.cumsum(counts)])
    filled = np.add.reduceat(size[order], first[:-1])
    row_begin = np.cumsum(filled) - filled
    row = np.repeat(np.arange(len(packed)), counts)
    inside = ends - size[order] - row_begin[row]

    matrix = np.full((len(packed), length), PAD_ID, "<u2" if vocabulary <= 1 << 16 else "<u4")
    for r, at, begin, n in zip(row.tolist(), inside.tolist(),
                               (begins[doc] + offset)[order].tolist(), size[order].tolist()):
        matrix[r, at:at + n] = ids[begin:begin + n]
    lists = pa.array(first, pa.int32())
    bounds = np.insert(inside + size[order], first[:-1], 0)
    return pa.RecordBatch.from_arrays(
        [pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array(filled, pa.int32()),
         pa.ListArray.from_arrays(pa.array(first + np.arange(len(first)), pa.int32()),
                                  pa.array(bounds, pa.int32())),
         pa.ListArray.from_arrays(lists, pa.array(inside, pa.int32())),
         pa.ListArray.from_arrays(lists, names.take(pa.array(doc[order]))),
         pa.ListArray.from_arrays(lists, pa.array(offset[order], pa.int64()))],
        ["ids", "n_ids", "cumulative_lengths", "position_resets", "doc_ids", "doc_offsets"])


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of 2,048 ids that hold every row of ``documents``."""
    return packed_sequences(read_table(spark, source_dir, "documents"), PieceTable(model_path()))
