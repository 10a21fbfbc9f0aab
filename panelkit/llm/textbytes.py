"""Vectorised work on UTF-8 text inside Arrow tasks.

Texts are handled in runs of bounded size, each run one byte buffer with a blank
before, between and after the texts, so NumPy works on all words of a run at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 19
TEXTS_AT_ONCE = 64

# Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))

_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def text_runs(column: pa.Array, table: bytes | None = None,
              limit: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bytes, starts)`` for consecutive texts; ``starts`` has one more entry than texts.

    Text i of the run lies in ``bytes[starts[i]:starts[i + 1] - 1]``. Null is an empty text.
    Only a run and a few texts more are copied at a time, however long the column is.
    """
    run: list[bytes] = []
    size = 0
    for i in range(0, len(column), TEXTS_AT_ONCE):
        for text in pc.fill_null(column.slice(i, TEXTS_AT_ONCE).cast(pa.large_binary()), b"").to_pylist():
            run.append(text)
            size += len(text) + 1
            if size >= limit:
                yield _joined(run, table)
                run, size = [], 0
    if run:
        yield _joined(run, table)


def _joined(run: list[bytes], table: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    data = b" " + b" ".join(run) + b" "
    if table:
        data = data.translate(table)
    starts = np.ones(len(run) + 1, np.int64)
    starts[1:] += np.cumsum([len(t) + 1 for t in run])
    return np.frombuffer(data, np.uint8), starts


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the blank-separated words of a run, and each text's first word.

    The second array has one more entry than texts: text i holds words
    ``first[i]:first[i + 1]``.
    """
    blank = data <= 32
    begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    first = np.searchsorted(begins, starts)
    if not len(begins):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(data))
    since = place - np.maximum.accumulate(np.where(blank, place, 0))
    value = (data.astype(np.uint64) + np.uint64(1)) * _POWERS[since & 255]
    value[blank] = 0
    return mixed(np.add.reduceat(value, begins)), first


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def grouped_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for every i, 0 for an empty slice."""
    out = np.zeros(len(first) - 1, values.dtype)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, first[:-1][full])
    return out
