"""Words and word n-grams of whole Arrow columns, as 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return. The work is done on the column's bytes
at once, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN = 1 << 20
BATCH_BYTES = 4 << 20
SPACES = (9, 10, 11, 12, 13, 32)

_SPACE = np.isin(np.arange(256), SPACES)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MARKS = np.isin(_LOWER, [b for b in range(33, 127) if not chr(b).isalnum()])

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP, _DOWN = _powers(_BASE, SPAN), _powers(_INVERSE, SPAN)


class Words(NamedTuple):
    """The words of a column: their hashes, rows and byte ranges in ``data``."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text(self, i: int, j: int) -> str:
        """Words ``i`` to ``j`` (exclusive) of one row, as they stand in its text."""
        return self.data[self.start[i] : self.end[j - 1]].tobytes().decode()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row begins in them; null counts as no text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``data[start : start + size]`` of every start and size, one after the other."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def split_words(texts: pa.Array, loose: bool = False) -> Words:
    """All words of a string column in order; null counts as no text.

    With ``loose``, ASCII punctuation counts as space and ASCII capitals as small letters.
    """
    data, offsets = text_bytes(texts)
    space = (_SPACE | _MARKS)[data] if loose else _SPACE[data]
    before, after = np.append(True, space)[: len(data)], np.append(space, True)[1:][: len(data)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(_hashes(_LOWER[data] if loose else data, start, end), row, start, end, data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(start), np.uint64), 0
    while i < len(start):
        lo = start[i]
        j = max(i + 1, int(np.searchsorted(end, lo + SPAN, "right")))
        n = end[j - 1] - lo
        up, down = (_UP, _DOWN) if n <= SPAN else (_powers(_BASE, n), _powers(_INVERSE, n))
        total = np.append(np.uint64(0), np.cumsum(_BYTE[data[lo : lo + n]] * up[:n], dtype=np.uint64))
        out[i:j] = (total[end[i:j] - lo] - total[start[i:j] - lo]) * down[start[i:j] - lo]
        i = j
    return mix(out)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the index of each run's first word."""
    m = max(0, len(words.hash) - n + 1)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words.hash[k : k + m]
    whole = np.flatnonzero(words.row[:m] == words.row[n - 1 :][:m])
    return mix(out[whole]), whole


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few megabytes of text, or one longer row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        i = 0
        while i < len(sizes):
            j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + BATCH_BYTES, "right")))
            yield batch.slice(i, j - i)
            i = j
