"""Find stretches of text that repeat with a period, and cut them to one period.

The words of a batch are recompressed into a run-length grammar: blocks of one
repeated symbol become one symbol, then pairs of neighbours do, in turn, until
one symbol is left. Which symbols join depends on themselves alone, so equal
stretches get equal symbols but for their ends, and the grammar tells how far
two places agree in a few steps on each level.

A run with period p covers a multiple of p and the word p further on, which are
equal. Only such pairs, a harmonic number of them, are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.words import Words, mix, slices, spans, split_words

# Pairs of places that are extended at once.
PAIRS = 1_000_000

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"
_PAIR, _BLOCK = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Level(NamedTuple):
    """A level of the grammar: its symbols, the phrase of the next level that each belongs to, and where phrases begin."""

    symbols: np.ndarray
    phrase: np.ndarray
    begin: np.ndarray
    blocks: bool


def recompress(symbols: np.ndarray) -> list[Level]:
    """The grammar's levels, from the given symbols up to the last one with more than one symbol.

    Names are 64-bit hashes of what they stand for. A pair joins if a certain
    bit is clear in the first name and set in the second, or the reverse; the
    bit changes each time, so any two symbols join at last.
    """
    levels, turn = [], 0
    while len(symbols) > 1:
        for blocks in (True, False):
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:
                side = (symbols >> np.uint64(turn % 64) & np.uint64(1)).astype(bool) ^ (turn // 64 % 2 == 1)
                joined, turn = ~side[:-1] & side[1:], turn + 1
            if not joined.any():
                continue
            first = np.append(True, ~joined)
            begin = np.append(np.flatnonzero(first), len(symbols)).astype(np.int32)
            levels.append(Level(symbols, (np.cumsum(first) - 1).astype(np.int32), begin, blocks))
            size, names = np.diff(begin), symbols[begin[:-1]]
            many = np.flatnonzero(size > 1)
            after = size[many].astype(np.uint64) * _BLOCK if blocks else symbols[begin[many] + 1]
            names[many] = mix(names[many] * _PAIR + after + np.uint64(blocks))
            symbols = names
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on are equal, or up to there with ``back``.

    The first and the last symbol of all must be unlike any other. Each pair
    climbs the grammar while its next symbols are equal, and comes down again
    to the first that differ.
    """
    look, way = (1, -1) if back else (0, 1)
    start, at = a, np.stack([a, b])
    top = np.zeros(len(a), np.int64)
    going = np.arange(len(a))

    def left(level: Level, at: np.ndarray) -> np.ndarray:
        """Symbols from each place to the end of its phrase."""
        return np.abs(level.begin[level.phrase[at - look] + (1 - look)] - at)

    for k, level in enumerate(levels):
        now = at[:, going]
        same = level.symbols[now[0] - look] == level.symbols[now[1] - look]
        going, now = going[same], now[:, same]
        if not len(going):
            break
        within = (level.begin[level.phrase[now]] != now).any(axis=0)
        now[:, within] += way * left(level, now[:, within]).min(axis=0)
        at[:, going] = now
        whole = (level.begin[level.phrase[now]] == now).all(axis=0)
        going = going[whole]
        at[:, going] = level.phrase[at[:, going]]
        top[going] = k + 1
    for k in range(int(top.max(initial=0)) - 1, -1, -1):
        level, down = levels[k], np.flatnonzero(top > k)
        now = level.begin[at[:, down]].astype(np.int64)
        same = level.symbols[now[0] - look] == level.symbols[now[1] - look]
        now[:, same] += way * (left(level, now[:, same]).min(axis=0) if level.blocks else 1)
        at[:, down] = now
    return np.abs(at[0] - start)


def find_runs(symbols: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """All (start, end, period) in order, of runs with a period of at most ``longest``."""
    levels, found, pairs, held = recompress(symbols), [], [], 0

    def extend() -> None:
        place, period = np.concatenate(pairs, axis=1)
        end = place + period + agreement(levels, place, place + period)
        start = place - agreement(levels, place, place + period, back=True)
        long = end - start >= np.maximum(min_length, 2 * period)
        found.append(np.stack([start, end, period])[:, long])

    for period in range(1, longest + 1):
        place = np.flatnonzero(symbols[:-period:period] == symbols[period::period]) * period
        if len(place):
            pairs.append(np.stack([place, np.full(len(place), period)]))
            held += len(place)
        if held > PAIRS:
            extend()
            pairs, held = [], 0
    if pairs:
        extend()
    runs = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    # The same stretch also has the multiples of its period; the least is its own.
    runs = runs[:, np.lexsort(runs[[2, 1, 0]])]
    return runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]]


def _collapse(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    words, n = split_words(batch["text"]), batch.num_rows
    first = np.searchsorted(words.row, np.arange(n + 1))
    # A symbol of its own stands before every text and after the last one.
    place = np.arange(len(words.hash)) + words.row + 1
    symbols = mix(np.arange(len(words.hash) + n + 1, dtype=np.uint64) + _BLOCK)
    symbols[place] = words.hash
    start, end, period = find_runs(symbols, int(np.diff(first).max(initial=0)) // 2, min_length)
    row = np.searchsorted(first + np.arange(n + 1), start, "right") - 1
    start, end = start - row - 1, end - row - 1

    order = np.lexsort([period, start])
    again = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, end, -1)
    figures = [pa.array(c[order]) for c in (start - first[row], end - start, period)]
    runs = pa.StructArray.from_arrays(figures, names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32), runs)
    kept = _joined(words, np.flatnonzero(np.cumsum(again)[:-1] == 0), first)
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), lists, kept], names=["doc_id", "n_words", "runs", "kept"])


def _joined(words: Words, index: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each row's words at ``index``, with one space between them."""
    size = words.end[index] - words.start[index] + 1
    body = spans(np.append(words.data, np.uint8(32)), words.start[index], size)
    ends = np.append(0, np.cumsum(size))
    body[ends[1:] - 1] = 32
    cuts = ends[np.searchsorted(index, first)]
    return pa.array([body[a : max(a, b - 1)].tobytes().decode() for a, b in pairwise(cuts)], pa.string())


def collapse_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's periodic runs, and the text with one period left of each.

    A run is a stretch of at least ``min_length`` words and two periods, as
    long as the period holds; words are parted by ASCII white space. Returns
    doc_id, n_words, runs (start and length in words, and the least period, in
    order of start and period) and kept, the words that are in no run after its
    first period, joined by one space. Null and empty texts have no words and
    no runs, repeated rows keep a row each, and an empty table gives no row.
    Other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _collapse(batch, min_length)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(collapse, SCHEMA)
