"""Find passages of benchmark items in documents, edited copies included.

A passage whose alignment with an item reaches the threshold shares a certain
number of word pairs with it, within a certain number of words. Where a
document does, these words are aligned with the item by the Smith-Waterman
algorithm, so no passage at the threshold is missed, however it was edited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.words import ngrams, slices, split_words

BLOCK_WORDS = 200_000
MATCH, MISMATCH, GAP = 2, -1, -1
SCHEMA = "doc_id long, item_id long, score double, passage string"


class Items(NamedTuple):
    """A block of benchmark items: word hashes, and what a passage at the threshold has at least and at most.

    ``seeds``: for each n-gram length, the sorted n-grams and their items.
    ``need``: n-grams that the passage shares with the item. ``reach``: its words.
    """

    ids: list[int]
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray]]
    need: np.ndarray
    reach: np.ndarray


def _bounds(length: int, threshold: float) -> tuple[int, int, int]:
    """(n, need, reach) for an item of ``length`` words.

    With ``m`` words matched, the score leaves room for 2 (m - threshold * length)
    edits, each of which parts one pair of neighbours at most. Items too short
    to be sure of a pair are found by single words.
    """
    least = max(1, math.ceil(threshold * length - 1e-9))
    edits = {m: math.floor(MATCH * (m - threshold * length) + 1e-9) for m in range(least, length + 1)}
    pairs = min((m - 1 - e for m, e in edits.items()), default=0)
    reach = max((m + e for m, e in edits.items()), default=0)
    return (2, pairs, reach) if pairs > 0 else (1, least, reach)


def index_items(ids: list[int], texts: list[str], threshold: float) -> Items:
    """All word pairs of the given items, or the words of very short ones."""
    words = split_words(pa.array(texts, pa.string()), loose=True)
    cuts = np.searchsorted(words.row, np.arange(len(texts) + 1))
    bounds = {length: _bounds(length, threshold) for length in set(np.diff(cuts).tolist())}
    size, need, reach = np.array([bounds[length] for length in np.diff(cuts).tolist()], np.int64).reshape(-1, 3).T
    seeds = {}
    for n in set(size.tolist()):
        grams, first = ngrams(words, n)
        item = words.row[first]
        own = size[item] == n
        pairs = np.unique(np.stack([grams[own], item[own].astype(np.uint64)], 1), axis=0)
        seeds[n] = pairs[:, 0].copy(), pairs[:, 1].astype(np.int64)
    return Items(ids, [words.hash[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], seeds, need, reach)


def _ends(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of ``item`` within ``words``, and the index of its last word."""
    steps = np.arange(len(words) + 1) * -GAP
    row, best, last = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        if (top := int(row.max())) > best:
            best, last = top, int(row.argmax()) - 1
    return best, last


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """(score, first, last): Smith-Waterman score as a share of the item's score with itself, and the words it spans."""
    best, last = _ends(item, words)
    _, back = _ends(item[::-1], words[: last + 1][::-1])
    return best / (MATCH * len(item)), last - back, last


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.6,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited.

    Returns a row for each document row and item whose alignment reaches
    ``threshold``: doc_id, item_id, score and the passage. Case and
    punctuation don't count. Null and empty texts hold nothing and leak
    nothing; repeated items each give a row. The benchmark is sent to the
    tasks in blocks of a fixed number of words, so it may have any size.
    """
    out, ids, texts, size = [], [], [], 0

    def block() -> DataFrame:
        items = docs.sparkSession.sparkContext.broadcast(index_items(ids, texts, threshold))
        rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
        return rows.mapInArrow(lambda batches: _search(batches, items.value, threshold), SCHEMA)

    for row in benchmark.select(item_col, item_text).where(F.col(item_text).isNotNull()).toLocalIterator():
        if ids and size + len(row[1]) // 2 > BLOCK_WORDS:
            out.append(block())
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 2
    out.append(block())
    whole = out[0]
    for more in out[1:]:
        whole = whole.unionAll(more)
    return whole


def _search(batches: Iterator[pa.RecordBatch], items: Items, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], loose=True)
        best = {}
        for item, lo, hi in _regions(words, items):
            own, near = items.words[item], words.hash[lo:hi]
            if np.isin(own, near).sum() < threshold * len(own) - 1e-9 or _ends(own, near)[0] < threshold * MATCH * len(own) - 1e-9:
                continue
            score, first, last = align(own, near)
            place = int(words.row[lo]), item
            if place not in best or score > best[place][0]:
                best[place] = score, lo + first, lo + last
        rows = [(batch["doc_id"][row].as_py(), items.ids[item], score, words.text(a, b + 1)) for (row, item), (score, a, b) in best.items()]
        if rows:
            types = (pa.int64(), pa.int64(), pa.float64(), pa.string())
            names = ("doc_id", "item_id", "score", "passage")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _regions(words: Words, items: Items) -> Iterator[tuple[int, int, int]]:
    """(item, first, end): word ranges that share enough n-grams with an item, joined where they overlap."""
    for n, (seeds, owner) in items.seeds.items():
        grams, first = ngrams(words, n)
        held = np.flatnonzero(np.isin(grams, seeds))
        lo, hi = np.searchsorted(seeds, grams[held]), np.searchsorted(seeds, grams[held], "right")
        size = hi - lo
        item = owner[np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)]
        order = np.argsort(item, kind="stable")
        item, at = item[order], np.repeat(first[held], size)[order]
        last = np.arange(len(at)) + items.need[item] - 1
        begin = np.flatnonzero(last < len(at))
        last = last[begin]
        near = (item[last] == item[begin]) & (words.row[at[last]] == words.row[at[begin]]) & (at[last] - at[begin] < items.reach[item[begin]])
        item, at, last = item[begin[near]], at[begin[near]], at[last[near]]
        lo = np.maximum(last + n - items.reach[item], np.searchsorted(words.row, words.row[at]))
        hi = np.minimum(at + items.reach[item], np.searchsorted(words.row, words.row[at], "right"))
        cuts = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (lo[1:] >= hi[:-1]))[: len(item)])
        ends = np.append(cuts[1:], len(item))[: len(cuts)] - 1
        yield from zip(item[cuts].tolist(), lo[cuts].tolist(), hi[ends].tolist(), strict=True)
