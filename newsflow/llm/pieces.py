"""N-best segmentation of whole texts into SentencePiece pieces, and decoding.

For every word, a forward Viterbi pass over the lattice of pieces gives the
best score of each prefix. That score is the exact rest cost for a backward
A* search, which therefore yields the segmentations from best to worst. No
piece spans a word's end, so a text's n best segmentations are the n best
sums of its words' segmentations. They differ only in the words whose second
choice costs least, so only these are searched.
"""

from __future__ import annotations

import math
from array import array
from bisect import insort
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush, nsmallest
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.words import slices, spans, text_bytes

SPACE = "▁"
CACHED_WORDS = 300_000
SCHEMA = (
    "ids array<int>, score double, "
    "others array<struct<score: double, changes: array<struct<at: int, n: int, ids: array<int>>>>>"
)
OTHERS = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "changes": pa.list_(pa.struct({"at": pa.int32(), "n": pa.int32(), "ids": pa.list_(pa.int32())})),
        }
    )
)


class Lattice:
    """Pieces of one model with a log-probability each.

    A unigram model brings its own. A BPE model has ranks only; a piece of
    rank r then counts as one of frequency 1/(r+2), by Zipf's law. Characters
    that are no piece of their own are spelled in byte pieces.
    """

    def __init__(self, model_file: str, n_best: int) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == round(s) for s in scores.values()):
            scores = {i: -math.log(2 - s) if s > -1e8 else -math.log(2 + len(model)) for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i).replace(SPACE, " "): ((i,), s) for i, s in scores.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.byte_score = min(scores.values()) - 1
        self.longest = max(map(len, self.pieces))
        self.joins_lines = any("\n" in piece for piece in self.pieces)
        self.n_best = n_best
        self.characters = {piece for piece in self.pieces if len(piece) == 1}
        self.finder = ahocorasick.Automaton()
        for piece, ((i,), score) in self.pieces.items():
            self.finder.add_word(piece, (len(piece), i, score))
        self.finder.make_automaton()
        self.known: dict[str, tuple[bytes, float, float]] = {}

    def segment(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` segmentations of ``word`` with their scores, best first."""
        pieces, longest = self.pieces, self.longest
        forward, into = [0.0], [[]]
        for end in range(1, len(word) + 1):
            edges = []
            for start in range(max(0, end - longest), end):
                if found := pieces.get(word[start:end]):
                    edges.append((forward[start] + found[1], start, found))
            if word[end - 1] not in pieces:
                spelled = word[end - 1].encode()
                score = self.byte_score * len(spelled)
                edges.append((forward[end - 1] + score, end - 1, (tuple(self.bytes[b] for b in spelled), score)))
            edges.sort(key=itemgetter(0), reverse=True)
            forward.append(edges[0][0])
            into.append(edges)
        # An entry stands for the best segmentation that ends as its path does: negated total, tie-breaker,
        # place, score of the path, path. Each edge but a place's best one leads to a segmentation not met before,
        # so ``bound`` holds the best totals met, and what falls behind all of them can't be among the n best.
        queue, made, out = [(-forward[-1], 0, len(word), 0.0, None)], 0, []
        bound = [-forward[-1]]
        while queue and len(out) < self.n_best:
            total, _, place, behind, path = heappop(queue)
            if not place:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                out.append((-total, tuple(ids)))
                continue
            for k, (ahead, start, (ids, score)) in enumerate(into[place]):
                total = -ahead - behind
                if k:
                    if len(bound) == self.n_best and total > bound[-1] + 1e-9:
                        break
                    insort(bound, total)
                    del bound[self.n_best :]
                made += 1
                heappush(queue, (total, made, start, behind + score, (ids, path)))
        return out

    def best(self, word: str) -> tuple[bytes, float, float]:
        """The ids of the best segmentation as bytes, its score, and how much less the second best one scores.

        The second best leaves the best path at some place for that place's second best edge.
        """
        if not self.characters.issuperset(word):
            (score, ids), *others = self.segment(word)
            return array("i", ids).tobytes(), score, score - others[0][0] if others else math.inf
        n = len(word)
        first, second, edges = [-math.inf] * (n + 1), [-math.inf] * (n + 1), [None] * (n + 1)
        first[0] = 0.0
        for last, edge in self.finder.iter(word):
            end = last + 1
            total = first[end - edge[0]] + edge[2]
            if total > first[end]:
                first[end], second[end], edges[end] = total, first[end], edge
            elif total > second[end]:
                second[end] = total
        path, gap, place = [], math.inf, n
        while place:
            if first[place] - second[place] < gap:
                gap = first[place] - second[place]
            size, i, _ = edges[place]
            path.append(i)
            place -= size
        return array("i", path[::-1]).tobytes(), first[n], gap

    def choices(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """What each of the ``n_best`` segmentations of ``word`` scores less than the best one, and its ids."""
        ids, score, gap = self.known[word]
        best = tuple(array("i", ids))
        others = [(score - s, ids) for s, ids in self.segment(word) if ids != best] if gap < math.inf else []
        return [(0.0, best), *others[: self.n_best - 1]]

    def learn(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """What is known of each word, after segmenting the new ones."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.best(word)
        return [self.known[word] for word in words]

    def split(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words of a column, and which word stands where: its number and row, in order.

        A text begins with a space of its own. Each run of spaces begins a
        word; a newline is one of its own unless the model joins lines.
        """
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space)))
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        if not self.joins_lines:
            begins |= data == 10
            begins[1:] |= data[:-1] == 10
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        ends = pa.py_buffer(np.append(start, len(data)))
        words = pa.Array.from_buffers(pa.large_string(), len(start), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(offsets, start, "right") - 1

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        """The best ids of every whole text, their score, and the next best ones as changes to them."""
        words, word, row = self.split(texts)
        best, score, gap = zip(*self.learn(words), strict=True) if words else ((), (), ())
        size, score, gap = np.array([len(b) // 4 for b in best], np.int64), np.array(score, float), np.array(gap, float)
        ids = spans(np.frombuffer(b"".join(best), np.int32), (np.cumsum(size) - size)[word], size[word])
        place = np.append(0, np.cumsum(size[word]))
        begin = np.searchsorted(row, np.arange(len(texts) + 1))
        total = np.bincount(row, score[word], len(texts))
        # Only the words whose second choice costs least can differ in the n best texts.
        by_gap = np.lexsort((gap[word], row))
        others = []
        for r, (i, j) in enumerate(pairwise(begin.tolist())):
            near = [(k, self.choices(words[word[k]])) for k in by_gap[i : min(i + self.n_best - 1, j)].tolist()]
            others.append(
                [
                    {
                        "score": total[r] - cost,
                        "changes": [{"at": place[k] - place[i], "n": place[k + 1] - place[k], "ids": new} for k, new in sorted(changed)],
                    }
                    for cost, changed in self.combine(near)[1:]
                ]
            )
        lists = pa.ListArray.from_arrays(place[begin].astype(np.int32), ids)
        return pa.RecordBatch.from_arrays([lists, pa.array(total), pa.array(others, OTHERS)], names=["ids", "score", "others"])

    def combine(self, near: list[tuple[int, list]]) -> list[tuple[float, tuple]]:
        """The ``n_best`` cheapest sets of changes to the words at the given places, with their costs."""
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        for k, choices in near:
            ranked = nsmallest(
                self.n_best,
                (
                    (cost + less, (*changed, (k, ids)) if c else changed)
                    for cost, changed in ranked
                    for c, (less, ids) in enumerate(choices)
                ),
            )
        return ranked


@cache
def _lattice(model_file: str, n_best: int) -> Lattice:
    return Lattice(model_file, n_best)


def encode_pieces(
    docs: DataFrame, model_file: str, n_best: int = 3, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The ``n_best`` segmentations of every whole text.

    Returns doc_id, ids (the best segmentation), score (its log-probability)
    and others: the next best ones, each with its score and what it changes
    in ids (``n`` ids from place ``at`` on become ``ids``). Null and empty
    texts have no ids; a text with fewer segmentations lists all it has.
    Repeated rows keep a row each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _lattice(model_file, n_best).encode(batch["text"]).add_column(0, "doc_id", batch["doc_id"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id long, {SCHEMA}")


def decode_pieces(encoded: DataFrame, model_file: str, into: str = "text") -> DataFrame:
    """``encoded`` with the text of ``ids`` in column ``into``; no ids give empty text."""

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spelled = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(len(model))
        ]
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        start, data = np.cumsum(size) - size, np.frombuffer(b"".join(spelled), np.uint8)
        for batch in ids:
            yield batch.map(lambda row: spans(data, start[row], size[row])[1:].tobytes().decode())

    return encoded.withColumn(into, decode("ids"))
