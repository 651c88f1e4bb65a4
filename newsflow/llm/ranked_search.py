"""Rank all documents for many queries by a signature index.

The index holds blocks of documents. A block's signature has a row of bits for
each hash value, with one bit per document; a term is in a document only if the
document's bit is set in all of the term's rows. So the rows may claim a term that
isn't there, but never miss one, and the weights of a query's terms, summed over
these bitmaps, are an upper bound of each document's score. Terms that
occur more often have further entries, which keeps the bound close.

Documents whose bound is below the best scores known are out; the others are
scored exactly from the term counts that the block holds beside its signature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.store import keep
from newsflow.llm.words import mix, slices, split_words, text_bytes

# Terms that occur so often at least have an entry of their own, up to just below the next number of occurrences.
LEVELS = (1, 2, 4, 8)
MOST = (1, 3, 7, 1 << 30)

# Rows of a term, and rows of a signature for each entry of its fullest document: about one wrong bit in 250.
TERM_ROWS, ROWS_PER_ENTRY = 8, 11.6

# Documents and entries in a block, and terms of the queries that are answered at once.
BLOCK_DOCS, BLOCK_ENTRIES, QUERY_TERMS = 256, 250_000, 50_000

INDEX = "docs array<long>, sizes binary, starts binary, terms binary, counts binary, signature binary, n_docs long, n_terms long"

# ASCII letters and digits and everything beyond ASCII belong to terms; capitals of ASCII count as small letters.
_TERM = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_TERM[65:91] += 32


class Counted(NamedTuple):
    """Distinct terms of some documents: the document of each, its hash and its occurrences."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray


def count_terms(texts: pa.Array) -> Counted:
    """The terms of every text, in order of text and hash."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM[data]))
    words = split_words(plain)
    order = np.lexsort([words.hash, words.row])
    row, term = words.row[order], words.hash[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[: len(row)])
    return Counted(row[first], term[first], np.diff(np.append(first, len(row))))


def _rows(terms: np.ndarray, level: int, n: int) -> np.ndarray:
    """The signature rows of every term's entry at a level, of ``n`` rows in all."""
    seed = np.arange(1, TERM_ROWS + 1, dtype=np.uint64) + np.uint64(TERM_ROWS * level)
    return (mix(terms[:, None] + seed * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def _signature(row: np.ndarray, term: np.ndarray, count: np.ndarray, n_docs: int) -> np.ndarray:
    """Bitmaps of a block: a row for each hash value, eight documents to a byte."""
    entries = [(count >= least).nonzero()[0] for least in LEVELS]
    fullest = sum(np.bincount(row[e], minlength=n_docs) for e in entries).max(initial=1)
    bits = np.zeros((math.ceil(ROWS_PER_ENTRY * fullest), -(-n_docs // 8) * 8), bool)
    for level, e in enumerate(entries):
        bits[_rows(term[e], level, len(bits)), row[e][:, None]] = True
    return np.packbits(bits, axis=1)


def _block(docs: list[tuple]) -> pa.RecordBatch:
    """An index row of documents given as (id, size, terms, counts)."""
    ids, sizes, terms, counts = zip(*docs, strict=True)
    starts = np.append(0, np.cumsum([len(t) for t in terms])).astype(np.int64)
    term, count = np.concatenate(terms), np.concatenate(counts).astype(np.int64)
    signature = _signature(np.repeat(np.arange(len(docs)), np.diff(starts)), term, count, len(docs))
    parts = (np.array(sizes, np.int64), starts, term, count.astype(np.uint32), signature)
    columns = [pa.array([list(ids)], pa.list_(pa.int64())), *(pa.array([p.tobytes()], pa.binary()) for p in parts)]
    columns += [pa.array([len(docs)], pa.int64()), pa.array([sum(sizes)], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents of about the same size in blocks."""
    waiting: dict[int, list[tuple]] = defaultdict(list)
    for batch in slices(batches):
        found = count_terms(batch["text"])
        cuts = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
        sizes = np.diff(np.append(0, np.cumsum(found.count))[cuts])
        for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
            a, b = cuts[i], cuts[i + 1]
            if a == b:
                continue
            kind = int(2 * math.log2(b - a))
            waiting[kind].append((doc_id, int(sizes[i]), found.term[a:b].copy(), found.count[a:b].astype(np.uint32)))
            if len(waiting[kind]) == BLOCK_DOCS or len(waiting[kind]) * 2 ** (kind / 2) > BLOCK_ENTRIES:
                yield _block(waiting.pop(kind))
    for docs in waiting.values():
        yield _block(docs)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the signature index of all texts to the shared folder; texts without terms aren't in it."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return keep(rows.mapInArrow(_index, INDEX), "search-index")


class Queries(NamedTuple):
    """Some queries: their distinct terms in order and these terms' weights; the terms of each query, and where they begin."""

    ids: list[int]
    terms: np.ndarray
    weights: np.ndarray
    held: np.ndarray
    begin: np.ndarray


def _bounds(queries: Queries, signature: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of all queries (rows) and documents of a block (columns)."""
    total, known = np.zeros((len(queries.ids), gains.shape[1])), np.arange(len(queries.terms))
    bits = np.full((len(known), signature.shape[1]), 255, np.uint8)
    for level in range(len(LEVELS)):
        for rows in _rows(queries.terms[known], level, len(signature)).T:
            bits &= signature[rows]
        some = bits.any(axis=1)
        known, bits = known[some], bits[some]
        place = np.full(len(queries.terms), -1)
        place[known] = np.arange(len(known))
        at = place[queries.held]
        there = np.flatnonzero(at >= 0)
        if not len(there):
            break
        owner = np.searchsorted(queries.begin, there, "right") - 1
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        present = np.unpackbits(bits, axis=1, count=gains.shape[1])[at[there]]
        total[owner[first]] += np.add.reduceat(present * queries.weights[queries.held[there], None], first, axis=0) * gains[level]
    return total


def _gain(count: np.ndarray | int, m: np.ndarray | int) -> np.ndarray:
    """What a term's weight is multiplied by."""
    return 1_000_000_000 * count // (1000 * count + 8 * m)


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of each query among the given blocks."""
    best = np.zeros((3, 0), np.int64)  # query, score, document
    least = np.ones(len(queries.ids))
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch["docs"][i].values
            sizes, starts, terms, counts, signature = (
                np.frombuffer(batch[c][i].as_buffer(), t)
                for c, t in (("sizes", np.int64), ("starts", np.int64), ("terms", np.uint64), ("counts", np.uint32), ("signature", np.uint8))
            )
            m = 10 + 90 * sizes * n_docs // n_terms
            gains = np.diff(np.stack([_gain(count, m) for count in (0, *MOST)]), axis=0)
            possible = _bounds(queries, signature.reshape(-1, -(-len(ids) // 8)), gains) >= least[:, None]
            found = [best]
            for doc in np.flatnonzero(possible.any(axis=0) & ids.is_valid().to_numpy(zero_copy_only=False)):
                own = terms[starts[doc] : starts[doc + 1]]
                at = np.minimum(np.searchsorted(own, queries.terms), len(own) - 1)
                count = np.where(own[at] == queries.terms, counts[starts[doc] : starts[doc + 1]][at], 0).astype(np.int64)
                scores = np.add.reduceat((queries.weights * _gain(count, m[doc]))[queries.held], queries.begin)
                query = np.flatnonzero(possible[:, doc] & (scores > 0))
                found.append(np.stack([query, scores[query], np.full(len(query), ids[doc].as_py())]))
            best = np.concatenate(found, axis=1)
            best = best[:, np.lexsort([best[2], -best[1], best[0]])]
            rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best, rank = best[:, rank < k], rank[rank < k]
            least[best[0, rank == k - 1]] = best[1, rank == k - 1]
    names = ["query", "item_id", "score", "doc_id"]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (best[0], [queries.ids[q] for q in best[0]], *best[1:])], names=names)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the given terms, which are in order."""
    sent = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for held in batch["terms"]:
                own = np.frombuffer(held.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(sent.value, own), len(total) - 1)
                total += np.bincount(at[sent.value[at] == own], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def search(index: DataFrame, items: DataFrame, k: int = 10, item_col: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for every item: item_id, rank, doc_id and score.

    Terms are runs of letters and digits of ASCII and of any characters beyond
    it. A term weighs the more, the fewer documents hold it, and its further
    occurrences count less and less, the shorter the document. Scores are above
    0; equal ones go by ascending doc_id, so an item has fewer rows only if
    fewer documents hold one of its terms. Null and empty items have none, and
    repeated items have rows each. Documents without an id count in the
    statistics, but aren't found. Items are sent to the tasks in blocks of a
    fixed number of terms, so there may be any number of them.
    """
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    out, ids, held, size = [], [], [], 0

    def block() -> DataFrame:
        terms, place = np.unique(np.concatenate(held), return_inverse=True)
        counts = _document_counts(index, terms)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in counts])
        begin = np.cumsum([0, *map(len, held)])[:-1]
        queries = index.sparkSession.sparkContext.broadcast(Queries(list(ids), terms, weights, place, begin))
        found = index.mapInArrow(
            lambda batches: _search(batches, queries.value, n_docs, n_terms, k), "query long, item_id long, score long, doc_id long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

    for item, body in items.select(F.col(item_col).cast("long"), text).toLocalIterator():
        terms = count_terms(pa.array([body], pa.string())).term
        if not len(terms) or not n_docs:
            continue
        if ids and size + len(terms) > QUERY_TERMS:
            out.append(block())
            ids, held, size = [], [], 0
        ids.append(item)
        held.append(terms)
        size += len(terms)
    if ids:
        out.append(block())
    whole = index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in out:
        whole = part if part is out[0] else whole.unionAll(part)
    return whole
