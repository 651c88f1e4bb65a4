"""Delete passages that an earlier document already holds.

Recurring passages are confirmed window by window, compiled into
Aho-Corasick automata, and located in the documents by them.

In an automaton, a word is one character, drawn from 1,920 by the word's hash.
A match counts only if the 64-bit hashes of the windows' words agree as well,
since windows of one repeated word have little else to tell them apart.

Windows that may recur are found first by a seed, the least of the 5-gram
hashes in a window: equal windows have equal seeds. A seed also names the
automaton that knows its windows, so a document's text goes only to the
automata that can match it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.store import keep, release_shuffles
from newsflow.llm.words import BATCH_BYTES, Words, mix, ngrams, slices, split_words

WINDOW, SEED = 13, 5

# Windows in one automaton, and excerpts that one task takes through it.
AUTOMATON_PHRASES, TASK_EXCERPTS = 50_000, 200_000


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which cross the network twice."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in slices(batches):
        body = pa.array([packer.compress(text.encode()) for text in batch["text"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], body], names=["doc_id", "key", "body"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their texts again, a few megabytes of them at a time."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        texts, size, first = [], 0, 0
        for i, body in enumerate(batch["body"], 1):
            texts.append(unpacker.decompress(body.as_py()).decode())
            size += len(texts[-1])
            if size > BATCH_BYTES or i == batch.num_rows:
                part = batch.slice(first, i - first)
                yield part.set_column(part.schema.get_field_index("body"), "text", pa.array(texts, pa.string()))
                texts, size, first = [], 0, i


def _window_seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The seed of every window, and the window's first word."""
    grams, first = ngrams(words, SEED)
    n = max(0, len(grams) - (WINDOW - SEED))
    seeds = grams[:n].copy()
    for k in range(1, WINDOW - SEED + 1):
        np.minimum(seeds, grams[k : k + n], out=seeds)
    whole = words.row[first[:n]] == words.row[first[WINDOW - SEED :][:n]]
    return seeds[whole], first[:n][whole]


def _begins(seeds: np.ndarray, first: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows with the same seed begin."""
    new = (seeds[1:] != seeds[:-1]) | (first[1:] != first[:-1] + 1) | (row[1:] != row[:-1])
    return np.flatnonzero(np.append(True, new)[: len(seeds)])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each text."""
    for batch in slices(batches):
        words = split_words(batch["text"])
        seeds, first = _window_seeds(words)
        begin = _begins(seeds, first, words.row[first])
        keys = batch["key"].take(pa.array(words.row[first[begin]]))
        yield pa.RecordBatch.from_arrays([keys, pa.array(seeds[begin].view(np.int64))], names=["key", "seed"])


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text into runs of windows with the same recurring seed: their words' characters and their hashes."""
    for batch in _unpacked(batches):
        words = split_words(batch["text"])
        seeds, first = _window_seeds(words)
        hashes, _ = ngrams(words, WINDOW)
        lists, row = batch["seeds"], words.row[first]
        wanted = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        own = np.isin(mix(seeds + mix(row.astype(np.uint64))), mix(wanted + mix(owner.astype(np.uint64))))
        seeds, first, row, hashes = seeds[own], first[own], row[own], hashes[own]
        begin = _begins(seeds, first, row)
        end = np.append(begin[1:], len(seeds))[: len(begin)]
        coded = (np.uint64(0x80) + words.hash % np.uint64(0x780)).astype(np.uint32).tobytes().decode("utf-32-le")
        starts = np.searchsorted(words.row, np.arange(batch.num_rows))
        columns = {
            "doc_id": batch["doc_id"].take(pa.array(row[begin])),
            "seed": pa.array(seeds[begin].view(np.int64)),
            "start": pa.array((first[begin] - starts[row[begin]]).astype(np.int32)),
            "words": pa.array([coded[a : b + WINDOW] for a, b in zip(first[begin], first[end - 1], strict=True)], pa.string()),
            "hashes": pa.ListArray.from_arrays(np.append(begin, len(seeds)).astype(np.int32), pa.array(hashes.view(np.int64))),
        }
        yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def _locate(excerpts: pa.Table, phrases: pa.Table) -> pa.Table:
    """Word ranges of the excerpts that phrases of earlier documents cover."""
    known, automaton, out = defaultdict(dict), ahocorasick.Automaton(), []
    for phrase, window, first in zip(*(phrases[c].to_pylist() for c in ("phrase", "hash", "first")), strict=True):
        known[phrase][window] = first
    for phrase, firsts in known.items():
        automaton.add_word(phrase, firsts)
    if excerpts.num_rows and known:
        automaton.make_automaton()
        for doc, start, words, hashes in zip(*(excerpts[c].to_pylist() for c in ("doc_id", "start", "words", "hashes")), strict=True):
            lo = hi = -1
            for last, firsts in automaton.iter(words):
                at = last - WINDOW + 1
                if firsts.get(hashes[at], doc) < doc:
                    if at > hi:
                        if hi >= 0:
                            out.append((doc, start + lo, start + hi))
                        lo = at
                    hi = last + 1
            if hi >= 0:
                out.append((doc, start + lo, start + hi))
    doc, lo, hi = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "lo": pa.array(lo, pa.int32()), "hi": pa.array(hi, pa.int32())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words in each row's ranges; join the others by one space."""
    for batch in _unpacked(batches):
        words, n = split_words(batch["text"]), batch.num_rows
        starts = np.searchsorted(words.row, np.arange(n + 1))
        size = np.diff(starts)
        gone = np.zeros(len(words.hash) + 1, np.int64)
        lists = batch["ranges"]
        owner = np.repeat(np.arange(n), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        lo, hi = (lists.flatten().field(c).to_numpy(zero_copy_only=False).astype(int) for c in ("lo", "hi"))
        np.add.at(gone, starts[owner] + lo, 1)
        np.add.at(gone, starts[owner] + hi, -1)
        copies = np.flatnonzero(batch["copy"].to_numpy(zero_copy_only=False) & (size >= WINDOW))
        np.add.at(gone, starts[copies], 1)
        np.add.at(gone, starts[copies + 1], -1)
        kept = np.cumsum(gone)[:-1] == 0
        yield _joined(batch, words, kept, starts, size)


def _joined(batch: pa.RecordBatch, words: Words, kept: np.ndarray, starts: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Each row's kept words with one space between them."""
    index = np.flatnonzero(kept)
    length = words.end[index] - words.start[index] + 1
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    source = np.arange(total) + np.repeat(words.start[index] - (ends - length), length)
    body = np.append(words.data, np.uint8(32))[source]
    body[ends - 1] = 32
    left = np.diff(np.searchsorted(index, starts))
    cuts = np.append(0, ends)[np.searchsorted(index, starts)]
    text = [body[a : max(a, b - 1)].tobytes().decode() for a, b in pairwise(cuts)]
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(size), pa.array(size - left), pa.array(text, pa.string())],
        names=["doc_id", "n_words", "n_removed", "kept"],
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word in a run of 13 words that also starts in a document with a smaller id.

    Returns a row for each row of ``docs``: doc_id, n_words, n_removed and
    kept, the other words joined by one space. Words are parted by ASCII
    white space and compared as they are. Runs are judged on the input, not
    on what is left. Null counts as empty text. Rows that share an id are one
    document for this: they don't remove words from each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("key"), "text")
    packed = rows.mapInArrow(_packed, "doc_id long, key long, body binary")
    firsts = rows.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = rows.select("doc_id", "key").join(firsts, "key").select("doc_id", F.col("first").alias("copied"))
    copies = copies.where("doc_id > copied").distinct()

    # The filter, which the join below would add to its own side, lets both uses share one shuffle.
    seeds = rows.mapInArrow(_seeds, "key long, seed long").where("seed IS NOT NULL").repartition("seed")
    recurring = seeds.groupBy(F.col("seed").alias("again")).agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    nominated = seeds.join(recurring, F.col("seed") == F.col("again")).groupBy("key").agg(F.collect_set("seed").alias("seeds"))
    # Of equal texts, the first one alone is looked at.
    nominated = nominated.join(firsts, "key").select("key", F.col("first").alias("doc_id"), "seeds")
    chosen = packed.join(nominated, ["key", "doc_id"]).select("doc_id", "body", "seeds")
    excerpts = chosen.mapInArrow(_excerpts, "doc_id long, seed long, start int, words string, hashes array<long>")
    excerpts = keep(excerpts, "excerpts")
    release_shuffles(docs.sparkSession)

    windows = F.expr(f"transform(hashes, (h, i) -> struct(h AS hash, substring(words, i + 1, {WINDOW}) AS phrase))")
    # Most excerpts of a passage are the same in all its documents, and are taken apart once.
    distinct = excerpts.groupBy("seed", "words", "hashes").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    phrases = distinct.select("first", "last", "seed", F.inline(windows)).groupBy("hash", "seed", "phrase")
    phrases = phrases.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    phrases = keep(phrases, "phrases")
    release_shuffles(docs.sparkSession)

    n_windows = excerpts.agg(F.sum(F.size("hashes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("seed"), F.lit(n_windows // AUTOMATON_PHRASES + 1)).alias("shard")
    sent = excerpts.select("*", shard)
    parts = sent.groupBy("shard").agg(F.ceil(F.count("*") / TASK_EXCERPTS).alias("parts"))
    sent = sent.join(parts, "shard").select("doc_id", "start", "words", "hashes", "shard", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    known = phrases.select("phrase", "hash", "first", shard).join(parts.toDF("shard", "parts"), "shard")
    known = known.select("phrase", "hash", "first", "shard", every)
    ranges = (
        sent.groupBy("shard", "part")
        .cogroup(known.groupBy("shard", "part"))
        .applyInArrow(_locate, "doc_id long, lo int, hi int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))
    )
    ranges = keep(ranges, "passage-ranges")
    release_shuffles(docs.sparkSession)
    marks = ranges.join(copies, "doc_id", "full").select("doc_id", "ranges", F.col("copied").isNotNull().alias("copy"))
    marked = packed.join(marks, "doc_id", "left").select("doc_id", "body", "ranges", F.coalesce("copy", F.lit(False)).alias("copy"))
    return marked.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
