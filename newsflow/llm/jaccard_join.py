"""Near copies by word n-grams: a chosen-path similarity join.

Each run splits the texts on an n-gram that a random order picks from every
one of them: similar texts mostly pick the same. Groups that are still large
are split again on a further n-gram, small ones are compared pair by pair.
A text takes part in further runs until a pair at the threshold would have
been missed in all of them with less than the allowed probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.components import components
from newsflow.llm.store import keep
from newsflow.llm.words import mix, ngrams, slices, split_words

SHINGLE_WORDS = 5
DEPTH = 4

# Texts in a group that is compared without a further split, and in each part of a group that can't be split.
SMALL_GROUP, BLOCK = 100, 500


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has been missed with a probability of ``1 - recall`` at most.

    The pair stays together in a run if it agrees on the n-gram chosen at each depth.
    """
    together = threshold**DEPTH
    return 1 if together >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-together))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of each row, and where each row's begin.

    A shorter text counts as one n-gram of all its words, so that every row has one.
    """
    words = split_words(texts)
    size = np.bincount(words.row, minlength=len(texts))
    empty = np.flatnonzero(size == 0)
    values, rows = [np.zeros(len(empty), np.uint64)], [empty]
    for n in range(1, SHINGLE_WORDS + 1):
        grams, first = ngrams(words, n)
        row = words.row[first]
        own = size[row] == n if n < SHINGLE_WORDS else slice(None)
        values.append(grams[own])
        rows.append(row[own])
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return np.concatenate(values)[order], np.searchsorted(row[order], np.arange(len(texts)))


def _paths(runs: int):
    """For every text and run, the groups it would enter at each depth."""
    orders = mix(np.arange(1, runs * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, starts = shingles(batch["text"])
            out = np.empty((batch.num_rows, runs, DEPTH), np.uint64)
            for run in range(runs):
                path = np.full(batch.num_rows, run, np.uint64)
                for depth in range(DEPTH):
                    order = orders[run * DEPTH + depth]
                    chosen = np.minimum.reduceat((values ^ order) * order, starts)
                    path = mix(path * np.uint64(DEPTH) + chosen + np.uint64(1))
                    out[:, run, depth] = path
            lists = pa.ListArray.from_arrays(
                np.arange(0, out.size + 1, runs * DEPTH, dtype=np.int32), pa.array(out.reshape(-1).view(np.int64))
            )
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], lists], names=["doc_id", "key", "paths"])

    return paths


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace text by its distinct n-grams."""
    for batch in slices(batches):
        values, starts = shingles(batch["text"])
        distinct = [np.unique(x).view(np.int64) for x in np.split(values, starts[1:])]
        offsets = np.cumsum([0, *map(len, distinct)]).astype(np.int32)
        grams = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(distinct)))
        yield pa.RecordBatch.from_arrays([batch["key"], batch["groups"], grams], names=["key", "groups", "grams"])


def _leaves(texts: DataFrame, n_runs: int) -> DataFrame:
    """The group in which each text ends in each run, with its depth and size."""
    runs = F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1)))
    active = texts.select("key", "paths", runs.alias("run")).select(
        "key", "run", F.expr(f"slice(paths, run * {DEPTH} + 1, {DEPTH})").alias("path")
    )
    out = None
    for depth in range(1, DEPTH + 1):
        active = active.withColumn("group", F.element_at("path", depth))
        sizes = active.groupBy("group").agg(F.count("*").alias("size"))
        placed = keep(active.join(sizes, "group"), "join-groups")
        done = placed if depth == DEPTH else placed.where(F.col("size") <= SMALL_GROUP)
        done = done.select("key", "run", "group", "size", F.lit(depth).alias("depth"))
        out = done if out is None else out.unionAll(done)
        active = placed.where(F.col("size") > SMALL_GROUP).select("key", "run", "path")
    return out


def _compare(threshold: float):
    """Compare the texts of one group, or of two parts of a large one."""

    def compare(group: pa.Table) -> pa.Table:
        keys, first = np.unique(group["key"].to_numpy(), return_index=True)
        group, n = group.take(pa.array(first)), len(keys)
        lists = group["grams"].combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        value, column, copies = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), size)
        shared = copies[column] > 1
        row, column = row[shared], (np.cumsum(copies > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common, width = np.zeros((n, n), np.float32), 8192
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            lo, hi = np.searchsorted(column, [at, at + width])
            has = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
            has[row[lo:hi], column[lo:hi] - at] = 1
            common += has @ has.T
        alike = common >= threshold * (size[:, None] + size - common) - 1e-4
        np.fill_diagonal(alike, False)
        part, (a, b) = group["part"].to_numpy(), (group[c][0].as_py() for c in ("low", "high"))
        if a != b:
            alike &= part[:, None] != part
        root = keys.copy()
        while (new := np.minimum(root, np.where(alike, root, root.max()).min(1))).tolist() != root.tolist():
            root = new
        # A pair that an earlier run has brought together was counted there.
        i, j = np.nonzero(alike)
        groups, run = group["groups"].combine_chunks().flatten().to_numpy().reshape(n, -1), group["run"][0].as_py()
        new_pair = ~((groups[i, :run] == groups[j, :run]) & (groups[i, :run] != 0)).any(1)
        links = np.bincount(i[new_pair], minlength=n)
        found = np.flatnonzero(alike.any(1))
        return pa.table({"key": keys[found], "root": root[found], "links": links[found]})

    return compare


def near_copies(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Classes of documents whose word 5-grams have a Jaccard similarity of ``threshold`` or more.

    Returns a row for each row of ``docs``: doc_id, class_id (the smallest
    doc_id that similar texts lead to, step by step) and n_links (how many
    other texts are similar to this one; equal texts count once). Null counts
    as empty text, and empty texts are alike. A pair at the threshold is found
    with probability ``recall`` at least, a closer one more surely; what is
    found has been compared exactly.
    """
    runs = runs_needed(threshold, recall)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("key"), "text")
    sketches = keep(rows.mapInArrow(_paths(runs), "doc_id long, key long, paths array<long>"), "join-paths")
    texts = sketches.groupBy("key").agg(F.first("paths").alias("paths"))
    miss = f"ln(greatest(1 - pow({threshold}, depth), 1e-9))"
    missed = F.expr(f"sum({miss}) OVER (PARTITION BY key ORDER BY run) - {miss}")
    groups = (
        _leaves(texts, runs)
        .withColumn("missed", missed)
        .where((F.col("missed") > math.log(1 - recall)) & (F.col("size") > 1))
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list(F.struct("run", F.struct("group", "size")))).alias("groups"))
    )
    first = sketches.groupBy("key").agg(F.min("doc_id").alias("first"))
    chosen = rows.join(groups.join(first, "key"), "key").where("doc_id <=> first").select("key", "groups", "text")
    sets = chosen.mapInArrow(_sets, "key long, groups map<int, struct<group: long, size: long>>, grams array<long>")
    parts = F.ceil(F.col("size") / BLOCK)
    placed = (
        sets.select("key", "grams", F.expr(f"transform(sequence(0, {runs - 1}), r -> coalesce(groups[r].group, 0))").alias("all"), F.explode("groups").alias("run", "at"))
        .select("key", "grams", F.col("all").alias("groups"), "run", "at.*")
        .withColumn("part", F.pmod(F.xxhash64("key"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("key", "grams", "groups", "run", "group", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    alike = keep(placed.groupBy("group", "low", "high").applyInArrow(_compare(threshold), "key long, root long, links long"), "join-links")
    roots = components(alike.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = alike.groupBy("key").agg(F.sum("links").alias("n_links"))
    classes = (
        first.join(roots.withColumnRenamed("node", "key"), "key", "left")
        .join(links, "key", "left")
        .select("key", F.coalesce("root", "key").alias("root"), "first", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    names = classes.groupBy("root").agg(F.min("first").alias("class_id"))
    return sketches.select("doc_id", "key").join(classes.join(names, "root"), "key").select("doc_id", "class_id", "n_links")
