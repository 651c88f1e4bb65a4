"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with an index of its own. A code that
differs from a query by more than ``r`` bits in every segment is more than
``segments * (r + 1) - 1`` bits away in all. So the search looks up segment
values within a growing radius, one segment after the other, and ends once
``k`` codes lie within the distance that the lookups so far are sure to cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.store import keep

SEGMENT_BITS = 16

# Distinct codes in one index; it takes about 50 bytes for each.
INDEX_CODES = 4_000_000

# Distinct queries that one task answers, and answers that it holds as Python objects.
TASK_QUERIES, BATCH_ANSWERS = 50_000, 100_000


def sign_code(vector: str, bits: int) -> Column:
    """The signs of a vector's ``bits`` components as an array of segments.

    Null where the vector has another length or holds null.
    """
    segments = [
        F.aggregate(
            F.slice(vector, at + 1, min(SEGMENT_BITS, bits - at)),
            F.lit(0),
            lambda code, x: F.when(x.isNotNull(), F.shiftleft(code, 1) + F.when(x > 0, 1).otherwise(0)),
        )
        for at in range(0, bits, SEGMENT_BITS)
    ]
    code = F.array(*segments)
    return F.when((F.size(vector) == bits) & ~F.exists(code, F.isnull), code)


@cache
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


def _matrix(codes: pa.ChunkedArray) -> np.ndarray:
    codes = codes.combine_chunks()
    return codes.flatten().to_numpy().reshape(len(codes), -1).astype(np.int64)


class SegmentIndex:
    """Codes by the value of each of their segments. ``weight``: how many rows have the code."""

    def __init__(self, codes: np.ndarray, weight: np.ndarray) -> None:
        self.codes, self.weight = codes, weight
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.start = [np.searchsorted(np.sort(column), np.arange((1 << SEGMENT_BITS) + 1)) for column in codes.T]

    def _probe(self, segment: int, values: np.ndarray) -> np.ndarray:
        lo, hi = self.start[segment][values], self.start[segment][values + 1]
        lo, size = lo[hi > lo], (hi - lo)[hi > lo]
        return self.order[segment][np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)]

    def near(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes and distances among which the nearest ``k`` rows are sure to be."""
        seen, within = np.zeros(len(self.codes), bool), np.zeros(len(query) * SEGMENT_BITS + 1, np.int64)
        found, away = [], []
        for step in range(len(query) * (SEGMENT_BITS + 1)):
            radius, segment = divmod(step, len(query))
            rows = self._probe(segment, query[segment] ^ _flips(radius))
            rows = rows[~seen[rows]]
            seen[rows] = True
            distance = np.bitwise_count(self.codes[rows] ^ query).sum(1)
            found.append(rows)
            away.append(distance)
            np.add.at(within, distance, self.weight[rows])
            if within[: step + 1].sum() >= k:
                break
        return np.concatenate(found), np.concatenate(away)


def _search(k: int):
    """The ``k`` nearest rows of one index for every query."""

    def found(index: pa.Table, queries: pa.Table) -> Iterator[tuple[int, int, int]]:
        ids = index["ids"].to_pylist()
        first = np.array([i[0] for i in ids])
        segments = SegmentIndex(_matrix(index["code"]), np.array(list(map(len, ids))))
        for number, query in zip(queries["query"].to_pylist(), _matrix(queries["code"]), strict=True):
            rows, distance = segments.near(query, k)
            best = np.lexsort((first[rows], distance))[:k]
            nearest = sorted((int(distance[b]), i) for b in best for i in ids[rows[b]])
            yield from ((number, i, d) for d, i in nearest[:k])

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        rows = found(index, queries) if index.num_rows and queries.num_rows else iter(())
        names, types = ("query", "id", "distance"), (pa.int64(), pa.int64(), pa.int32())
        batches = [
            pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names=names)
            for some in batched(rows, BATCH_ANSWERS)
        ]
        return pa.Table.from_batches(batches, pa.schema(zip(names, types, strict=True)))

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``.

    Both have columns id and code (segments as ``sign_code`` makes them).
    Returns query_id, rank, id and distance; ties go to the smaller id, and a
    query that is among the codes finds itself. Null codes neither search nor
    are found. Equal codes are searched for once and keep their ``k`` smallest
    ids, which is all that a result can hold. With fewer than ``k`` codes, all
    are returned. The codes are dealt over indexes of bounded size and the
    queries over blocks of bounded size. A task answers one block from one
    index, and the answers are merged.
    """
    copies = Window.partitionBy("code").orderBy("id")
    index = keep(
        codes.where("code IS NOT NULL")
        .select("id", "code")
        .distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k)
        .groupBy("code")
        .agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "code-index",
    )
    n = max(codes.sparkSession.sparkContext.defaultParallelism, index.count() // INDEX_CODES + 1)
    wanted = keep(queries.where("code IS NOT NULL").select(F.xxhash64("code").alias("query"), "code").distinct(), "code-queries")
    blocks = wanted.count() // TASK_QUERIES + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    dealt = index.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(n))).withColumn("block", every(blocks))
    asked = wanted.withColumn("block", F.pmod("query", F.lit(blocks))).withColumn("part", every(n))
    answers = dealt.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(_search(k), "query long, id long, distance int")
    order = Window.partitionBy("query").orderBy("distance", "id")
    best = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    own = queries.where("code IS NOT NULL").select(F.col("id").alias("query_id"), F.xxhash64("code").alias("query"))
    return own.join(best, "query").select("query_id", "rank", "id", "distance")
