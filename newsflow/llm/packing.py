"""Sharding by best-fit-decreasing packing of indivisible groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.store import keep

BUCKETS = 1024


class _Node(NamedTuple):
    key: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """A node over two subtrees whose heights differ by two at most, balanced again."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(left.right):
            return _node(left.key, left.left, _node(key, left.right, right))
        mid = left.right
        return _node(mid.key, _node(left.key, left.left, mid.left), _node(key, mid.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(right.left):
            return _node(right.key, _node(key, left, right.left), right.right)
        mid = right.left
        return _node(mid.key, _node(key, left, mid.left), _node(right.key, mid.right, right.right))
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key, None, None, 1)
    if key < node.key:
        return _node(node.key, _insert(node.left, key), node.right)
    return _node(node.key, node.left, _insert(node.right, key))


def _pop_first(node: _Node) -> tuple[tuple[int, int], _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, left = _pop_first(node.left)
    return key, _node(node.key, left, node.right)


def _remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _node(node.key, _remove(node.left, key), node.right)
    if key > node.key:
        return _node(node.key, node.left, _remove(node.right, key))
    if node.right is None:
        return node.left
    following, right = _pop_first(node.right)
    return _node(following, node.left, right)


def _tightest(node: _Node | None, size: int) -> tuple[int, int] | None:
    """The bin with the least remaining capacity that still holds ``size``."""
    best = None
    while node:
        if node.key[0] >= size:
            best, node = node.key, node.left
        else:
            node = node.right
    return best


def best_fit_decreasing(runs: Iterable[tuple[int, int]], capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Pack ``(size, count)`` runs of equal groups, largest size first.

    Yields (size, bin, from, to): the groups of that size numbered ``from``
    to ``to`` (exclusive) enter ``bin``. Equal groups go on entering the bin
    that was tightest for the first of them until it is full, so a run is
    placed a bin at a time. A group larger than ``capacity`` gets a bin alone.
    """
    tree, bins = None, 0
    for size, count in runs:
        done = 0
        while done < count:
            if found := _tightest(tree, size):
                tree = _remove(tree, found)
                room, target = found
            else:
                room, target, bins = max(capacity, size), bins, bins + 1
            fit = min(count - done, room // size)
            yield size, target, done, done + fit
            done += fit
            tree = _insert(tree, (room - fit * size, target))


def pack_into(runs: list[tuple[int, int]], n_bins: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing packing into ``n_bins`` bins of the least capacity that does.

    ``runs`` are in descending order of size. Groups above an even share get
    a bin each first; the others share the remaining bins evenly.
    """
    runs, out, total = list(runs), [], sum(size * count for size, count in runs)
    taken: dict[int, int] = {}
    while runs and n_bins - len(out) > 1 and runs[0][0] * (n_bins - len(out)) > total:
        size, count = runs.pop(0)
        done = taken.get(size, 0)
        out.append((size, len(out), done, done + 1))
        taken[size], total = done + 1, total - size
        if count > 1:
            runs.insert(0, (size, count - 1))
    alone, slack = len(out), 0
    while runs:
        rest = list(best_fit_decreasing(runs, -(-total // (n_bins - alone)) + slack))
        if max(r[1] for r in rest) < n_bins - alone:
            return out + [(s, b + alone, i + taken.get(s, 0), j + taken.get(s, 0)) for s, b, i, j in rest]
        slack = max(1, 2 * slack)
    return out


def numbered(df: DataFrame, within: list[str], order: Column, into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Each group is dealt over many buckets by a hash of ``order``; buckets are
    numbered alone and then moved up by the size of those before them, so a
    group may hold any share of the rows.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(BUCKETS)).cast("int")).withColumn("_order", order)
    keys = ", ".join(f"`{c}`" for c in [*within, "_bucket"])
    sizes = dealt.groupBy(*within, "_bucket").agg(F.count("*").alias("_n"))
    before = sizes.select(
        *within,
        "_bucket",
        F.expr(f"sum(_n) OVER (PARTITION BY {', '.join(f'`{c}`' for c in within)} ORDER BY _bucket) - _n").alias("_before"),
    )
    placed = dealt.withColumn("_at", F.expr(f"row_number() OVER (PARTITION BY {keys} ORDER BY _order) - 1"))
    return placed.join(before, [*within, "_bucket"]).withColumn(into, F.col("_at") + F.col("_before")).drop("_bucket", "_order", "_n", "_at", "_before")


def shard_by_bytes(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all documents over ``n_shards`` shards of nearly equal bytes.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, shard and
    slot, a gapless number from 0 in each shard. Documents with equal texts
    stay together; null counts as empty text. The groups' sizes, not the
    groups, are packed in one place: there are at most as many different
    sizes as the square root of twice the corpus' bytes, and far fewer in
    practice. Repeated ids keep a row each; an empty table gives an empty one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = keep(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(body.cast("binary"))).alias("group"),
        ),
        "shard-sizes",
    )
    groups = sized.groupBy("group").agg(F.sum("size").alias("group_size"))
    runs = groups.groupBy("group_size").count().orderBy(F.desc("group_size"))
    placed = pack_into([tuple(r) for r in runs.toLocalIterator()], n_shards)
    bins = docs.sparkSession.createDataFrame(placed, "group_size long, shard int, first long, last long")
    shards = (
        numbered(groups, ["group_size"], F.col("group"), "number")
        .join(bins, "group_size")
        .where("number >= first AND number < last")
        .select("group", "shard")
    )
    return numbered(sized.join(shards, "group").drop("group"), ["shard"], F.col("doc_id"), "slot")
