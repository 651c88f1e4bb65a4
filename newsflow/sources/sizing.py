"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) the jobs ship to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``limit`` rows.

    The check counts at most ``limit + 1`` rows, so it stays cheap on a
    large table; above the limit the join is left to a shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin before heavy per-row work when the input
    arrives in fewer partitions than the cluster has cores.

    A table landed as one file with one row group is read by one task;
    a large table split into many files already has its parallelism and
    is returned unchanged, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
