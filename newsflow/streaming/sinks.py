"""Sinks for running aggregates: replay-safe per-batch writes, latest value per key.

An update-mode aggregation emits, in each micro-batch, the new value of
every key it changed. ``batch_update_writer`` stores each micro-batch
under its own ``batch_id`` folder, one attempt folder per write; a batch
replayed after a failure writes the same rows again beside the first
attempt, and nothing is deleted. Readers take, per key, the row of the
highest batch id, so a replay never doubles a count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel
from pyspark.errors import AnalysisException


def with_trigger(writer: DataStreamWriter, available_now: bool = True, processing_time: str | None = None):
    """Set the trigger: a fixed processing-time interval for a live service,
    else one bounded run over the available input (or Spark's default)."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


@contextmanager
def kept(batch: DataFrame) -> Iterator[None]:
    """Hold a micro-batch while it is used, so that its stateful stages run once."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield
    finally:
        batch.unpersist()


def batch_update_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    Empty micro-batches write nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            if not batch.isEmpty():
                attempt = uuid.uuid4().hex
                batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")

    return write


def read_latest(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType
) -> DataFrame:
    """Per key, the values written by the latest micro-batch (empty if none)."""
    full = T.StructType(
        list(schema.fields) + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    try:
        updates = spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = updates.groupBy(*[F.col(k).alias(k) for k in keys]).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def jdbc_append_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each non-empty micro-batch to a
    database table over JDBC.

    Executors write their partitions directly; nothing passes through the
    Spark driver. A replayed micro-batch is appended again (at-least-once), so
    prefer the file sinks where exactly-once matters.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with kept(batch):
            if not batch.isEmpty():
                batch.write.jdbc(url, table, mode="append", properties=properties)

    return write
