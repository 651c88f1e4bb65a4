"""Streaming sources: the news topic and landed tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.sources.tables import TOPIC_SCHEMA

NEWS_TOPIC = "stock_news"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream source needs a directory or a glob; turning the last
    name into a one-character class lets a single Parquet file (as well as
    a dataset folder) feed a stream.
    """
    head, sep, name = path.rstrip("/").rpartition("/")
    if not name or any(ch in name for ch in "*?[{\\"):
        return path
    return f"{head}{sep}[{name[0]}]{name[1:]}"


# Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 1_000


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a landed Parquet table as a stream with a fixed schema.

    New files added under ``path`` arrive as new micro-batches; a backlog is
    taken in several batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def read_news_topic(
    spark: SparkSession,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = NEWS_TOPIC,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """The news topic as a stream with ``kafka_partition``, ``kafka_offset``,
    ``kafka_timestamp``, ``topic`` and ``value``.

    With ``bootstrap_servers`` it subscribes to ``topic`` from the earliest
    offset (needs the Kafka connector); otherwise it reads the topic as
    landed Parquet files under ``path``.
    """
    if bootstrap_servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.selectExpr(
            "CAST(partition AS INT) AS kafka_partition",
            "offset AS kafka_offset",
            "timestamp AS kafka_timestamp",
            "topic",
            "value",
        )
    if path is None:
        raise ValueError("give either a topic path or Kafka bootstrap servers")
    return read_table_stream(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def read_published(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Messages that the collection job published as lines under ``folder``, as the news topic; they have no offsets."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).text(folder)
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TOPIC_SCHEMA if f.name != "value"}
    return lines.withColumn("value", F.col("value").cast("binary")).withColumns(absent).select(*TOPIC_SCHEMA.fieldNames())
