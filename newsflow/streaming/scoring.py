"""Score the news topic: classify each message's headline and store it.

One function, ``score_messages``, serves the live stream and batch
backfills. Messages that are not JSON objects or lack a headline would
stop the classifier, so they go to a rejects output instead.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.messages import MESSAGE_FIELDS, decode_message, is_json_object
from newsflow.functions.times import event_time, parse_utc
from newsflow.operators import classifier as clf
from newsflow.streaming.sinks import with_trigger

SCORED_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "stock_symbol",
    "headline",
    "source",
    "published_at",
    "summary",
    "url",
    "sentiment",
    "ingestion_timestamp",
)


def _decoded(messages: DataFrame) -> DataFrame:
    d = decode_message(F.col("value"))
    return messages.select(
        "kafka_partition",
        "kafka_offset",
        "value",
        *[d[f].alias(f) for f in MESSAGE_FIELDS],
        is_json_object(F.col("value")).alias("_object"),
    ).withColumn("_accepted", F.col("_object") & F.col("headline").isNotNull())


def score_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Accepted messages with their predicted sentiment.

    ``ingestion_timestamp`` is the processing time: one value per
    micro-batch, or per run for a batch input. ``event_date`` (publication
    date, else ingestion date) is the storage partition.
    """
    accepted = _decoded(messages).where("_accepted").drop("value", "_object", "_accepted")
    scored = clf.predict(model, accepted, text_col="headline")
    out = scored.select(
        "kafka_partition",
        "kafka_offset",
        "stock_symbol",
        "headline",
        "source",
        parse_utc("published_at").alias("published_at"),
        "summary",
        "url",
        F.col("predicted").alias("sentiment"),
        F.current_timestamp().alias("ingestion_timestamp"),
    )
    return out.withColumn("event_date", F.to_date(event_time("published_at", "ingestion_timestamp")))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages scoring cannot take: partition, offset, raw value and reason."""
    d = _decoded(messages)
    return d.where(~F.col("_accepted")).select(
        "kafka_partition",
        "kafka_offset",
        "value",
        F.when(~F.col("_object"), F.lit("not_a_json_object")).otherwise(F.lit("no_headline")).alias("reason"),
    )


def start_scoring(
    messages: DataFrame,
    model: PipelineModel,
    table: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the scoring query and the rejects query on a streaming topic.

    Both write through Parquet file sinks, whose commit log makes every
    micro-batch visible exactly once; readers of ``table`` see only
    committed batches. Scored rows are partitioned by ``event_date``.
    Micro-batches without new offsets do not run, so nothing empty is
    written. Each query resumes from its own checkpoint folder.
    """

    def trigger(writer):
        return with_trigger(writer, available_now, processing_time)

    scored = trigger(
        score_messages(messages, model)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", f"{checkpoint}/scored")
        .outputMode("append")
    ).start(table)
    rejected = trigger(
        reject_messages(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .outputMode("append")
    ).start(rejects)
    return [scored, rejected]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stop_after_commit(queries: list[StreamingQuery]) -> None:
    """Stop each running query once it has committed a micro-batch; re-raise a failure."""
    for q in queries:
        while q.lastProgress is None and not q.awaitTermination(0.1):
            pass
        q.stop()


def backfill(messages: DataFrame, model: PipelineModel, table: str, rejects: str) -> None:
    """Score a bounded topic read in one batch run, apart from the live table."""
    score_messages(messages, model).hint("rebalance", F.col("event_date")).write.mode("append").partitionBy("event_date").parquet(table)
    reject_messages(messages).write.mode("append").parquet(rejects)


def read_scored(spark: SparkSession, table: str) -> DataFrame:
    """The scored rows of a scoring output, in the output column order."""
    return spark.read.parquet(table).select(*SCORED_COLUMNS)
