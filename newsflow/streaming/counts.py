"""Running counts over the scored news stream, kept in checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators.news import with_times
from newsflow.streaming.sinks import batch_update_writer, with_trigger

LATENESS = "49 hours"

HOURLY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

# DuckDB statement of the final running totals, used to check the stream.
SYMBOL_COUNTS_SQL = """
SELECT stock_symbol, sentiment, CAST(count(*) AS BIGINT) AS n FROM scored_news GROUP BY stock_symbol, sentiment
"""

SYMBOL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def hourly_counts(scored: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Counts per (symbol, event hour, sentiment) with a lateness bound.

    The watermark trails the greatest event time seen by ``lateness``;
    hours older than it are final, their state is dropped, and rows
    arriving for them are ignored.
    """
    rows = with_times(scored).where(F.col("stock_symbol").isNotNull() & F.col("event_time").isNotNull())
    return (
        rows.withWatermark("event_time", lateness)
        .groupBy("stock_symbol", F.window("event_time", "1 hour"), "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("stock_symbol", F.col("window.start").alias("hour"), "sentiment", "n")
    )


def symbol_counts(scored: DataFrame) -> DataFrame:
    """Running row counts per (symbol, sentiment), nulls as their own groups."""
    return scored.groupBy("stock_symbol", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def start_update_query(
    counts: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Emit changed counts each micro-batch into a replay-safe keyed table."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_update_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, processing_time).start()


def start_finalised_query(
    counts: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append each window once the watermark has closed it, through an
    exactly-once Parquet file sink: the table of finalised hours."""
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, processing_time).start(path)
