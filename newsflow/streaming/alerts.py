"""The alert board as a stream: counters by hour in, flags per symbol out.

The state is one row per symbol and clock hour of the last 168, whatever the
number of headlines. A micro-batch is counted by hour first, so a symbol that
fills the stream sends a few rows through the shuffle, and its counts are added
to those held.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import hour_of, ts_literal
from newsflow.operators.alerts import hour_counts, in_periods, judge_hours
from newsflow.operators.news import HOUR, WEEK, visible_at, with_times
from newsflow.streaming.running import read_running, running_writer
from newsflow.streaming.sinks import with_trigger

COUNTERS = ("n", "rows", "pos", "neg")
COUNTER_SCHEMA = T.StructType(
    [T.StructField("stock_symbol", T.StringType()), T.StructField("hour", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in COUNTERS]]
)
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("last_hour", T.TimestampType()),
        T.StructField("last_count", T.LongType()),
        T.StructField("avg_hourly", T.DoubleType()),
        T.StructField("is_spike", T.BooleanType()),
        T.StructField("prev_ratio", T.DoubleType()),
        T.StructField("last_ratio", T.DoubleType()),
        T.StructField("is_shift", T.BooleanType()),
    ]
)


def utc_now() -> datetime:
    """The present instant, as jobs take it: UTC without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def add_counts(held: DataFrame, news: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """The counters with those of new rows added.

    Hours before the span that ends with the last closed one are dropped; a
    row without an hour remembers each symbol. Open hours are kept for later.
    """
    both = held.unionByName(hour_counts(news))
    current = F.col("hour") >= ts_literal(hour_of(as_of) - span)
    sums = [F.sum(F.when(current, F.col(c)).otherwise(0)).alias(c) for c in COUNTERS]
    return both.groupBy("stock_symbol", F.when(current, F.col("hour")).alias("hour")).agg(*sums)


def closed_board(counters: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """Both alerts per symbol, over hours that have ended by ``as_of``."""
    end = hour_of(as_of)
    closed = (F.col("hour") < ts_literal(end)) & (F.col("hour") >= ts_literal(end - span))
    facts = in_periods(counters, F.col("hour") == ts_literal(end - HOUR), F.col("hour") == ts_literal(end - 2 * HOUR))
    return judge_hours(facts.withColumn("hour", F.when(closed, F.col("hour")))).select(*BOARD_SCHEMA.fieldNames())


def start_alert_board(
    scored: DataFrame,
    table: str,
    checkpoint: str,
    clock: Callable[[], datetime] = utc_now,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the alert board of a scored stream under ``table``.

    ``clock`` gives the instant that a micro-batch is judged at. Rows stored
    after it are skipped for good, so it may stand still only for a replay.
    """
    count = running_writer(f"{table}/counters", COUNTER_SCHEMA, lambda held, batch: add_counts(held, visible_at(with_times(batch), clock()), clock()))
    judge = running_writer(f"{table}/board", BOARD_SCHEMA, lambda _, counters: closed_board(counters, clock()))

    def write(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        judge(read_running(batch.sparkSession, f"{table}/counters", COUNTER_SCHEMA), batch_id)

    return with_trigger(scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now, processing_time).start()


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The board as the last micro-batch left it."""
    return read_running(spark, f"{table}/board", BOARD_SCHEMA)
