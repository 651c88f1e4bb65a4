"""Streaming jobs of ``(spark, data_dir)``: each runs its query to the end of
the available input, restarts it once from the same checkpoint (which
must add nothing), and returns the rows its sink holds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import ts_literal
from newsflow.operators import ingest
from newsflow.operators.news import DAY
from newsflow.plans import REPORT_AS_OF
from newsflow.plans.classifier import saved_model
from newsflow.session import run_dir, use_utc
from newsflow.sources.tables import ARTICLE_SCHEMA, SCORED_TEXT_SCHEMA, read_table, table_path
from newsflow.streaming import alerts, collect, counts, dedup, scoring, symbols
from newsflow.streaming.sinks import read_latest
from newsflow.streaming.sources import read_news_topic, read_published, read_table_stream

TOPIC_FILES = 8


def _run_twice(start) -> None:
    for _ in range(2):
        queries = start()
        scoring.await_all(queries if isinstance(queries, list) else [queries])


def stream_score_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the news topic as a stream into the date-partitioned table."""
    use_utc(spark)
    model = saved_model(spark, data_dir)
    base = run_dir(spark, "stream_score")
    topic = table_path(data_dir, "news_messages")
    _run_twice(
        lambda: scoring.start_scoring(
            read_news_topic(spark, topic), model, f"{base}/table", f"{base}/rejects", f"{base}/checkpoint"
        )
    )
    return scoring.read_scored(spark, f"{base}/table")


def stream_score_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring stream part-way, restart it, and count the stored rows of each message.

    The topic is laid out as several files, one a micro-batch, so that the
    first run has more to read when it is stopped. Every accepted message
    should be stored once; a stored message that should have been rejected
    gets a row too.
    """
    use_utc(spark)
    model = saved_model(spark, data_dir)
    base = run_dir(spark, "stream_score_resume")
    topic = read_table(spark, data_dir, "news_messages")
    topic.repartition(TOPIC_FILES, "kafka_partition", "kafka_offset").write.parquet(f"{base}/topic")

    def start(available_now: bool) -> list[StreamingQuery]:
        messages = read_news_topic(spark, f"{base}/topic", max_files_per_trigger=1)
        return scoring.start_scoring(messages, model, f"{base}/table", f"{base}/rejects", f"{base}/checkpoint", available_now)

    scoring.stop_after_commit(start(available_now=False))
    scoring.await_all(start(available_now=True))
    key = ["kafka_partition", "kafka_offset"]
    written = scoring.read_scored(spark, f"{base}/table").groupBy(key).agg(F.count("*").alias("rows_written"))
    accepted = ingest.decode_topic(topic).where("is_valid").select(key)
    return accepted.join(written, key, "full").select(*key, F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))


def backfill_score_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole topic in one batch run, apart from the live table."""
    use_utc(spark)
    model = saved_model(spark, data_dir)
    base = run_dir(spark, "backfill_score")
    scoring.backfill(read_table(spark, data_dir, "news_messages"), model, f"{base}/table", f"{base}/rejects")
    return scoring.read_scored(spark, f"{base}/table")


def stream_collect_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection as a stream and read the published messages back."""
    use_utc(spark)
    base = run_dir(spark, "stream_collect")
    watchlist = read_table(spark, data_dir, "watchlist")
    _run_twice(
        lambda: collect.start_collection(
            read_table_stream(spark, table_path(data_dir, "articles"), ARTICLE_SCHEMA),
            watchlist,
            f"{base}/topic",
            f"{base}/checkpoint",
        )
    )
    return ingest.from_messages(spark.read.text(f"{base}/topic"))


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per symbol and sentiment, maintained incrementally.

    Two queries share the aggregation: an update-mode one keeps the live
    counts of every hour (read back here), and an append-mode one writes
    each hour to ``finalised`` once the 49-hour watermark has closed it.
    """
    use_utc(spark)
    base = run_dir(spark, "stream_hourly_counts")
    source = table_path(data_dir, "scored_news")

    def start():
        live = counts.hourly_counts(read_table_stream(spark, source, SCORED_TEXT_SCHEMA))
        final = counts.hourly_counts(read_table_stream(spark, source, SCORED_TEXT_SCHEMA))
        return [
            counts.start_update_query(live, f"{base}/table", f"{base}/checkpoint/live"),
            counts.start_finalised_query(final, f"{base}/finalised", f"{base}/checkpoint/finalised"),
        ]

    _run_twice(start)
    return read_latest(spark, f"{base}/table", ["stock_symbol", "hour", "sentiment"], counts.HOURLY_COUNT_SCHEMA)


def stream_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per symbol and sentiment over the whole stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_symbol_counts")
    _run_twice(
        lambda: counts.start_update_query(
            counts.symbol_counts(read_table_stream(spark, table_path(data_dir, "scored_news"), SCORED_TEXT_SCHEMA)),
            f"{base}/table",
            f"{base}/checkpoint",
        )
    )
    return read_latest(spark, f"{base}/table", ["stock_symbol", "sentiment"], counts.SYMBOL_COUNT_SCHEMA)


def stream_dedup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrivals of each article over the scored stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_dedup")
    _run_twice(
        lambda: dedup.start_dedup(
            read_table_stream(spark, table_path(data_dir, "scored_news"), SCORED_TEXT_SCHEMA),
            f"{base}/table",
            f"{base}/checkpoint",
        )
    )
    return dedup.read_first_arrivals(spark, f"{base}/table")


def stream_alert_board(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Both alerts per symbol over the hours closed by ``as_of``, kept up by the scored stream."""
    use_utc(spark)
    base = run_dir(spark, "stream_alert_board")
    _run_twice(
        lambda: alerts.start_alert_board(
            read_table_stream(spark, table_path(data_dir, "scored_news"), SCORED_TEXT_SCHEMA),
            f"{base}/table",
            f"{base}/checkpoint",
            clock=lambda: as_of,
        )
    )
    return alerts.read_board(spark, f"{base}/table")


def symbol_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols of the scored stream and when each was first stored."""
    use_utc(spark)
    base = run_dir(spark, "symbol_register")
    _run_twice(
        lambda: symbols.start_symbol_register(
            read_table_stream(spark, table_path(data_dir, "scored_news"), SCORED_TEXT_SCHEMA), f"{base}/table", f"{base}/checkpoint"
        )
    )
    return symbols.read_register(spark, f"{base}/table")


def collect_score_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Collect, score and store the articles fetched by ``as_of``, then report each symbol from the stored table.

    The scoring stream reads what the collection stream has published. It is
    stopped after a first part and goes on from its checkpoint.
    """
    use_utc(spark)
    base = run_dir(spark, "collect_score_report")
    articles = read_table_stream(spark, table_path(data_dir, "articles"), ARTICLE_SCHEMA).where(F.col("fetched_at") <= ts_literal(as_of))
    watchlist = read_table(spark, data_dir, "watchlist")
    scoring.await_all([collect.start_collection(articles, watchlist, f"{base}/topic", f"{base}/collection")])
    model = saved_model(spark, data_dir)

    def start(available_now: bool) -> list[StreamingQuery]:
        messages = read_published(spark, f"{base}/topic", max_files_per_trigger=1)
        return scoring.start_scoring(messages, model, f"{base}/table", f"{base}/rejects", f"{base}/scoring", available_now)

    scoring.stop_after_commit(start(available_now=False))
    scoring.await_all(start(available_now=True))
    return stored_overview(scoring.read_scored(spark, f"{base}/table"), as_of)


def stored_overview(stored: DataFrame, as_of: datetime) -> DataFrame:
    """Per symbol: all stored rows, and number, tone and latest publication of those published in the last 24 hours."""
    recent = F.col("published_at") >= ts_literal(as_of - DAY)
    tones = [F.count_if(recent & (F.col("sentiment") == tone)).alias(tone) for tone in ("positive", "neutral", "negative")]
    return stored.groupBy("stock_symbol").agg(
        F.count("*").alias("stored"),
        F.count_if(recent).alias("total"),
        *tones,
        F.max(F.when(recent, F.col("published_at"))).alias("latest_published_at"),
    )
