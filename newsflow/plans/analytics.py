"""The news page's reports as batch jobs over the stored news table.

Each job reads ``scored_news`` under ``data_dir``, keeps the rows already
stored at ``as_of`` (so a past instant replays exactly), derives event
time, and runs one operator from ``newsflow.operators``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import alerts, kpis, series, trends
from newsflow.operators.news import DAY, trailing, visible_at, with_times
from newsflow.plans import REPORT_AS_OF
from newsflow.session import use_utc
from newsflow.sources import scored_store
from newsflow.sources.tables import read_table

BOARD_COLUMNS = ("stock_symbol", "last_hour", "last_count", "avg_hourly", "is_spike", "prev_ratio", "last_ratio", "is_shift")

# The instants over which alerts are replayed unless others are given: three weeks of full hours.
BACKTEST_FROM, BACKTEST_TO = datetime(2026, 3, 8), datetime(2026, 3, 29)


def news_at(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The typed news rows stored at or before ``as_of``, from the stored text table."""
    use_utc(spark)
    return visible_at(with_times(read_table(spark, data_dir, "scored_news")), as_of)


def stored_news_at(spark: SparkSession, table: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The same rows from the typed, ``event_date``-partitioned scored table.

    Its times are typed columns, so the ``as_of`` bound pushes into the
    Parquet scan, and trailing windows prune whole ``event_date``
    partitions. Every report operator accepts this frame unchanged.
    """
    use_utc(spark)
    return visible_at(with_times(scored_store.read_scored_table(spark, table)), as_of)


def streamed_news_at(spark: SparkSession, table: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The news rows written by the scoring stream (``streaming.scoring``), stored by ``as_of``.

    That table keys rows by topic partition and offset; ``row_id`` is
    built from them (partition in the high bits, offset below), so it is
    unique and breaks ties between rows of the same event time. Its
    ``event_date`` partitions are pruned by trailing windows.
    """
    use_utc(spark)
    rows = spark.read.parquet(table)
    row_id = F.shiftleft(F.col("kafka_partition").cast("long"), 48) + F.col("kafka_offset")
    return visible_at(with_times(rows.withColumn("row_id", row_id)), as_of)


def symbol_overview(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: 24-hour headline count, sentiment mix and newest headline."""
    return kpis.symbol_overview(news_at(spark, data_dir, as_of), as_of)


def symbol_totals(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: 24-hour headline rows, 0 for quiet symbols."""
    return kpis.symbol_totals(news_at(spark, data_dir, as_of), as_of)


def sentiment_shares(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: 24-hour counts and percentages of each sentiment."""
    return kpis.sentiment_shares(news_at(spark, data_dir, as_of), as_of)


def latest_headline(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: the newest headline of the last 24 hours."""
    return kpis.latest_headline(news_at(spark, data_dir, as_of), as_of)


def most_mentioned(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The symbol with the most headline rows in the last 24 hours."""
    return kpis.most_mentioned(news_at(spark, data_dir, as_of), as_of)


def headline_total(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Total headline rows in the last 24 hours."""
    return kpis.headline_total(news_at(spark, data_dir, as_of), as_of)


def sentiment_distribution(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Count and share of each sentiment label over the last 24 hours."""
    return kpis.sentiment_distribution(news_at(spark, data_dir, as_of), as_of)


def trailing_window(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The rows of the trailing 24-hour window with their event time."""
    return trailing(news_at(spark, data_dir, as_of), as_of, DAY).select(
        "row_id", "stock_symbol", "sentiment", "event_time"
    )


def symbol_list(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The sorted distinct symbols of the whole stored history."""
    return kpis.symbol_list(news_at(spark, data_dir, as_of))


def latest_headlines(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: the 20 newest headlines of the last 7 days."""
    return kpis.latest_headlines(news_at(spark, data_dir, as_of), as_of)


def top_sources(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: the five most frequent sources of the last 7 days."""
    return kpis.top_sources(news_at(spark, data_dir, as_of), as_of)


def daily_volume(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol and UTC day of the last 7 days: headlines, zero-filled."""
    return series.daily_volume(news_at(spark, data_dir, as_of), as_of)


def volume_matrix(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Daily headline counts of the last 7 days, one column per symbol."""
    return series.volume_matrix(series.daily_volume(news_at(spark, data_dir, as_of), as_of))


def hourly_volume(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol and clock hour of the last 7 days: headlines, zero-filled."""
    return series.hourly_volume(news_at(spark, data_dir, as_of), as_of)


def hourly_sentiment(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: sentiment counts on the 25-hour grid ending at ``as_of``."""
    return series.hourly_sentiment(news_at(spark, data_dir, as_of), as_of)


def hourly_baseline(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: the mean hourly headline count of the last 7 days."""
    return series.hourly_baseline(news_at(spark, data_dir, as_of), as_of)


def alert_board(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: volume-spike and sentiment-shift alerts with their figures."""
    return alerts.alert_board(news_at(spark, data_dir, as_of), as_of).select(*BOARD_COLUMNS)


def alert_backtest(
    spark: SparkSession, data_dir: str, first: datetime = BACKTEST_FROM, last: datetime = BACKTEST_TO
) -> DataFrame:
    """The alerts that would have fired at every full hour from ``first`` to ``last``, with what was known then."""
    use_utc(spark)
    return alerts.alert_history(with_times(read_table(spark, data_dir, "scored_news")), first, last).select("as_of", *BOARD_COLUMNS)


def volume_spikes(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: whether the last observed hour exceeds twice the hourly mean."""
    return alerts.volume_spikes(news_at(spark, data_dir, as_of), as_of)


def positive_ratio(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: positive ratio in the last hour and the hour before."""
    return alerts.positive_ratio(news_at(spark, data_dir, as_of), as_of)


def sentiment_shifts(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: whether the positive ratio moved by more than 0.5."""
    return alerts.sentiment_shifts(news_at(spark, data_dir, as_of), as_of)


def alert_messages(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """One alert line per firing volume spike or sentiment shift."""
    return alerts.alert_messages(alerts.alert_board(news_at(spark, data_dir, as_of), as_of))


def source_sentiment_mix(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per news source: rows and sentiment shares over the last 7 days."""
    return kpis.source_sentiment_mix(news_at(spark, data_dir, as_of), as_of).select(
        "source", "rows", "positive_share", "neutral_share", "negative_share"
    )


def trending_terms(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per symbol: the five headline terms that stand out most in the last 24 hours against the days before."""
    return trends.trending_terms(news_at(spark, data_dir, as_of), as_of)
