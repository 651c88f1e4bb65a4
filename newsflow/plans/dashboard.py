"""The news page as two jobs: the whole refresh, and one symbol's drill-down.

``dashboard_snapshot`` returns one record per symbol holding every KPI,
series, top list and alert of the page, plus the global KPIs. A slim
projection of the 7-day window (a small slice of the history, without the
long summary and link texts) is persisted once and the counting sections
are computed from it; the newest-headlines list, which needs the full
rows, reads the pruned window directly and keeps 20 rows per symbol per
task before its shuffle. Only the symbol list scans the whole history.
Sections are aggregated to one row per symbol before they are joined, so
the joins only ever match small per-symbol rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from newsflow.operators import alerts, kpis, series
from newsflow.operators.news import DAY, WEEK, trailing
from newsflow.plans import REPORT_AS_OF
from newsflow.plans.analytics import news_at


def _nest(df: DataFrame, key: str, order: str, fields: list[str], name: str) -> DataFrame:
    """Gather ``fields`` of each ``key`` into an array sorted by ``order``."""
    return df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(order, *[f for f in fields if f != order]))).alias(name)
    )


SLIM_COLUMNS = ("row_id", "stock_symbol", "headline", "sentiment", "source", "event_time")


def _page_sections(
    recent: DataFrame, window: DataFrame, as_of: datetime, series_span: timedelta
) -> list[DataFrame]:
    board = alerts.alert_board(recent, as_of)
    return [
        kpis.symbol_overview(recent, as_of).withColumnRenamed("total", "headlines_24h"),
        _nest(series.daily_volume(recent, as_of), "stock_symbol", "day", ["day", "n"], "daily_volume"),
        _nest(
            series.hourly_sentiment(recent, as_of, series_span),
            "stock_symbol",
            "hour",
            ["hour", "positive", "neutral", "negative"],
            "hourly_sentiment",
        ),
        _nest(
            kpis.latest_headlines(window, as_of),
            "stock_symbol",
            "rank",
            ["rank", "event_time", "headline", "sentiment", "source", "url", "summary"],
            "latest_headlines",
        ),
        _nest(kpis.top_sources(recent, as_of), "stock_symbol", "rank", ["rank", "source", "n"], "top_sources"),
        board.select(
            "stock_symbol",
            "last_hour",
            "last_count",
            "avg_hourly",
            "is_spike",
            "prev_ratio",
            "last_ratio",
            "is_shift",
            alerts.alert_lines().alias("alerts"),
        ),
    ]


def snapshot(news: DataFrame, as_of: datetime) -> DataFrame:
    """Every section of the news page at ``as_of``, one record per symbol."""
    window = trailing(news, as_of, WEEK)
    recent = window.select(*SLIM_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    page = kpis.symbols(news)
    for section in _page_sections(recent, window, as_of, DAY):
        page = page.join(section, "stock_symbol", "left")
    zero = F.lit(0).cast("long")
    page = page.fillna(0, subset=["headlines_24h", "positive", "neutral", "negative", "last_count"]).fillna(
        False, subset=["is_spike", "is_shift"]
    ).fillna(0.0, subset=["avg_hourly", "last_ratio"])
    page = page.withColumn("alerts", F.coalesce(F.col("alerts"), F.array().cast("array<string>")))
    win = trailing(recent, as_of, DAY)
    total = win.select(F.count(F.lit(1))).scalar()
    leader = (
        kpis.most_mentioned(recent, as_of).select(F.struct("stock_symbol", "n").alias("m")).select(F.first("m")).scalar()
    )
    mix = kpis.sentiment_distribution(recent, as_of).select(
        F.array_sort(F.collect_list(F.struct("sentiment", "n", "share")))
    ).scalar()
    return page.select(
        "*",
        F.coalesce(total, zero).alias("all_headlines_24h"),
        leader.alias("most_mentioned_24h"),
        mix.alias("sentiment_distribution_24h"),
    )


def _cumulative(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("stock_symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative", F.sum("n").over(w))


def drilldown(news: DataFrame, as_of: datetime, symbol: str | Column | None = None, span: timedelta = DAY) -> DataFrame:
    """One symbol's page: its sentiment series over the selected window,
    hourly and cumulative volume, newest headlines of the window, both
    alerts and the top sources of the last 7 days.

    Without ``symbol`` the first symbol in sorted order is shown, as the
    page selects by default.
    """
    if symbol is None:
        symbol = kpis.symbols(news).select(F.min("stock_symbol")).scalar()
    chosen = F.lit(symbol) if isinstance(symbol, str) else symbol
    rows = news.where(F.col("stock_symbol") == chosen)
    volume = _cumulative(series.hourly_volume(rows, as_of, span))
    board = alerts.alert_board(rows, as_of)
    sections = [
        _nest(
            series.hourly_sentiment(rows, as_of, span),
            "stock_symbol",
            "hour",
            ["hour", "positive", "neutral", "negative"],
            "sentiment_series",
        ),
        _nest(volume, "stock_symbol", "hour", ["hour", "n", "cumulative"], "volume_series"),
        _nest(
            kpis.latest_headlines(rows, as_of, span),
            "stock_symbol",
            "rank",
            ["rank", "event_time", "headline", "sentiment", "source", "url", "summary"],
            "latest_headlines",
        ),
        board.select(
            "stock_symbol",
            "last_hour",
            "last_count",
            "avg_hourly",
            "is_spike",
            "prev_ratio",
            "last_ratio",
            "is_shift",
            alerts.alert_lines().alias("alerts"),
        ),
        _nest(kpis.top_sources(rows, as_of), "stock_symbol", "rank", ["rank", "source", "n"], "top_sources"),
    ]
    page = kpis.symbols(rows)
    for section in sections:
        page = page.join(section, "stock_symbol", "left")
    return page


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The whole analytics refresh of the news page at ``as_of``."""
    return snapshot(news_at(spark, data_dir, as_of), as_of)


def symbol_drilldown(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The default symbol's drill-down page over the last 24 hours."""
    return drilldown(news_at(spark, data_dir, as_of), as_of)
