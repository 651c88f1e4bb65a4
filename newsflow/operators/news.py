"""The typed view of the scored news table, and the time filters on it.

Analytics operators take a *news frame*: the scored table's columns plus
``published_ts``, ``ingestion_ts`` and ``event_time`` (publication time,
else ingestion time). ``with_times`` derives them from the stored text
table; the typed table written by ``newsflow.sources.scored_store`` already
carries them, plus the ``event_date`` partition column that ``trailing``
uses to prune whole days from the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.times import event_time, parse_ingestion, parse_utc, ts_literal

DAY = timedelta(hours=24)
WEEK = timedelta(days=7)
HOUR = timedelta(hours=1)


def with_times(df: DataFrame) -> DataFrame:
    """Add ``published_ts``, ``ingestion_ts`` and ``event_time`` columns."""
    types = dict(df.dtypes)
    pub = F.col("published_at")
    if types.get("published_at") == "string":
        pub = parse_utc(pub)
    ing = F.col("ingestion_timestamp")
    if types.get("ingestion_timestamp") == "string":
        ing = parse_ingestion(ing)
    out = df.withColumn("published_ts", pub).withColumn("ingestion_ts", ing)
    if "event_time" not in types:
        out = out.withColumn("event_time", event_time("published_ts", "ingestion_ts"))
    return out


def visible_at(news: DataFrame, as_of: datetime) -> DataFrame:
    """Rows already stored at ``as_of``: replays a past instant exactly."""
    return news.where(F.col("ingestion_ts") <= ts_literal(as_of))


def in_window(as_of: datetime, span: timedelta) -> F.Column:
    """Event time at or after ``as_of - span``; there is no upper bound."""
    return F.col("event_time") >= ts_literal(as_of - span)


def trailing(news: DataFrame, as_of: datetime, span: timedelta) -> DataFrame:
    """Rows of the trailing window, future-dated rows included.

    On the date-partitioned table the implied ``event_date`` bound prunes
    partitions; Spark cannot derive it from the time predicate alone.
    """
    out = news.where(in_window(as_of, span))
    if "event_date" in news.columns:
        out = out.where(F.col("event_date") >= F.lit((as_of - span).date()))
    return out


def for_symbol(news: DataFrame, symbol: str | None) -> DataFrame:
    """Rows of one symbol, or all rows when ``symbol`` is None."""
    return news if symbol is None else news.where(F.col("stock_symbol") == F.lit(symbol))


def with_symbol(news: DataFrame) -> DataFrame:
    """Rows whose symbol is known; grouped operators never form a null group."""
    return news.where(F.col("stock_symbol").isNotNull())


def tag_periods(news: DataFrame, as_of: datetime, span: timedelta = HOUR) -> DataFrame:
    """Label rows ``last`` (within ``span`` of ``as_of``) or ``prev`` (the span before)."""
    t = F.col("event_time")
    last_lo = ts_literal(as_of - span)
    prev_lo = ts_literal(as_of - 2 * span)
    return news.withColumn("period", F.when(t >= last_lo, "last").when(t >= prev_lo, "prev"))


def select_present(df: DataFrame, names: list[str]) -> DataFrame:
    """Project whichever of ``names`` exist, in list order."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])
