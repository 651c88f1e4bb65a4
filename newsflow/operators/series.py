"""Time series: counts per symbol and UTC hour or day, zero-filled.

Gap filling never joins against a calendar. Each bucket that has rows also
makes the empty ones up to the symbol's next bucket, a stretch at a time, so
that one far-off date costs rows but no large array.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.times import floor_hour, hour_of, ts_literal
from newsflow.operators.kpis import LABELS
from newsflow.operators.news import DAY, WEEK, in_window, trailing, with_symbol



def one_hour() -> Column:
    """A one-hour step for ``sequence``."""
    return F.expr("INTERVAL 1 HOUR")


def stretch() -> Column:
    """The longest part of a gap that is made as one array."""
    return F.expr("INTERVAL 1000 DAY")


def one_day() -> Column:
    """A one-day step for ``sequence``."""
    return F.expr("INTERVAL 1 DAY")


def fill_gaps(
    counts: DataFrame,
    keys: list[str],
    bucket: str,
    values: list[str],
    step: Column,
    lo: Column | None = None,
    hi: Column | None = None,
) -> DataFrame:
    """Align ``counts`` to a regular grid of ``bucket`` with 0 in the gaps.

    With ``lo``/``hi`` the grid is fixed and buckets outside it drop out;
    otherwise each key's grid runs from its first to its last bucket, and
    the totals are kept.
    """
    own = F.col(bucket)
    inside = counts if lo is None else counts.where(own.between(lo, hi))
    in_order = Window.partitionBy(*keys).orderBy(bucket)
    before, after = F.lag(bucket).over(in_order), F.lead(bucket).over(in_order)
    ranged = inside.select(
        *keys,
        *values,
        own.alias("_own"),
        (own if lo is None else F.when(before.isNull(), lo).otherwise(own)).alias("_from"),
        F.coalesce(after - step, own if hi is None else hi).alias("_to"),
    )
    stretches = ranged.withColumn("_from", F.explode(F.sequence("_from", "_to", stretch())))
    grid = stretches.withColumn(bucket, F.explode(F.sequence("_from", F.least("_to", F.col("_from") + stretch() - step), step)))
    return grid.select(
        *keys, bucket, *[F.when(own == F.col("_own"), F.col(v)).otherwise(0).cast("long").alias(v) for v in values]
    )


def daily_volume(news: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """Non-null headlines per symbol and UTC day, zero-filled between the
    symbol's first and last day in the window."""
    counts = (
        with_symbol(trailing(news, as_of, span))
        .groupBy("stock_symbol", F.to_date("event_time").alias("day"))
        .agg(F.count("headline").alias("n"))
    )
    return fill_gaps(counts, ["stock_symbol"], "day", ["n"], one_day())


def hourly_volume(news: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """Non-null headlines per symbol and clock hour, zero-filled between the
    symbol's first and last hour in the window."""
    counts = (
        with_symbol(trailing(news, as_of, span))
        .groupBy("stock_symbol", floor_hour("event_time").alias("hour"))
        .agg(F.count("headline").alias("n"))
    )
    return fill_gaps(counts, ["stock_symbol"], "hour", ["n"], one_hour())


def volume_matrix(daily: DataFrame) -> DataFrame:
    """Daily counts with one column ``n_<symbol>`` per symbol, 0 where a symbol has none.

    The column set is the distinct symbol list, a bounded dimension; Spark
    allows up to ``spark.sql.pivotMaxValues`` (10,000 by default) columns.
    For more symbols, use the long form from ``daily_volume``.
    """
    named = daily.withColumn("stock_symbol", F.concat(F.lit("n_"), "stock_symbol"))
    return named.groupBy("day").pivot("stock_symbol").agg(F.sum("n")).na.fill(0).orderBy("day")


def hourly_sentiment(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Per symbol, positive/neutral/negative counts on the full hourly grid
    from the hour holding ``as_of - span`` to the hour holding ``as_of``.

    Only symbols with a row on the grid get a series; later (future-dated)
    hours are left out.
    """
    lo = hour_of(as_of - span)
    hi = hour_of(as_of)
    rows = with_symbol(trailing(news, as_of, span)).withColumn("hour", floor_hour("event_time"))
    counts = (
        rows.where(F.col("hour") <= ts_literal(hi))
        .groupBy("stock_symbol", "hour")
        .agg(*[F.count_if(F.coalesce(F.col("sentiment") == lbl, F.lit(False))).alias(lbl) for lbl in LABELS])
    )
    return fill_gaps(counts, ["stock_symbol"], "hour", list(LABELS), one_hour(), ts_literal(lo), ts_literal(hi))


def hourly_baseline(news: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """Mean hourly headline count per symbol over the window, counting the
    empty hours between its first and last hour; 0.0 without rows.

    Needs no grid: the mean is the count over the hour span.
    """
    inw = F.coalesce(in_window(as_of, span), F.lit(False))
    hour = floor_hour("event_time")
    agg = with_symbol(news).groupBy("stock_symbol").agg(
        F.count(F.when(inw, F.col("headline"))).alias("headlines"),
        F.min(F.when(inw, hour)).alias("_lo"),
        F.max(F.when(inw, hour)).alias("_hi"),
    )
    hours = F.coalesce(F.timestamp_diff("HOUR", F.col("_lo"), F.col("_hi")) + 1, F.lit(0)).cast("long")
    return agg.select(
        "stock_symbol",
        "headlines",
        hours.alias("hours"),
        F.when(hours > 0, F.col("headlines") / hours).otherwise(F.lit(0.0)).alias("avg_hourly"),
    )
