"""Volume-spike and sentiment-shift alerts, for all symbols at once.

Both alerts come out of a two-level aggregation: first per (symbol,
clock hour), then per symbol. Rows outside the 7-day window fall into a
null hour so that symbols without recent news still get a (quiet) row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.formatting import format_metric
from newsflow.functions.times import floor_hour, ts_literal
from newsflow.operators.news import HOUR, WEEK, in_window, with_symbol

SPIKE_FACTOR = 2.0
SHIFT_THRESHOLD = 0.5


def _flag(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _hourly_facts(news: DataFrame, as_of: datetime, span: timedelta, period: timedelta) -> DataFrame:
    t = F.col("event_time")
    last = t >= ts_literal(as_of - period)
    prev = (t >= ts_literal(as_of - 2 * period)) & (t < ts_literal(as_of - period))
    pos = F.col("sentiment") == "positive"
    neg = F.col("sentiment") == "negative"
    inw = F.coalesce(in_window(as_of, span), F.lit(False))
    return (
        with_symbol(news)
        .groupBy("stock_symbol", F.when(inw, floor_hour("event_time")).alias("hour"))
        .agg(
            F.count(F.when(inw, F.col("headline"))).alias("n"),
            _flag(last).alias("last_rows"),
            _flag(last & pos).alias("last_pos"),
            _flag(last & neg).alias("last_neg"),
            _flag(prev).alias("prev_rows"),
            _flag(prev & pos).alias("prev_pos"),
            _flag(prev & neg).alias("prev_neg"),
        )
    )


def alert_board(
    news: DataFrame,
    as_of: datetime,
    span: timedelta = WEEK,
    period: timedelta = HOUR,
    factor: float = SPIKE_FACTOR,
    threshold: float = SHIFT_THRESHOLD,
) -> DataFrame:
    """Per symbol: both alerts and the figures behind them.

    Spike: ``last_count`` is the count of the last hour holding window
    rows (even if days old); the mean spans first to last hour, empty
    hours included; fires when ``avg > 0`` and ``last_count > factor * avg``.
    Shift: positive share of positive-or-negative rows in the last
    ``period`` (0.0 without either) against the one before (null without
    either); fires when both periods hold rows and they differ by more
    than ``threshold``.
    """
    return judge_hours(_hourly_facts(news, as_of, span, period), factor, threshold)


def judge_hours(
    facts: DataFrame, factor: float = SPIKE_FACTOR, threshold: float = SHIFT_THRESHOLD, keys: tuple[str, ...] = ("stock_symbol",)
) -> DataFrame:
    """Both alerts from counts by hour: one row per ``keys``.

    A row of ``facts`` holds an hour's headlines (n), and its rows, positive and
    negative ones in the last period and in the one before. Rows without an
    hour lie outside the window and count for the periods alone.
    """
    has_hour = F.col("hour").isNotNull()
    per_symbol = facts.groupBy(*keys).agg(
        F.sum(F.when(has_hour, F.col("n"))).alias("_sum"),
        F.min("hour").alias("_first"),
        F.max("hour").alias("last_hour"),
        F.max_by(F.col("n"), F.col("hour")).alias("_last_n"),
        *[F.sum(c).alias(c) for c in ("last_rows", "last_pos", "last_neg", "prev_rows", "prev_pos", "prev_neg")],
    )
    hours = F.timestamp_diff("HOUR", F.col("_first"), F.col("last_hour")) + 1
    avg = F.coalesce(F.col("_sum") / hours, F.lit(0.0))
    last_count = F.coalesce(F.col("_last_n"), F.lit(0)).cast("long")
    last_pn = F.col("last_pos") + F.col("last_neg")
    prev_pn = F.col("prev_pos") + F.col("prev_neg")
    last_ratio = F.when(last_pn > 0, F.col("last_pos") / last_pn).otherwise(F.lit(0.0))
    prev_ratio = F.try_divide(F.col("prev_pos"), prev_pn).cast("double")
    out = per_symbol.select(
        *keys,
        "last_hour",
        last_count.alias("last_count"),
        avg.alias("avg_hourly"),
        F.col("last_rows").cast("long").alias("last_rows"),
        F.col("prev_rows").cast("long").alias("prev_rows"),
        prev_ratio.alias("prev_ratio"),
        last_ratio.alias("last_ratio"),
    )
    spike = (F.col("avg_hourly") > 0) & (F.col("last_count") > factor * F.col("avg_hourly"))
    shift = (
        (F.col("last_rows") > 0)
        & (F.col("prev_rows") > 0)
        & F.col("prev_ratio").isNotNull()
        & (F.abs(F.col("last_ratio") - F.col("prev_ratio")) > threshold)
    )
    return out.withColumn("is_spike", F.coalesce(spike, F.lit(False))).withColumn(
        "is_shift", F.coalesce(shift, F.lit(False))
    )


def hour_counts(news: DataFrame, *more: Column) -> DataFrame:
    """Headlines, rows, positive and negative rows by symbol and clock hour, and by ``more``."""
    return (
        with_symbol(news)
        .groupBy("stock_symbol", floor_hour("event_time").alias("hour"), *more)
        .agg(
            F.count("headline").alias("n"),
            F.count(F.lit(1)).alias("rows"),
            _flag(F.col("sentiment") == "positive").alias("pos"),
            _flag(F.col("sentiment") == "negative").alias("neg"),
        )
    )


def in_periods(counts: DataFrame, last: Column, prev: Column) -> DataFrame:
    """Counts by hour with those of the last period and of the one before apart, as ``judge_hours`` takes them."""
    periods = {f"{name}_{c}": F.when(within, F.col(c)).otherwise(0) for name, within in (("last", last), ("prev", prev)) for c in ("rows", "pos", "neg")}
    return counts.withColumns(periods)


def alert_history(
    news: DataFrame,
    first: datetime,
    last: datetime,
    span: timedelta = WEEK,
    factor: float = SPIKE_FACTOR,
    threshold: float = SHIFT_THRESHOLD,
) -> DataFrame:
    """The alerts that ``alert_board`` would have given at every full hour from ``first`` to ``last``.

    ``span`` is a number of whole hours. The news is read once: rows are
    counted by the hour they are about and the first instant that knows them.
    A count is in force from there until the hour's next late arrival, or until
    the hour leaves the window, and only these counts are laid out over the
    instants. Quiet pairs of instant and symbol give no row.
    """
    known = F.greatest(floor_hour(F.col("ingestion_ts") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")), ts_literal(first))
    leaves = F.least(F.col("hour") + F.lit(span), ts_literal(last))
    arrivals = hour_counts(news.where(F.col("ingestion_ts") <= ts_literal(last)), known.alias("known")).where(F.col("known") <= leaves)
    by_hour = Window.partitionBy("stock_symbol", "hour").orderBy("known")
    sums = {c: F.sum(c).over(by_hour) for c in ("n", "rows", "pos", "neg")}
    until = F.least(leaves, F.lead("known").over(by_hour) - F.lit(HOUR))
    instants = F.explode(F.sequence("known", "until", F.lit(HOUR))).alias("as_of")
    held = arrivals.withColumns({**sums, "until": until}).select("stock_symbol", "hour", *sums, instants)
    age = F.timestamp_diff("HOUR", F.col("hour"), F.col("as_of"))
    board = judge_hours(in_periods(held, age <= 1, age == 2), factor, threshold, ("as_of", "stock_symbol"))
    return board.where("is_spike OR is_shift")


def volume_spikes(news: DataFrame, as_of: datetime, span: timedelta = WEEK, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Per symbol: last observed hour, its count, the hourly mean and the flag."""
    return alert_board(news, as_of, span=span, factor=factor).select(
        "stock_symbol", "last_hour", "last_count", "avg_hourly", "is_spike"
    )


def positive_ratio(news: DataFrame, as_of: datetime, period: timedelta = HOUR) -> DataFrame:
    """Per symbol: rows and positive ratio of the last period and the one before."""
    return alert_board(news, as_of, period=period).select(
        "stock_symbol", "prev_rows", "last_rows", "prev_ratio", "last_ratio"
    )


def sentiment_shifts(
    news: DataFrame, as_of: datetime, period: timedelta = HOUR, threshold: float = SHIFT_THRESHOLD
) -> DataFrame:
    """Per symbol: both ratios and whether they moved by more than ``threshold``."""
    return alert_board(news, as_of, period=period, threshold=threshold).select(
        "stock_symbol", "prev_ratio", "last_ratio", "is_shift"
    )


def spike_message() -> Column:
    """The volume-spike alert line of an ``alert_board`` row."""
    return F.format_string(
        "Volume spike detected for %s: %d headlines in last hour (avg: %s)",
        F.col("stock_symbol"),
        F.col("last_count"),
        format_metric(F.col("avg_hourly"), 1),
    )


def shift_message() -> Column:
    """The sentiment-shift alert line of an ``alert_board`` row."""
    return F.format_string(
        "Sentiment shift detected for %s: Positive ratio changed from %s to %s",
        F.col("stock_symbol"),
        format_metric(F.col("prev_ratio"), 2),
        format_metric(F.col("last_ratio"), 2),
    )


def alert_lines() -> Column:
    """The firing alert lines of an ``alert_board`` row, as an array."""
    return F.filter(
        F.array(F.when(F.col("is_spike"), spike_message()), F.when(F.col("is_shift"), shift_message())),
        lambda m: m.isNotNull(),
    )


def alert_messages(board: DataFrame) -> DataFrame:
    """One human-readable line per firing alert of an ``alert_board``.

    Both kinds come out of one pass over the board rows.
    """
    firing = F.filter(
        F.array(
            F.when(F.col("is_spike"), F.struct(F.lit("volume_spike").alias("kind"), spike_message().alias("message"))),
            F.when(F.col("is_shift"), F.struct(F.lit("sentiment_shift").alias("kind"), shift_message().alias("message"))),
        ),
        lambda a: a.isNotNull(),
    )
    return board.select("stock_symbol", F.explode(firing).alias("_a")).select(
        F.col("_a.kind").alias("kind"), "stock_symbol", F.col("_a.message").alias("message")
    )
