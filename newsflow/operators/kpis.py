"""Per-symbol and global KPIs over a news frame (see ``operators.news``).

Every operator takes the rows visible at the report instant and the
instant itself, and computes all symbols in one plan. Counts use partial
(map-side) aggregation, so a symbol holding a large share of the rows
never sends more than one row per map task through the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.news import DAY, WEEK, in_window, trailing, with_symbol

LABELS = ("positive", "neutral", "negative")


def _label_count(label: str, cond: Column | None = None) -> Column:
    hit = F.col("sentiment") == F.lit(label)
    if cond is not None:
        hit = cond & hit
    return F.count_if(F.coalesce(hit, F.lit(False)))


def symbols(news: DataFrame) -> DataFrame:
    """Distinct non-null symbols over the whole history."""
    return with_symbol(news).select("stock_symbol").distinct()


def symbol_list(news: DataFrame) -> DataFrame:
    """Distinct symbols with their 1-based position in binary string order.

    The numbering is a global order over the distinct symbols: a bounded
    dimension (one row per ticker), never the news rows themselves.
    """
    w = Window.orderBy("stock_symbol")
    return symbols(news).select(
        F.row_number().over(w).cast("int").alias("position"), "stock_symbol"
    )


def headline_total(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Rows in the window, null symbols and repeats included."""
    return trailing(news, as_of, span).agg(F.count(F.lit(1)).alias("n"))


def sentiment_distribution(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Count and share of each non-null sentiment label in the window.

    The share's total is a sum over the grouped rows (one per label, a
    handful), so the window is scanned once.
    """
    win = trailing(news, as_of, span).where(F.col("sentiment").isNotNull())
    counts = win.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("sentiment", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def symbol_totals(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Window row count per symbol; symbols seen only earlier get 0."""
    return with_symbol(news).groupBy("stock_symbol").agg(
        F.count_if(in_window(as_of, span)).cast("long").alias("n")
    )


def _share_counts(news: DataFrame, as_of: datetime, span: timedelta) -> DataFrame:
    inw = F.coalesce(in_window(as_of, span), F.lit(False))
    counts = with_symbol(news).groupBy("stock_symbol").agg(
        F.count_if(inw).cast("long").alias("total"),
        *[_label_count(lbl, inw).cast("long").alias(lbl) for lbl in LABELS],
    )
    return counts.select(
        "stock_symbol",
        "total",
        *LABELS,
        *[(F.try_divide(F.col(lbl), F.col("total")) * 100).alias(f"{lbl}_pct") for lbl in LABELS],
    )


def sentiment_shares(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Per symbol: window total, exact-label counts and percentages.

    A percentage is ``count / total * 100``, null when the total is 0.
    """
    return _share_counts(news, as_of, span)


def latest_headline(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Newest window row per symbol; ties go to the greater row_id."""
    newest = (
        with_symbol(trailing(news, as_of, span))
        .groupBy("stock_symbol")
        .agg(F.max(F.struct("event_time", "row_id", "headline", "sentiment")).alias("m"))
    )
    return newest.select("stock_symbol", "m.row_id", "m.event_time", "m.headline", "m.sentiment")


def symbol_overview(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """Per symbol: window total, sentiment mix and the newest headline.

    Counts run over the whole history in one hash aggregation; the newest
    row is picked from the window rows only and joined on the symbol, so
    the sort-based pick never touches older rows.
    """
    newest = latest_headline(news, as_of, span).select(
        "stock_symbol",
        F.col("headline").alias("latest_headline"),
        F.col("sentiment").alias("latest_sentiment"),
    )
    return _share_counts(news, as_of, span).join(newest, "stock_symbol", "left")


def most_mentioned(news: DataFrame, as_of: datetime, span: timedelta = DAY) -> DataFrame:
    """The symbol with most window rows; ties to the smaller symbol. No row if empty."""
    return (
        with_symbol(trailing(news, as_of, span))
        .groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("stock_symbol"))
        .limit(1)
    )


def latest_headlines(
    news: DataFrame, as_of: datetime, span: timedelta = WEEK, k: int = 20
) -> DataFrame:
    """The ``k`` newest window rows per symbol, newest first.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per symbol in
    each map task before the shuffle, so a hot symbol stays cheap.
    """
    w = Window.partitionBy("stock_symbol").orderBy(F.desc("event_time"), F.desc("row_id"))
    return (
        with_symbol(trailing(news, as_of, span))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "stock_symbol", "rank", "row_id", "event_time", "headline", "sentiment", "source", "url", "summary"
        )
    )


def top_sources(news: DataFrame, as_of: datetime, span: timedelta = WEEK, k: int = 5) -> DataFrame:
    """The ``k`` most frequent sources per symbol; ties to the smaller source."""
    counts = (
        with_symbol(trailing(news, as_of, span))
        .where(F.col("source").isNotNull())
        .groupBy("stock_symbol", "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("stock_symbol").orderBy(F.desc("n"), F.asc("source"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("stock_symbol", "rank", "source", "n")
    )


def source_sentiment_mix(news: DataFrame, as_of: datetime, span: timedelta = WEEK) -> DataFrame:
    """Per news source: window rows and the share of each exact label.

    Shares are over all the source's window rows (null or unknown labels
    included), so outlets whose tone differs from the rest stand out.
    """
    win = trailing(news, as_of, span).where(F.col("source").isNotNull())
    counts = win.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("stock_symbol").alias("symbols_approx"),
        *[_label_count(lbl).alias(lbl) for lbl in LABELS],
    )
    return counts.select(
        "source",
        "rows",
        "symbols_approx",
        *[(F.col(lbl) / F.col("rows")).alias(f"{lbl}_share") for lbl in LABELS],
    )


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in no set order, for a quick look."""
    out = df.select(*columns) if columns else df
    return out.limit(n)
