"""Re-sent copies: removal, inflation and distinct-article counts.

The collector re-sends each article on every cycle, so one article
(symbol, url, headline, published_at as stored text, null equal to null)
can fill a large share of the table. Every operator here groups on the
article key with partial aggregation: a map task forwards one row per
article it saw, however many copies it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE_KEY = ("stock_symbol", "url", "headline", "published_at")


def first_copies(news: DataFrame, key: tuple[str, ...] = ARTICLE_KEY, copies: str | None = None) -> DataFrame:
    """One row per article: the copy stored first (earliest ingestion time,
    ties to the smaller row_id), with all of its columns.

    ``copies`` names an optional column counting the article's rows.
    Needs ``ingestion_ts`` (see ``operators.news.with_times``). Every
    column of ``news`` travels through the shuffle, so select the ones the
    result needs first.
    """
    rest = [c for c in news.columns if c not in key and c not in ("ingestion_ts", "row_id")]
    aggs = [F.min(F.struct("ingestion_ts", "row_id", *rest)).alias("_first")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    grouped = news.groupBy(*key).agg(*aggs)
    cols = [F.col("_first.row_id").alias("row_id"), *key, F.col("_first.ingestion_ts").alias("ingestion_ts")]
    cols += [F.col(f"_first.{c}").alias(c) for c in rest]
    if copies:
        cols.append(copies)
    return grouped.select(*cols)


def last_copies(news: DataFrame, key: tuple[str, ...] = ARTICLE_KEY) -> DataFrame:
    """One row per article: the copy with the greatest row_id, columns unchanged."""
    rest = [c for c in news.columns if c != "row_id"]
    grouped = news.groupBy(*[F.col(k).alias(f"_k_{k}") for k in key]).agg(
        F.max(F.struct("row_id", *rest)).alias("_last")
    )
    return grouped.select(*[F.col(f"_last.{c}").alias(c) for c in news.columns])


def resend_inflation(news: DataFrame) -> DataFrame:
    """Per symbol: stored rows, distinct articles and their ratio."""
    per_article = (
        news.where(F.col("stock_symbol").isNotNull())
        .groupBy(*ARTICLE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_article.groupBy("stock_symbol")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("articles"))
        .select("stock_symbol", "rows", "articles", (F.col("rows") / F.col("articles")).alias("inflation"))
    )


def article_fingerprint() -> F.Column:
    """A 64-bit hash of (url, headline, published_at) that tells null from text."""
    parts = [c for name in ("url", "headline", "published_at") for c in (F.col(name), F.col(name).isNull())]
    return F.xxhash64(*parts)


def approx_distinct_articles(news: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per symbol and UTC event day: estimated distinct articles (HyperLogLog++).

    Each task keeps one fixed-size sketch per group, so the shuffle and
    memory stay flat however many copies an article has.
    """
    return (
        news.where(F.col("stock_symbol").isNotNull())
        .groupBy("stock_symbol", F.to_date("event_time").alias("day"))
        .agg(F.approx_count_distinct(article_fingerprint(), rsd).cast("long").alias("articles_approx"))
    )


def ingestion_lag_quantiles(news: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact row count and approximate median and 95th
    percentile of the delay from publication to ingestion, in seconds.

    ``percentile_approx`` keeps a mergeable sketch per group with rank
    error at most ``n / accuracy``, and returns observed values.
    """
    lag = (F.unix_micros("ingestion_ts") - F.unix_micros("published_ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        news.where(F.col("stock_symbol").isNotNull() & F.col("published_ts").isNotNull())
        .groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("stock_symbol", "n", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"))
    )


def arrival_quality(news: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per symbol: how publication and ingestion times relate.

    ``unparsed`` rows have no usable publication time (they fall back to
    ingestion time), ``late`` rows were stored more than ``late_after_hours``
    after publication, and ``future`` rows claim a publication time after
    their ingestion. These are the rows that move between windows when
    event time is used.
    """
    pub = F.col("published_ts")
    ing = F.col("ingestion_ts")
    late = ing > pub + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return (
        news.where(F.col("stock_symbol").isNotNull())
        .groupBy("stock_symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(pub.isNull()).alias("unparsed"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.count_if(F.coalesce(pub > ing, F.lit(False))).alias("future"),
        )
        .select(
            "stock_symbol",
            "rows",
            "unparsed",
            "late",
            "future",
            ((F.col("unparsed") + F.col("late") + F.col("future")) / F.col("rows")).alias("shifted_share"),
        )
    )
