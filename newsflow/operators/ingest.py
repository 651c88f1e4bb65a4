"""Collection: validate fetched articles and turn them into news messages.

Rules, checked in this order (the first failure names the reject reason):

1. ``not_on_watchlist`` - the symbol, trimmed of all surrounding whitespace
   and upper-cased, is not an active watchlist symbol;
2. ``no_headline``      - the headline is null or empty (one space passes);
3. ``no_datetime``      - the publication epoch is null or 0;
4. ``outside_lookback`` - its UTC date is before the date of
   ``fetched_at - 24 hours`` or after the date of ``fetched_at``.

The watchlist is a small dimension: it is broadcast after a size check,
so the article scan never shuffles.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.messages import MESSAGE_FIELDS, decode_message, encode_message, is_json_object
from newsflow.functions.text import normalise_symbol
from newsflow.functions.times import epoch_to_iso
from newsflow.sources.sizing import broadcast_if_small

LOOKBACK = timedelta(hours=24)

# Representable epoch seconds (years 0001 to 9999); others cannot be dated.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def on_watchlist(articles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add ``symbol`` (normalised) and ``tracked`` (active watchlist symbol)."""
    active = (
        watchlist.where(F.col("active"))
        .select(F.col("stock_symbol").alias("_w_symbol"))
        .distinct()
        .withColumn("_tracked", F.lit(True))
    )
    tagged = articles.withColumn("symbol", normalise_symbol("stock_symbol"))
    joined = tagged.join(broadcast_if_small(active), F.col("symbol") == F.col("_w_symbol"), "left")
    return joined.withColumn("tracked", F.coalesce(F.col("_tracked"), F.lit(False))).drop("_w_symbol", "_tracked")


def reject_reason(lookback: timedelta = LOOKBACK) -> F.Column:
    """The first collection rule a row fails, or null if it passes."""
    dt = F.col("datetime")
    datable = dt.between(_MIN_EPOCH, _MAX_EPOCH)
    day = F.to_date(F.timestamp_seconds(F.when(datable, dt)))
    lo = F.to_date(F.col("fetched_at") - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS"))
    hi = F.to_date(F.col("fetched_at"))
    in_range = F.coalesce(day.between(lo, hi), F.lit(False))
    return (
        F.when(~F.col("tracked"), F.lit("not_on_watchlist"))
        .when(F.col("headline").isNull() | (F.col("headline") == ""), F.lit("no_headline"))
        .when(dt.isNull() | (dt == 0), F.lit("no_datetime"))
        .when(~in_range, F.lit("outside_lookback"))
    )


def check_articles(articles: DataFrame, watchlist: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Every article row with ``symbol``, ``tracked`` and ``reason`` (null = kept)."""
    return on_watchlist(articles, watchlist).withColumn("reason", reject_reason(lookback))


def to_news(checked: DataFrame) -> DataFrame:
    """Kept rows as the six message fields plus the encoded ``message``."""
    news = checked.where(F.col("reason").isNull()).select(
        F.col("symbol").alias("stock_symbol"),
        "headline",
        "source",
        epoch_to_iso("datetime").alias("published_at"),
        "summary",
        "url",
    )
    return news.withColumn("message", encode_message(*MESSAGE_FIELDS))


def article_rejects(checked: DataFrame) -> DataFrame:
    """Dropped rows with the first rule each one fails."""
    return checked.where(F.col("reason").isNotNull()).select("fetched_at", "stock_symbol", "article_id", "reason")


def from_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Published message text back to the six fields and the message."""
    d = decode_message(F.col(value))
    return messages.select(*[d[f].alias(f) for f in MESSAGE_FIELDS], F.col(value).cast("string").alias("message"))


def decode_topic(topic: DataFrame) -> DataFrame:
    """Every topic row with its six decoded fields and whether scoring accepts it."""
    d = decode_message(F.col("value"))
    valid = is_json_object(F.col("value")) & d["headline"].isNotNull()
    return topic.select(
        "kafka_partition",
        "kafka_offset",
        *[d[f].alias(f) for f in MESSAGE_FIELDS],
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def collection_coverage(checked: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist symbol: fetched rows (by normalised symbol), published
    rows, rows rejected for each content rule, and the last fetch time.

    Articles are aggregated per normalised symbol first, so the join only
    matches one small row per symbol against the watchlist.
    """
    reason = F.col("reason")
    per_symbol = checked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(reason.isNull()).alias("published"),
        F.count_if(F.coalesce(reason == "no_headline", F.lit(False))).alias("no_headline"),
        F.count_if(F.coalesce(reason == "no_datetime", F.lit(False))).alias("no_datetime"),
        F.count_if(F.coalesce(reason == "outside_lookback", F.lit(False))).alias("outside_lookback"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    tracked = watchlist.select("stock_symbol", "company_name", "active")
    joined = tracked.join(per_symbol, tracked["stock_symbol"] == per_symbol["symbol"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "stock_symbol",
        "company_name",
        "active",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("fetched", "published", "no_headline", "no_datetime", "outside_lookback")],
        "last_fetched_at",
    )
