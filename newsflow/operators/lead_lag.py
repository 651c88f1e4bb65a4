"""Which leads the other: the tone of the news or that of the forum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import clean_comment
from newsflow.functions.times import from_epoch
from newsflow.operators.lexicon import lexicon_scores
from newsflow.operators.news import with_symbol

MAX_LAG = 3

# Pairs below which, and variation below which, a correlation says nothing.
LEAST_PAIRS, LEAST_RANGE = 3, 1e-9


def news_tone(news: DataFrame) -> DataFrame:
    """Per symbol and UTC day: positive less negative rows, as a share of the labelled ones."""
    label = F.col("sentiment")
    labelled = with_symbol(news).where(label.isin("positive", "neutral", "negative"))
    share = F.avg(F.when(label == "positive", 1.0).when(label == "negative", -1.0).otherwise(0.0))
    return labelled.groupBy("stock_symbol", F.to_date("event_time").alias("day")).agg(share.alias("tone"))


def forum_tone(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per symbol and UTC day: the mean lexicon score of comments; a repeated text is scored once a day."""
    texts = (
        with_symbol(comments)
        .where(F.col("comment_body").isNotNull())
        .groupBy("stock_symbol", F.to_date(from_epoch("timestamp_utc")).alias("day"), clean_comment("comment_body").alias("cleaned"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("day IS NOT NULL")
    )
    scored = lexicon_scores(texts, ["stock_symbol", "day", "cleaned"], "cleaned", lexicon, carry=["n"])
    return scored.groupBy("stock_symbol", "day").agg((F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("tone"))


def lead_lag(news: DataFrame, forum: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Per symbol and lag in days, the correlation of the news tone with the forum tone so much later.

    Both series have one row per symbol and day, so the join that shifts one
    against the other is small whatever the number of articles and comments.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    shifted = news.select("stock_symbol", F.col("tone").alias("news"), "day", lags)
    shifted = shifted.withColumn("day", F.date_add("day", F.col("lag")))
    pairs = shifted.join(forum.select("stock_symbol", "day", F.col("tone").alias("forum")), ["stock_symbol", "day"])
    telling = F.count(F.lit(1)) >= LEAST_PAIRS
    for side in ("news", "forum"):
        telling &= F.max(side) - F.min(side) >= LEAST_RANGE
    # F.corr fails where one side never varies.
    correlation = F.try_divide(F.covar_pop("news", "forum"), F.stddev_pop("news") * F.stddev_pop("forum"))
    return pairs.groupBy("stock_symbol", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(telling, correlation).alias("correlation")
    )
