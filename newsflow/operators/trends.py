"""Headline terms that stand out in the latest news of a symbol."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.classifier import stop_words_remover, tokenizer
from newsflow.operators.dedup import ARTICLE_KEY
from newsflow.operators.news import DAY, WEEK, in_window, trailing, with_symbol

TOP_TERMS = 5


def trending_terms(
    news: DataFrame, as_of: datetime, recent: timedelta = DAY, span: timedelta = WEEK, top: int = TOP_TERMS
) -> DataFrame:
    """Per symbol, the terms whose articles of the ``recent`` time outnumber those of the rest of ``span`` the most.

    An article counts once in each of the two, however often it was sent. Its
    terms are those that the classifier sees: lower-cased words, stop words
    left out. Articles are made distinct before their headlines are split, and
    terms are counted before the shuffle.
    """
    rows = with_symbol(trailing(news, as_of, span)).where(F.col("headline").isNotNull())
    is_recent = in_window(as_of, recent)
    articles = rows.groupBy(*ARTICLE_KEY).agg(F.bool_or(is_recent).alias("recent"), F.bool_or(~is_recent).alias("earlier"))
    words = stop_words_remover(output_col="terms").transform(tokenizer("headline").transform(articles))
    terms = words.select("stock_symbol", "recent", "earlier", F.explode(F.array_distinct("terms")).alias("term")).where("term <> ''")
    counts = terms.groupBy("stock_symbol", "term").agg(F.count_if("recent").alias("recent"), F.count_if("earlier").alias("earlier"))
    lift = F.col("recent") / (F.col("earlier") + 1)
    best = Window.partitionBy("stock_symbol").orderBy(F.desc("lift"), F.desc("recent"), "term")
    ranked = counts.where("recent > 0").withColumn("lift", lift).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("stock_symbol", "rank", "term", "recent", "earlier", "lift")
