"""What the forum says in the day before and the day after news of a symbol."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import clean_comment
from newsflow.functions.times import from_epoch
from newsflow.operators.dedup import ARTICLE_KEY
from newsflow.operators.lexicon import lexicon_scores
from newsflow.operators.news import DAY, with_symbol

HOUR_MICROS = 3_600_000_000


def scored_moments(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per symbol and time (microseconds since 1970): comments, and the sum of their lexicon scores."""
    texts = (
        with_symbol(comments)
        .where(F.col("comment_body").isNotNull())
        .select("stock_symbol", F.unix_micros(from_epoch("timestamp_utc")).alias("at"), clean_comment("comment_body").alias("cleaned"))
        .where("at IS NOT NULL")
        .groupBy("stock_symbol", "at", "cleaned")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    scored = lexicon_scores(texts, ["stock_symbol", "at", "cleaned"], "cleaned", lexicon, carry=["n"])
    return scored.groupBy("stock_symbol", "at").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("score")).alias("total"))


def published_until(articles: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (stock_symbol, at, more columns) with ``published``, the symbol's articles up to that time.

    Articles are added up within each hour, and hours within each symbol, so
    no task has to hold all that was ever published or said about one symbol.
    """
    hour = F.floor(F.col("at") / HOUR_MICROS).alias("hour")
    both = points.select("*", hour, F.lit(0).alias("n_articles")).unionByName(
        articles.select("*", hour), allowMissingColumns=True
    )
    earlier_hours = Window.partitionBy("stock_symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("stock_symbol", "hour").agg(F.sum("n_articles").alias("in_hour"))
    hours = hours.select("stock_symbol", "hour", F.coalesce(F.sum("in_hour").over(earlier_hours), F.lit(0)).alias("before_hour"))
    so_far = Window.partitionBy("stock_symbol", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("this_hour", F.sum("n_articles").over(so_far)).where("n_articles = 0").join(hours, ["stock_symbol", "hour"])
    return counted.select(*points.columns, (F.col("before_hour") + F.col("this_hour")).alias("published"))


def forum_reaction(news: DataFrame, comments: DataFrame, lexicon: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Per symbol with a dated article: comments, and their mean score, within ``span`` before and after its articles.

    A comment counts once for every article that it precedes or follows. These
    are not joined one by one: the number of articles published up to three
    points of time (the comment's own, and ``span`` to either side) tells how
    many there are.
    """
    dated = with_symbol(news).where(F.col("published_ts").isNotNull())
    distinct = dated.select(*ARTICLE_KEY, F.unix_micros("published_ts").alias("at")).distinct()
    articles = distinct.groupBy("stock_symbol", "at").agg(F.count(F.lit(1)).alias("n_articles"))
    step = int(span / timedelta(microseconds=1))
    said = scored_moments(comments, lexicon).withColumnRenamed("at", "said")
    points = said.withColumn("side", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("at", F.col("said") + F.col("side") * F.lit(step))
    until = {side: F.sum(F.when(F.col("side") == side, F.col("published"))) for side in (-1, 0, 1)}
    weighed = published_until(articles, points).groupBy("stock_symbol", "said").agg(
        F.first("n").alias("n"),
        F.first("total").alias("total"),
        (until[1] - until[0]).alias("before"),
        (until[0] - until[-1]).alias("after"),
    )
    sides = ("before", "after")
    counts = [F.sum(F.col("n") * F.col(side)).alias(f"comments_{side}") for side in sides]
    totals = [F.sum(F.col("total") * F.col(side)).alias(f"total_{side}") for side in sides]
    found = weighed.groupBy("stock_symbol").agg(*counts, *totals)
    out = articles.groupBy("stock_symbol").agg(F.sum("n_articles").alias("articles")).join(found, "stock_symbol", "left")
    return out.select(
        "stock_symbol",
        "articles",
        *(F.coalesce(f"comments_{side}", F.lit(0)).cast("long").alias(f"comments_{side}") for side in sides),
        *(F.try_divide(f"total_{side}", f"comments_{side}").alias(f"tone_{side}") for side in sides),
    )
