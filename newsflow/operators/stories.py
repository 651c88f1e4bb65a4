"""Stories that several outlets carried, and who published first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.news import DAY, with_symbol


def story_spread(news: DataFrame, pause: timedelta = DAY) -> DataFrame:
    """One row per story with at least two sources, in the order in which they published.

    Rows of one symbol and headline are one story until more than ``pause``
    passes without another. Repeated rows are dropped first: a headline that is
    sent again and again costs one row per source and publication time.
    """
    told = with_symbol(news).where(F.col("source").isNotNull() & F.col("published_ts").isNotNull() & F.col("headline").rlike("[^ ]"))
    told = told.select("stock_symbol", "headline", "source", F.col("published_ts").alias("at")).distinct()
    in_order = Window.partitionBy("stock_symbol", "headline").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) > F.lit(pause), F.lit(True))
    numbered = told.withColumn("begins", begins.cast("int")).withColumn("story", F.sum("begins").over(in_order))
    by_source = numbered.groupBy("stock_symbol", "headline", "story", "source").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    stories = by_source.groupBy("stock_symbol", "headline", "story").agg(
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
        F.sort_array(F.collect_list(F.struct("first", "source"))).alias("told"),
    )
    return stories.where(F.size("told") > 1).select(
        "stock_symbol", "headline", "first_published", "last_published", F.col("told.source").alias("sources")
    )
