"""Forum comment jobs: lexicon scores per text, per comment and per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import lead_lag, lexicon, reaction
from newsflow.operators.news import with_times
from newsflow.session import use_utc
from newsflow.sources.tables import read_comments_csv, read_table, table_path


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score of each distinct cleaned comment text."""
    return lexicon.distinct_comment_scores(
        read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon")
    )


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with a body: original text, cleaned text and score."""
    return lexicon.score_comments(read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon"))


def load_comments_file(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Add a comments CSV file to the table that the comment jobs read under ``data_dir``."""
    read_comments_csv(spark, path).write.mode("append").parquet(table_path(data_dir, "forum_comments"))
    return read_table(spark, data_dir, "forum_comments")


def comment_sentiment_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: comment count and mean, min and max lexicon score."""
    return lexicon.comment_sentiment_by_symbol(
        read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon")
    )


def news_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: news sentiment beside forum sentiment."""
    by_symbol = lexicon.comment_sentiment_by_symbol(
        read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon")
    )
    return lexicon.news_comment_sentiment(read_table(spark, data_dir, "scored_news"), by_symbol)


def news_forum_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and lag of up to three days, how daily news tone and forum tone correlate."""
    use_utc(spark)
    news = lead_lag.news_tone(with_times(read_table(spark, data_dir, "scored_news")))
    forum = lead_lag.forum_tone(read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon"))
    return lead_lag.lead_lag(news, forum)


def forum_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how much the forum talks, and in what tone, in the day before and the day after each article."""
    use_utc(spark)
    news = with_times(read_table(spark, data_dir, "scored_news"))
    return reaction.forum_reaction(news, read_table(spark, data_dir, "forum_comments"), read_table(spark, data_dir, "lexicon"))
