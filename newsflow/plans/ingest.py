"""Collection and topic-decoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import ingest
from newsflow.session import run_dir, use_utc
from newsflow.sources.tables import ARTICLE_SCHEMA, read_table, table_path


NEWS_TOPIC = "stock_news"


def publish_messages(news: DataFrame, folder: str) -> None:
    """Write one JSON message per row as UTF-8 text lines under ``folder``.

    This is the offline form of the news topic.
    """
    news.selectExpr("message AS value").write.mode("errorifexists").text(folder)


def publish_to_kafka(news: DataFrame, bootstrap_servers: str, topic: str = NEWS_TOPIC) -> None:
    """Send one unkeyed JSON message per row to ``topic``.

    Needs the Kafka connector on the classpath. Every replica acknowledges
    each write, failed sends are retried five times, and the producer waits
    up to 100 ms to batch messages.
    """
    (
        news.selectExpr("CAST(message AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "5")
        .option("kafka.linger.ms", "100")
        .save()
    )


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched articles, read with their fixed schema."""
    return spark.read.schema(ARTICLE_SCHEMA).parquet(table_path(data_dir, "articles"))


def collect_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate fetched articles, publish a message per kept row, and read
    the published messages back as the six fields and the message."""
    use_utc(spark)
    checked = ingest.check_articles(read_articles(spark, data_dir), read_table(spark, data_dir, "watchlist"))
    folder = run_dir(spark, "news_topic")
    publish_messages(ingest.to_news(checked), folder)
    return ingest.from_messages(spark.read.text(folder))


def article_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched articles the collection drops, with the first rule failed."""
    use_utc(spark)
    checked = ingest.check_articles(read_articles(spark, data_dir), read_table(spark, data_dir, "watchlist"))
    return ingest.article_rejects(checked)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded, marked valid when scoring accepts it."""
    return ingest.decode_topic(read_table(spark, data_dir, "news_messages"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist symbol: fetched, published and rejected rows, last fetch."""
    use_utc(spark)
    watchlist = read_table(spark, data_dir, "watchlist")
    checked = ingest.check_articles(read_articles(spark, data_dir), watchlist)
    return ingest.collection_coverage(checked, watchlist)
