"""Jobs over the whole stored history: copies, lags and the typed table."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.operators import dedup, kpis, stories
from newsflow.operators.news import visible_at, with_times
from newsflow.plans import REPORT_AS_OF
from newsflow.session import child_dirs, run_dir, use_utc
from newsflow.sources import scored_store
from newsflow.sources.parts import MergeCounts, PartTable
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table
from newsflow.functions.times import parse_ingestion, parse_utc, ts_literal

# Pieces of one publication date in the table of articles; a larger table takes more.
ARTICLE_SPLITS = 4
ARTICLE_TABLE_SCHEMA = T.StructType([*SCORED_TEXT_SCHEMA.fields, T.StructField("part", T.StringType())])
DAILY_MERGE_SCHEMA = (
    "ingest_date date, arrived long, inserted long, replaced long, articles_after long, parts_total long, parts_rewritten long"
)


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return with_times(read_table(spark, data_dir, "scored_news"))


def dedup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article: its first stored copy and the number of copies."""
    rows = _news(spark, data_dir).select(
        "row_id", *dedup.ARTICLE_KEY, "ingestion_ts", "sentiment", "ingestion_timestamp"
    )
    first = dedup.first_copies(rows, copies="copies")
    return first.select(
        "row_id", "stock_symbol", "url", "headline", "published_at", "sentiment", "ingestion_timestamp", "copies"
    )


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored rows against distinct articles."""
    return dedup.resend_inflation(read_table(spark, data_dir, "scored_news"))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: approximate distinct articles."""
    return dedup.approx_distinct_articles(_news(spark, data_dir))


def ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: approximate median and 95th percentile ingestion lag."""
    return dedup.ingestion_lag_quantiles(_news(spark, data_dir))


def arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows with unusable, late (over 24 hours) or future publication times."""
    return dedup.arrival_quality(_news(spark, data_dir))


def dedup_symbol_overview(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The 24-hour per-symbol overview counting each article once."""
    visible = visible_at(_news(spark, data_dir), as_of).select(
        "row_id", *dedup.ARTICLE_KEY, "ingestion_ts", "sentiment", "event_time"
    )
    once = dedup.first_copies(visible)
    return kpis.sentiment_shares(once, as_of)


def scored_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored text news as the typed, date-partitioned table and
    read it back."""
    use_utc(spark)
    target = run_dir(spark, "scored_table")
    scored_store.ensure_scored_table(spark, target)
    scored_store.append_scored(scored_store.to_scored_rows(read_table(spark, data_dir, "scored_news")), target)
    return scored_store.read_scored_table(spark, target)


def scored_table_merge(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Upsert the news into a table keyed by article.

    The rows stored by ``as_of`` are merged first, then the whole table,
    which replays those rows: later copies replace earlier ones and the
    replay leaves them unchanged.
    """
    use_utc(spark)
    target = run_dir(spark, "scored_merge")
    rows = read_table(spark, data_dir, "scored_news")
    early = rows.where(F.to_timestamp("ingestion_timestamp") <= ts_literal(as_of))
    scored_store.merge_by_article(spark, target, early)
    return scored_store.merge_by_article(spark, target, rows)


def news_catalog_table(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, name: str | None = None
) -> DataFrame:
    """Keep the news as a named table: rows of each date after the arrivals up to ``as_of``, and after the later ones.

    Without a ``name``, the table gets one of its own.
    """
    use_utc(spark)
    name, base = name or f"scored_news_{uuid.uuid4().hex}", run_dir(spark, "named_table")
    rows = scored_store.to_scored_rows(read_table(spark, data_dir, "scored_news"))
    early = F.col("ingestion_timestamp") <= ts_literal(as_of)
    scored_store.ensure_named_table(spark, name, f"{base}/table")
    scored_store.append_named(rows.where(early), name)
    # Counted now, since the table goes on to grow.
    spark.table(name).groupBy("event_date").agg(F.count("*").alias("rows_first")).write.parquet(f"{base}/first")
    scored_store.ensure_named_table(spark, name, f"{base}/table")
    scored_store.append_named(rows.where(~early), name)
    total = spark.table(name).groupBy("event_date").agg(F.count("*").alias("rows_total"))
    first = spark.read.schema("event_date date, rows_first long").parquet(f"{base}/first")
    return total.join(first, "event_date", "left").select("event_date", F.coalesce("rows_first", F.lit(0)).cast("long").alias("rows_first"), "rows_total")


def article_part(splits: int = ARTICLE_SPLITS) -> Column:
    """The part of the article table that a row belongs to: its publication date, in several pieces.

    A day's arrivals were mostly published in the days before, so they touch few parts.
    """
    date = F.coalesce(F.to_date(parse_utc("published_at")).cast("string"), F.lit("undated"))
    return F.concat_ws("_", date, F.pmod(F.xxhash64(*dedup.ARTICLE_KEY), F.lit(splits)))


def merge_articles(table: PartTable, arrivals: DataFrame) -> MergeCounts:
    """Merge stored rows into a table of articles: of each article the copy with the greatest row_id."""
    return table.merge(dedup.last_copies(arrivals).withColumn("part", article_part()), dedup.ARTICLE_KEY)


def merge_daily_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the news day by day, as it was stored, into a table of articles; one row of figures a day."""
    use_utc(spark)
    base = run_dir(spark, "daily_merge")
    table = PartTable(spark, f"{base}/articles", ARTICLE_TABLE_SCHEMA, "part")
    # Each day's arrivals are landed apart, so that a merge reads no others.
    landed = read_table(spark, data_dir, "scored_news").withColumn("ingest_date", F.to_date(parse_ingestion("ingestion_timestamp")))
    landed.hint("rebalance", F.col("ingest_date")).write.partitionBy("ingest_date").parquet(f"{base}/landed")
    figures = []
    for folder in child_dirs(spark, f"{base}/landed"):
        arrivals = spark.read.schema(SCORED_TEXT_SCHEMA).parquet(f"{base}/landed/{folder}")
        day = date.fromisoformat(folder.partition("=")[2])
        figures.append((day, arrivals.count(), *merge_articles(table, arrivals)))
    return spark.createDataFrame(figures, DAILY_MERGE_SCHEMA)


def story_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories that several outlets carried, with the outlets in the order in which they published."""
    return stories.story_spread(_news(spark, data_dir))


def preview_stored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the stored news, as a quick check that scoring has written to it."""
    return kpis.preview(read_table(spark, data_dir, "scored_news"))
