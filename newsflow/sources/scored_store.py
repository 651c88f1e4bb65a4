"""The typed scored news table: date-partitioned Parquet with append and merge.

Readers filter on ``event_time`` together with the ``event_date``
partition column, so a trailing window reads only the days it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from newsflow.functions.times import event_time, parse_ingestion, parse_utc
from newsflow.operators.dedup import ARTICLE_KEY, last_copies
from newsflow.session import child_dirs, path_exists
from newsflow.sources.tables import SCORED_TEXT_SCHEMA

SCORED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("stock_symbol", T.StringType(), True),
        T.StructField("headline", T.StringType(), True),
        T.StructField("sentiment", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)

PARTITION_COLUMN = "event_date"


def to_scored_rows(text_rows: DataFrame) -> DataFrame:
    """Stored text rows to the typed schema: UTC times, event time and date."""
    pub = parse_utc("published_at")
    ing = parse_ingestion("ingestion_timestamp")
    et = event_time(pub, ing)
    return text_rows.select(
        "row_id",
        "stock_symbol",
        "headline",
        "sentiment",
        "source",
        pub.alias("published_at"),
        "summary",
        "url",
        ing.alias("ingestion_timestamp"),
        et.alias("event_time"),
        F.to_date(et).alias("event_date"),
    )


def _is_missing(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def ensure_scored_table(spark: SparkSession, path: str, schema: T.StructType = SCORED_TABLE_SCHEMA) -> None:
    """Create the table at ``path`` if absent; an existing table is untouched."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        empty = spark.createDataFrame([], schema)
        empty.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def append_scored(rows: DataFrame, path: str) -> None:
    """Append typed rows; existing partitions and files are never rewritten.

    Rows are gathered by date first, so that a date gets few files; Spark
    splits the dates that hold much more than others.
    """
    by_date = rows.select(*SCORED_TABLE_SCHEMA.fieldNames()).hint("rebalance", F.col(PARTITION_COLUMN))
    by_date.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def read_scored_table(spark: SparkSession, path: str, schema: T.StructType = SCORED_TABLE_SCHEMA) -> DataFrame:
    """The table's rows; an absent table reads as empty, other errors raise."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return spark.createDataFrame([], schema)


def ensure_named_table(spark: SparkSession, name: str, location: str, schema: T.StructType = SCORED_TABLE_SCHEMA) -> None:
    """Create the table in Spark's catalog if it is absent, partitioned by date, with its files at ``location``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
    )


def append_named(rows: DataFrame, name: str) -> None:
    """Append typed rows to a table of the catalog; queries by its name see them, new dates included."""
    by_date = rows.select(*rows.sparkSession.table(name).columns).hint("rebalance", F.col(PARTITION_COLUMN))
    by_date.write.insertInto(name)


def _key_match(left: str, right: str, key: tuple[str, ...]) -> Column:
    cond = None
    for k in key:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _versions(spark: SparkSession, table: str, complete_only: bool) -> list[int]:
    found = []
    for name in child_dirs(spark, table):
        if not name.startswith("version="):
            continue
        if complete_only and not path_exists(spark, f"{table}/{name}/_SUCCESS"):
            continue
        found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_merged(spark: SparkSession, table: str, schema: T.StructType = SCORED_TEXT_SCHEMA) -> DataFrame:
    """The latest complete version of a merged table (empty if none)."""
    versions = _versions(spark, table, complete_only=True)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={versions[-1]}")


def merge_by_article(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    key: tuple[str, ...] = ARTICLE_KEY,
    schema: T.StructType = SCORED_TEXT_SCHEMA,
) -> DataFrame:
    """Upsert ``updates`` into the table keyed by article and return the result.

    Within the batch the copy with the greatest row_id wins; against the
    table, an incoming row replaces the held one only when its row_id is
    greater, so replaying a batch (or any older batch) changes nothing.
    The result is written as a new version folder, never over an existing
    one; readers take the newest complete one, so a failed merge leaves the
    table as it was.
    """
    names = schema.fieldNames()
    incoming = last_copies(updates.select(*names), key).alias("i")
    current = read_merged(spark, table, schema).alias("c")
    take_new = F.col("c.row_id").isNull() | (F.col("i.row_id").isNotNull() & (F.col("i.row_id") > F.col("c.row_id")))
    merged = current.join(incoming, _key_match("c", "i", key), "full_outer").select(
        *[F.when(take_new, F.col(f"i.{n}")).otherwise(F.col(f"c.{n}")).alias(n) for n in names]
    )
    taken = _versions(spark, table, complete_only=False)
    nxt = (taken[-1] + 1) if taken else 1
    merged.write.mode("errorifexists").parquet(f"{table}/version={nxt}")
    return read_merged(spark, table, schema)
