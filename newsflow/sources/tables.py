"""Table locations and readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw result of the per-symbol news fetch, as landed.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("stock_symbol", T.StringType(), True),
        T.StructField("article_id", T.LongType(), True),
        T.StructField("headline", T.StringType(), True),
        T.StructField("datetime", T.LongType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("related", T.StringType(), True),
    ]
)

# Forum comments file.
COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType(), True),
        T.StructField("timestamp_utc", T.DoubleType(), True),
        T.StructField("comment_body", T.StringType(), True),
    ]
)

# Labelled training corpus: label first, headline second.
CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("sentiment", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

# The stored text news table, as the scoring stream writes it.
SCORED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("stock_symbol", T.StringType(), True),
        T.StructField("headline", T.StringType(), True),
        T.StructField("sentiment", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("published_at", T.StringType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.StringType(), True),
    ]
)

# The topic as a stream source reads it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Stands for a quoted empty text while a CSV file is read; an unquoted empty field is null.
_EMPTY = "\x00empty\x00"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """A CSV file whose texts may be quoted, with doubled quotes and line breaks inside.

    A file with line breaks in its fields can't be split, so one task reads
    each file; land large tables as many files.
    """
    reader = spark.read.schema(schema).options(sep=",", quote='"', escape='"', multiLine="true", emptyValue=_EMPTY, **options)
    texts = {f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)) for f in schema if f.dataType == T.StringType()}
    return reader.csv(path).withColumns(texts)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ISO-8859-1 CSV whose two columns are label and text."""
    return _read_csv(spark, path, CORPUS_SCHEMA, header="false", encoding="ISO-8859-1")


def read_comments_csv(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 comments CSV with a header line."""
    return _read_csv(spark, path, COMMENT_SCHEMA, header="true")


def read_articles_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed article JSON lines with the fixed article schema."""
    return spark.read.schema(ARTICLE_SCHEMA).json(path)
