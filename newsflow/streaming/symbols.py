"""A register of known symbols, kept current as scored rows arrive.

Reports list quiet symbols too. With the register they needn't read the whole
history for them: ``with_known_symbols`` adds the symbols to the news of recent
dates, and every report takes the result as it takes all news.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import parse_ingestion, ts_literal
from newsflow.operators.news import with_symbol
from newsflow.streaming.running import read_running, running_writer
from newsflow.streaming.sinks import with_trigger

REGISTER_SCHEMA = T.StructType([T.StructField("stock_symbol", T.StringType()), T.StructField("first_arrival", T.TimestampType())])


def register_symbols(held: DataFrame, scored: DataFrame) -> DataFrame:
    """The register with the symbols of new rows; each keeps its earliest arrival."""
    arrived = with_symbol(scored).select("stock_symbol", parse_ingestion("ingestion_timestamp").alias("first_arrival"))
    return held.unionByName(arrived).groupBy("stock_symbol").agg(F.min("first_arrival").alias("first_arrival"))


def start_symbol_register(
    scored: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the register of a scored stream under ``table``."""
    writer = scored.writeStream.foreachBatch(running_writer(table, REGISTER_SCHEMA, register_symbols))
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now, processing_time).start()


def read_register(spark: SparkSession, table: str) -> DataFrame:
    """Every known symbol and the time its first row was stored."""
    return read_running(spark, table, REGISTER_SCHEMA)


def with_known_symbols(recent: DataFrame, register: DataFrame, as_of: datetime) -> DataFrame:
    """Recent news and a row without times for each symbol known at ``as_of``.

    Reports of trailing windows then list the same symbols as over all history,
    as long as ``recent`` reaches back as far as their window.
    """
    known = register.where(F.col("first_arrival") <= ts_literal(as_of)).select("stock_symbol")
    return recent.unionByName(known, allowMissingColumns=True)
