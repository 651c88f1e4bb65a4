"""Drop re-sent copies from the scored stream, keeping each article's first arrival.

One query reads the stream once and splits it in two branches:

* the built-in ``dropDuplicatesWithinWatermark`` decides which articles are
  new; its per-article state lives in the state store and is evicted once
  the ingestion-time watermark has passed the article's first copy by the
  delay, so state stays bounded by the articles of the last ``delay``;
* the raw rows pass through unchanged.

For each micro-batch, every new article takes the copy with the smallest
row_id among that batch's raw rows. The built-in operator alone would keep
whichever copy the shuffle delivers first; the batch-local minimum makes
the choice independent of shuffle order. The minimum is a grouped
aggregation with map-side partial aggregation, so an article with very
many copies costs one row per map task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel
from pyspark.errors import AnalysisException

from newsflow.functions.times import parse_ingestion
from newsflow.operators.dedup import ARTICLE_KEY
from newsflow.streaming.sinks import with_trigger

DELAY_HOURS = 49

FIRST_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("published_at", T.StringType()),
    ]
)


def tagged_arrivals(scored: DataFrame, delay_hours: int = DELAY_HOURS) -> DataFrame:
    """The stream's rows (``_new`` false) together with one row per article
    not seen within the delay (``_new`` true)."""
    base = scored.select(
        "row_id", *ARTICLE_KEY, parse_ingestion("ingestion_timestamp").alias("ingestion_ts")
    ).withWatermark("ingestion_ts", f"{delay_hours} hours")
    new = base.dropDuplicatesWithinWatermark(list(ARTICLE_KEY)).select(
        F.lit(True).alias("_new"), "row_id", *ARTICLE_KEY
    )
    raw = base.select(F.lit(False).alias("_new"), "row_id", *ARTICLE_KEY)
    return new.unionByName(raw)


def first_copies_of_new(batch: DataFrame) -> DataFrame:
    """From one tagged micro-batch: the smallest-row_id copy of each new article."""
    keys = batch.where(F.col("_new")).select(*ARTICLE_KEY).alias("k")
    firsts = (
        batch.where(~F.col("_new"))
        .groupBy(*ARTICLE_KEY)
        .agg(F.min("row_id").alias("row_id"))
        .alias("f")
    )
    match = None
    for k in ARTICLE_KEY:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"k.{k}"))
        match = c if match is None else match & c
    return firsts.join(keys, match, "left_semi").select("row_id", *ARTICLE_KEY)


def _writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            attempt = uuid.uuid4().hex
            first_copies_of_new(batch).write.mode("errorifexists").parquet(
                f"{table}/batch_id={batch_id}/attempt={attempt}"
            )
        finally:
            batch.unpersist()

    return write


def start_dedup(
    scored: DataFrame,
    table: str,
    checkpoint: str,
    delay_hours: int = DELAY_HOURS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's first arrivals under ``table``.

    A micro-batch replayed after a failure writes the same rows again in a
    new attempt folder; ``read_first_arrivals`` counts each row once.
    """
    writer = tagged_arrivals(scored, delay_hours).writeStream.foreachBatch(_writer(table)).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, available_now, processing_time).start()


def read_first_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The emitted first arrivals, each row once (empty if none yet)."""
    full = T.StructType(
        list(FIRST_ARRIVAL_SCHEMA.fields)
        + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    try:
        rows = spark.read.schema(full).parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FIRST_ARRIVAL_SCHEMA)
    return rows.select(*FIRST_ARRIVAL_SCHEMA.fieldNames()).dropDuplicates(["row_id"])
