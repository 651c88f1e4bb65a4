"""The collection job as a stream: fetched articles in, news messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators import ingest
from newsflow.streaming.sinks import with_trigger


def start_collection(
    articles: DataFrame,
    watchlist: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish one JSON message per valid article as text lines under ``folder``.

    ``articles`` is a stream and ``watchlist`` a static table (a
    stream-static join against a broadcast dimension). The text sink's
    commit log and the checkpoint make a restart neither lose nor repeat
    a row. ``processing_time`` (for example ``"5 minutes"``) runs it as a
    live service instead of a bounded run.
    """
    news = ingest.to_news(ingest.check_articles(articles, watchlist))
    writer = (
        news.selectExpr("message AS value")
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, available_now, processing_time).start(folder)
