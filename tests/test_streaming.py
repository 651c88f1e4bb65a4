import datetime as dt

from pyspark.sql import functions as F

from newsflow.operators.ingest import decode_topic
from newsflow.plans import history, ingest
from newsflow.plans.classifier import saved_model
from newsflow.session import run_dir
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table
from newsflow.streaming import dedup, jobs, scoring
from newsflow.streaming.sources import read_news_topic, read_table_stream


def test_stream_collection_equals_batch(spark, sf001):
    stream = jobs.stream_collect_news(spark, sf001)
    batch = ingest.collect_news(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_stream_scoring_equals_backfill_and_rejects_bad_messages(spark, sf001):
    stream = jobs.stream_score_news(spark, sf001)
    batch = jobs.backfill_score_news(spark, sf001)
    cols = [c for c in stream.columns if c != "ingestion_timestamp"]
    assert stream.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(stream.select(cols)).count() == 0
    valid = decode_topic(read_table(spark, sf001, "news_messages")).where("is_valid")
    assert stream.count() == valid.count()
    assert stream.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count() == 0
    assert stream.where(~F.col("sentiment").isin("positive", "neutral", "negative")).count() == 0


def test_hourly_counts_exact_for_recent_hours_and_never_over(spark, sf001):
    got = jobs.stream_hourly_counts(spark, sf001)
    news = history._news(spark, sf001).where(F.col("stock_symbol").isNotNull())
    exact = news.groupBy("stock_symbol", F.date_trunc("hour", "event_time").alias("hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("N")
    )
    cut = news.agg(F.max("event_time")).first()[0] - dt.timedelta(hours=49)
    key = ("stock_symbol", "hour", "sentiment")
    want = {tuple(r[k] for k in key): r["N"] for r in exact.collect()}
    have = {tuple(r[k] for k in key): r["n"] for r in got.collect()}
    assert set(have) <= set(want)
    for k, n_exact in want.items():
        assert have.get(k, 0) <= n_exact
        if k[1] >= cut:
            assert have.get(k) == n_exact


def test_dedup_stream_keeps_first_copies(spark, sf001):
    got = {r["row_id"] for r in jobs.stream_dedup_news(spark, sf001).collect()}
    firsts = {
        r["m"]
        for r in read_table(spark, sf001, "scored_news")
        .groupBy("stock_symbol", "url", "headline", "published_at")
        .agg(F.min("row_id").alias("m"))
        .collect()
    }
    assert firsts <= got


def test_dedup_state_across_batches(spark, tmp_path):
    # Made-up re-sent copies of one article, landed in two rounds.
    base = "2026-03-01 00:00:00.000000"

    def row(i, ts):
        return (i, "AAA", "h", "positive", "src", "2026-03-01T00:00:00Z", None, "https://x.example/1", ts)

    land = str(tmp_path / "land")
    first = [row(1, base), row(2, "2026-03-01 10:00:00.000000")]
    later = [row(3, "2026-03-02 12:00:00.000000"), row(4, "2026-03-04 00:00:01.000000")]
    spark.createDataFrame(first, SCORED_TEXT_SCHEMA).write.mode("append").parquet(land)
    out = run_dir(spark, "dedup_test")
    for batch in (None, later):
        if batch:
            spark.createDataFrame(batch, SCORED_TEXT_SCHEMA).write.mode("append").parquet(land)
        q = dedup.start_dedup(read_table_stream(spark, land, SCORED_TEXT_SCHEMA), f"{out}/t", f"{out}/c")
        q.awaitTermination()
    emitted = sorted(r["row_id"] for r in dedup.read_first_arrivals(spark, f"{out}/t").collect())
    assert emitted[0] == 1 and 2 not in emitted and 3 not in emitted


def _two_rounds(rows, split_col):
    """Split ``rows`` on the median of a non-null ``split_col`` for landing in two rounds."""
    cut = rows.approxQuantile(split_col, [0.5], 0.0)[0]
    return rows.where(F.col(split_col) <= cut), rows.where(F.col(split_col) > cut)


def test_running_totals_resume_with_new_data(spark, sf001, tmp_path):
    from newsflow.streaming import counts
    from newsflow.streaming.sinks import read_latest

    table = read_table(spark, sf001, "scored_news")
    land = str(tmp_path / "scored")
    first, rest = _two_rounds(table, "row_id")
    out = run_dir(spark, "totals_resume")
    for part in (first, rest):
        part.write.mode("append").parquet(land)
        q = counts.start_update_query(
            counts.symbol_counts(read_table_stream(spark, land, SCORED_TEXT_SCHEMA)), f"{out}/t", f"{out}/c"
        )
        q.awaitTermination()
    got = read_latest(spark, f"{out}/t", ["stock_symbol", "sentiment"], counts.SYMBOL_COUNT_SCHEMA)
    exact = table.groupBy("stock_symbol", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    assert got.exceptAll(exact).count() == 0 and exact.exceptAll(got).count() == 0


def test_collection_resume_neither_loses_nor_repeats(spark, sf001, tmp_path):
    from newsflow.sources.tables import ARTICLE_SCHEMA
    from newsflow.streaming import collect

    articles = read_table(spark, sf001, "articles")
    land = str(tmp_path / "articles")
    cut = articles.approxQuantile("datetime", [0.5], 0.0)[0]
    first = articles.where(F.col("datetime") <= cut)
    rest = articles.where(~(F.col("datetime") <= cut) | F.col("datetime").isNull())
    out = run_dir(spark, "collect_resume")
    watchlist = read_table(spark, sf001, "watchlist")
    for part in (first, rest):
        part.write.mode("append").parquet(land)
        collect.start_collection(
            read_table_stream(spark, land, ARTICLE_SCHEMA), watchlist, f"{out}/topic", f"{out}/c"
        ).awaitTermination()
    from newsflow.operators import ingest as ops

    streamed = ops.from_messages(spark.read.text(f"{out}/topic"))
    batch = ingest.collect_news(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_finalised_hours_agree_with_live_counts(spark, sf001):
    from newsflow.sources.tables import table_path
    from newsflow.streaming import counts

    out = run_dir(spark, "finalised_test")
    stream = counts.hourly_counts(read_table_stream(spark, table_path(sf001, "scored_news"), SCORED_TEXT_SCHEMA))
    q = counts.start_finalised_query(stream, f"{out}/final", f"{out}/c")
    q.awaitTermination()
    watermark = q.lastProgress["eventTime"].get("watermark")
    final = spark.read.parquet(f"{out}/final")
    live = jobs.stream_hourly_counts(spark, sf001)
    assert final.count() > 0
    assert final.exceptAll(live).count() == 0
    latest_final = final.agg(F.max("hour")).first()[0]
    wm = dt.datetime.strptime(watermark[:19], "%Y-%m-%dT%H:%M:%S")
    assert latest_final + dt.timedelta(hours=1) <= wm


def test_reports_run_on_the_scoring_stream_output(spark, sf001):
    from newsflow.operators import alerts as alert_ops
    from newsflow.operators import kpis as kpi_ops
    from newsflow.plans import analytics
    from newsflow.plans.classifier import saved_model
    from newsflow.sources.tables import table_path
    from newsflow.streaming import scoring
    from newsflow.streaming.sources import read_news_topic

    base = run_dir(spark, "stream_reports")
    queries = scoring.start_scoring(
        read_news_topic(spark, table_path(sf001, "news_messages")),
        saved_model(spark, sf001),
        f"{base}/table",
        f"{base}/rejects",
        f"{base}/checkpoint",
    )
    scoring.await_all(queries)
    as_of = dt.datetime(2030, 1, 1)
    news = analytics.streamed_news_at(spark, f"{base}/table", as_of)
    stored = news.count()
    assert stored == decode_topic(read_table(spark, sf001, "news_messages")).where("is_valid").count()
    assert news.select("row_id").distinct().count() == stored
    week = dt.timedelta(days=365 * 10)
    totals = kpi_ops.symbol_totals(news, as_of, week).agg(F.sum("n")).first()[0]
    assert totals == news.where(F.col("stock_symbol").isNotNull()).count()
    assert alert_ops.alert_board(news, as_of).count() == news.select("stock_symbol").dropna().distinct().count()


def test_scoring_rejects_every_bad_message_once(spark, sf001):
    from newsflow.plans.classifier import saved_model
    from newsflow.sources.tables import table_path
    from newsflow.streaming import scoring
    from newsflow.streaming.sources import read_news_topic

    base = run_dir(spark, "rejects_test")
    scoring.await_all(
        scoring.start_scoring(
            read_news_topic(spark, table_path(sf001, "news_messages")),
            saved_model(spark, sf001),
            f"{base}/table",
            f"{base}/rejects",
            f"{base}/checkpoint",
        )
    )
    rejects = spark.read.parquet(f"{base}/rejects")
    assert rejects.columns == ["kafka_partition", "kafka_offset", "value", "reason"]
    decoded = decode_topic(read_table(spark, sf001, "news_messages"))
    invalid = decoded.where(~F.col("is_valid")).select("kafka_partition", "kafka_offset")
    got = rejects.select("kafka_partition", "kafka_offset")
    assert got.exceptAll(invalid).count() == 0 and invalid.exceptAll(got).count() == 0
    scored = spark.read.parquet(f"{base}/table").count()
    assert scored + rejects.count() == decoded.count()
    raw = read_table(spark, sf001, "news_messages").select("kafka_partition", "kafka_offset", "value")
    assert rejects.select("kafka_partition", "kafka_offset", "value").exceptAll(raw).count() == 0


def test_collection_as_a_live_service(spark, sf001):
    from newsflow.operators import ingest as ops
    from newsflow.sources.tables import ARTICLE_SCHEMA, table_path
    from newsflow.streaming import collect

    out = run_dir(spark, "collect_live")
    q = collect.start_collection(
        read_table_stream(spark, table_path(sf001, "articles"), ARTICLE_SCHEMA),
        read_table(spark, sf001, "watchlist"),
        f"{out}/topic",
        f"{out}/c",
        processing_time="1 second",
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    streamed = ops.from_messages(spark.read.text(f"{out}/topic"))
    batch = ingest.collect_news(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_a_stopped_run_leaves_messages_for_the_next(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "news_messages").where("kafka_partition = 0")
    topic.repartition(6).write.parquet(str(tmp_path / "topic"))
    model = saved_model(spark, sf001)

    def start(available_now):
        messages = read_news_topic(spark, str(tmp_path / "topic"), max_files_per_trigger=1)
        return scoring.start_scoring(messages, model, *(str(tmp_path / p) for p in ("table", "rejects", "checkpoint")), available_now)

    accepted = decode_topic(topic).where("is_valid").count()
    scoring.stop_after_commit(start(False))
    assert 0 < scoring.read_scored(spark, str(tmp_path / "table")).count() < accepted
    scoring.await_all(start(True))
    stored = scoring.read_scored(spark, str(tmp_path / "table"))
    assert stored.count() == stored.select("kafka_offset").distinct().count() == accepted
