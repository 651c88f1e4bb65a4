"""The replayed and the streamed alert board against the board at single instants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators.alerts import alert_board, alert_history
from newsflow.operators.news import with_times
from newsflow.plans import REPORT_AS_OF, analytics
from newsflow.session import child_dirs, run_dir
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table
from newsflow.streaming import alerts, jobs, running
from newsflow.streaming.sources import read_table_stream

from helpers import norm


def rows(df):
    return norm([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_equals_the_board_at_each_instant(spark, request, which):
    data_dir = request.getfixturevalue(which)
    replayed = analytics.alert_backtest(spark, data_dir).persist()
    instants = [analytics.BACKTEST_FROM, dt.datetime(2026, 3, 15, 7), REPORT_AS_OF, dt.datetime(2026, 3, 27, 19), analytics.BACKTEST_TO]
    for as_of in instants:
        board = analytics.alert_board(spark, data_dir, as_of).where("is_spike OR is_shift")
        assert rows(replayed.where(F.col("as_of") == F.lit(as_of.isoformat()).cast("timestamp")).drop("as_of")) == rows(board)
    replayed.unpersist()


def made_up_news(spark):
    """Rows made up for the test: late, future-dated and label-less ones, and some stored on the full hour."""
    day = dt.datetime(2026, 3, 10)
    out = []
    for i in range(400):
        event = day + dt.timedelta(minutes=37 * (i % 130), seconds=i % 3)
        lag = dt.timedelta(minutes=[0, 5, 200, 60 * 24 * 8, -300][i % 5])
        stored = (event + lag).replace(minute=0, second=0) if i % 7 == 0 else event + lag
        tone = ["positive", "negative", "neutral", None][(i // 9 + i % 2) % 4]
        published = None if i % 11 == 0 else event.strftime("%Y-%m-%dT%H:%M:%SZ")
        out.append((i, ["AAA", "BBB", None][i % 31 % 3], None if i % 13 == 0 else "h", tone, "s", published, None, None, stored.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return spark.createDataFrame(out, SCORED_TEXT_SCHEMA)


def test_replay_counts_late_rows_once_known(spark):
    news = with_times(made_up_news(spark)).persist()
    first, last = dt.datetime(2026, 3, 10, 3), dt.datetime(2026, 3, 21)
    replayed = alert_history(news, first, last).select("as_of", *analytics.BOARD_COLUMNS).collect()
    assert any(r.is_spike for r in replayed) and any(r.is_shift for r in replayed)
    for hours in (*range(0, 90, 7), 180, 200, 261):
        as_of = first + dt.timedelta(hours=hours)
        known = news.where(F.col("ingestion_ts") <= F.lit(as_of.isoformat()).cast("timestamp"))
        board = alert_board(known, as_of).select(*analytics.BOARD_COLUMNS).where("is_spike OR is_shift")
        assert norm([tuple(r)[1:] for r in replayed if r.as_of.replace(tzinfo=None) == as_of]) == rows(board)
    news.unpersist()


def plain_board(news, as_of):
    """The stream's board computed over all rows at once."""
    out, end = {}, as_of.replace(minute=0, second=0)
    for r in news.where("stock_symbol IS NOT NULL").collect():
        if r.ingestion_ts > as_of:
            continue
        hours = out.setdefault(r.stock_symbol, {})
        hour = r.event_time.replace(minute=0, second=0, microsecond=0)
        if end - dt.timedelta(hours=168) <= hour < end:
            hours.setdefault(hour, []).append(r)
    board = []
    for symbol, hours in out.items():
        if not hours:
            board.append((symbol, None, 0, 0.0, False, None, 0.0, False))
            continue
        counts = {h: sum(r.headline is not None for r in held) for h, held in hours.items()}
        span = (max(hours) - min(hours)) // dt.timedelta(hours=1) + 1
        mean, last = sum(counts.values()) / span, counts[max(hours)]

        def ratio(hour):
            tones = [r.sentiment for r in hours.get(hour, []) if r.sentiment in ("positive", "negative")]
            return tones.count("positive") / len(tones) if tones else None

        now, before = end - dt.timedelta(hours=1), end - dt.timedelta(hours=2)
        prev, latest = ratio(before), ratio(now) or 0.0
        shift = now in hours and before in hours and prev is not None and abs(latest - prev) > 0.5
        board.append((symbol, max(hours), last, mean, mean > 0 and last > 2 * mean, prev, latest, shift))
    return norm(board)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streamed_board_equals_a_plain_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    news = with_times(read_table(spark, data_dir, "scored_news"))
    assert rows(jobs.stream_alert_board(spark, data_dir)) == plain_board(news, REPORT_AS_OF)


def test_streamed_board_ignores_batches_order_and_restarts(spark):
    news, base, as_of = made_up_news(spark), run_dir(spark, "alert_board_test"), dt.datetime(2026, 3, 12, 5, 30)
    news.repartition(5).write.parquet(f"{base}/landed")

    def run():
        stream = read_table_stream(spark, f"{base}/landed", SCORED_TEXT_SCHEMA, max_files_per_trigger=1)
        alerts.start_alert_board(stream, f"{base}/table", f"{base}/checkpoint", clock=lambda: as_of).awaitTermination()

    run()
    assert len(child_dirs(spark, f"{base}/table/counters")) == running.KEPT_VERSIONS
    news.where("row_id < 50").withColumn("row_id", F.col("row_id") + 1000).coalesce(1).write.mode("append").parquet(f"{base}/landed")
    run()
    run()
    everything = with_times(news.unionAll(news.where("row_id < 50")))
    assert rows(alerts.read_board(spark, f"{base}/table")) == plain_board(everything, as_of)
    held = running.read_running(spark, f"{base}/table/counters", alerts.COUNTER_SCHEMA)
    assert held.where(F.col("hour") < F.lit("2026-03-05 05:00:00").cast("timestamp")).isEmpty()


def test_replayed_batch_counts_once(spark):
    path = run_dir(spark, "running_test")
    write = running.running_writer(path, alerts.COUNTER_SCHEMA, lambda held, batch: alerts.add_counts(held, with_times(batch), REPORT_AS_OF))
    for batch_id in (0, 0, 1, 1):
        write(made_up_news(spark), batch_id)
    held = running.read_running(spark, path, alerts.COUNTER_SCHEMA)
    once = made_up_news(spark).where("stock_symbol IS NOT NULL").count()
    window = with_times(made_up_news(spark)).where("stock_symbol IS NOT NULL AND event_time < timestamp'2026-03-20 18:00:00'").count()
    assert held.agg(F.sum("rows")).first()[0] == 2 * (once - window)
