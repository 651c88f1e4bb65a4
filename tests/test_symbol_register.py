"""The register of symbols against the whole history, and reports that use it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators import alerts, kpis
from newsflow.operators.news import WEEK, trailing, visible_at, with_times
from newsflow.plans import REPORT_AS_OF, analytics
from newsflow.session import run_dir
from newsflow.sources import scored_store
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table
from newsflow.streaming import jobs, symbols
from newsflow.streaming.sources import read_table_stream

from helpers import norm


def rows(df):
    return norm([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_register_gives_the_symbol_list_of_any_instant(spark, request, which):
    data_dir = request.getfixturevalue(which)
    register = jobs.symbol_register(spark, data_dir).persist()
    for as_of in (dt.datetime(2026, 3, 2), REPORT_AS_OF, dt.datetime(2026, 4, 30)):
        known = register.where(F.col("first_arrival") <= F.lit(as_of.isoformat()).cast("timestamp"))
        assert rows(known.select("stock_symbol")) == rows(analytics.symbol_list(spark, data_dir, as_of).select("stock_symbol"))


def test_reports_need_recent_dates_and_the_register_alone(spark, sf001):
    register = jobs.symbol_register(spark, sf001)
    table = run_dir(spark, "register_test")
    # A symbol made up for the test, without recent news.
    quiet = spark.createDataFrame([(-1, "QUIET", "h", "positive", None, "2026-03-01T00:00:00Z", None, None, "2026-03-01 00:00:00.000000")], SCORED_TEXT_SCHEMA)
    scored_store.append_scored(scored_store.to_scored_rows(read_table(spark, sf001, "scored_news").unionAll(quiet)), table)
    register = symbols.register_symbols(register, quiet)
    everything = visible_at(with_times(scored_store.read_scored_table(spark, table)), REPORT_AS_OF)
    recent = symbols.with_known_symbols(trailing(everything, REPORT_AS_OF, WEEK), register, REPORT_AS_OF)
    assert "PartitionFilters: [isnotnull(event_date" in recent._jdf.queryExecution().executedPlan().toString()
    for report in (kpis.symbol_overview, kpis.symbol_totals, alerts.alert_board):
        got = rows(report(recent, REPORT_AS_OF))
        assert got == rows(report(everything, REPORT_AS_OF)) and "QUIET" in str(got)


def test_earlier_arrivals_move_the_time_back(spark):
    # Rows made up for the test, landed one file at a time.
    base = run_dir(spark, "register_stream_test")

    def land(*times):
        made = [(i, "AAA", None, None, None, None, None, None, t) for i, t in enumerate(times)]
        spark.createDataFrame(made, SCORED_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landed")
        stream = read_table_stream(spark, f"{base}/landed", SCORED_TEXT_SCHEMA, max_files_per_trigger=1)
        symbols.start_symbol_register(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
        return symbols.read_register(spark, f"{base}/table").first().first_arrival.replace(tzinfo=None)

    assert land("2026-03-05 10:00:00.000500") == dt.datetime(2026, 3, 5, 10, 0, 0, 500)
    assert land("2026-03-06 10:00:00.000000") == dt.datetime(2026, 3, 5, 10, 0, 0, 500)
    assert land("2026-03-04 10:00:00.000001", "2026-03-09 10:00:00.000000") == dt.datetime(2026, 3, 4, 10, 0, 0, 1)
