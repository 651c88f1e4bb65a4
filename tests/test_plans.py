"""Physical plan shape: pruned scans, partial top-k, no Python or Cartesian steps."""

import datetime as dt

from newsflow.operators import kpis
from newsflow.operators.news import DAY, trailing, with_times
from newsflow.plans import analytics, history
from newsflow.sources import scored_store
from newsflow.session import run_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_overview_reads_only_needed_columns(spark, sf001):
    plan = plan_of(analytics.symbol_overview(spark, sf001))
    assert "summary" not in plan and "CartesianProduct" not in plan and "EvalPython" not in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = plan_of(analytics.latest_headlines(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_typed_table_window_prunes_partitions(spark, sf001):
    target = run_dir(spark, "plan_test")
    scored_store.append_scored(scored_store.to_scored_rows(history.read_table(spark, sf001, "scored_news")), target)
    typed = with_times(scored_store.read_scored_table(spark, target))
    df = trailing(typed, dt.datetime(2026, 3, 27, 18), DAY).select("row_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text or "event_date >=" in text
    n_all = scored_store.read_scored_table(spark, target).count()
    assert df.count() < n_all
    assert kpis.symbol_overview(typed, dt.datetime(2026, 3, 27, 18)).count() > 0


def test_reports_on_typed_table_equal_text_table(spark, sf001):
    from newsflow.plans.analytics import news_at, stored_news_at

    target = run_dir(spark, "typed_reports")
    scored_store.append_scored(scored_store.to_scored_rows(history.read_table(spark, sf001, "scored_news")), target)
    as_of = dt.datetime(2026, 3, 27, 18)
    typed = kpis.symbol_overview(stored_news_at(spark, target, as_of), as_of)
    text = kpis.symbol_overview(news_at(spark, sf001, as_of), as_of)
    assert typed.exceptAll(text).count() == 0 and text.exceptAll(typed).count() == 0
    plan = plan_of(stored_news_at(spark, target, as_of))
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), LessThanOrEqual(ingestion_timestamp" in plan


def scanned_columns(df, table="scored_news"):
    plan = plan_of(df)
    cols = set()
    for line in plan.splitlines():
        if "FileScan parquet" in line and table in line:
            inside = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
            cols |= {c.split("#")[0] for c in inside.split(",")}
    return cols


def test_long_texts_are_read_only_where_needed(spark, sf001):
    for job in (
        analytics.symbol_overview,
        analytics.alert_board,
        analytics.hourly_volume,
        history.dedup_news,
        history.dedup_symbol_overview,
        history.resend_inflation,
    ):
        assert "summary" not in scanned_columns(job(spark, sf001)), job.__name__
    assert "summary" in scanned_columns(analytics.latest_headlines(spark, sf001))
