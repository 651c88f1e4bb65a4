"""The composite pages must agree with the standalone reports they embed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators import alerts, kpis, series
from newsflow.plans import analytics, dashboard

AS_OF = dt.datetime(2026, 3, 27, 18)


@pytest.fixture(scope="module")
def news(spark, sf001):
    return analytics.news_at(spark, sf001, AS_OF)


@pytest.fixture(scope="module")
def page(news):
    return {r["stock_symbol"]: r for r in dashboard.snapshot(news, AS_OF).collect()}


def test_one_record_per_symbol(page, news):
    assert set(page) == {r[0] for r in kpis.symbols(news).collect()}


def test_counts_and_alerts_match_reports(page, news):
    totals = {r["stock_symbol"]: r["n"] for r in kpis.symbol_totals(news, AS_OF).collect()}
    board = {r["stock_symbol"]: r for r in alerts.alert_board(news, AS_OF).collect()}
    for sym, rec in page.items():
        assert rec["headlines_24h"] == totals[sym]
        assert (rec["last_count"], rec["is_spike"], rec["is_shift"]) == (
            board[sym]["last_count"],
            board[sym]["is_spike"],
            board[sym]["is_shift"],
        )
        assert abs(rec["avg_hourly"] - board[sym]["avg_hourly"]) < 1e-12


def test_series_and_lists_match_reports(page, news):
    daily = {}
    for r in series.daily_volume(news, AS_OF).collect():
        daily.setdefault(r["stock_symbol"], []).append((r["day"], r["n"]))
    heads = {}
    for r in kpis.latest_headlines(news, AS_OF).collect():
        heads.setdefault(r["stock_symbol"], []).append((r["rank"], r["headline"]))
    for sym, rec in page.items():
        got = [(e["day"], e["n"]) for e in (rec["daily_volume"] or [])]
        assert got == sorted(daily.get(sym, []))
        got_heads = [(e["rank"], e["headline"]) for e in (rec["latest_headlines"] or [])]
        assert got_heads == sorted(heads.get(sym, []))


def test_alert_lines_match_messages(page, news):
    msgs = {}
    for r in alerts.alert_messages(alerts.alert_board(news, AS_OF)).collect():
        msgs.setdefault(r["stock_symbol"], []).append(r["message"])
    for sym, rec in page.items():
        assert sorted(rec["alerts"]) == sorted(msgs.get(sym, []))


def test_global_kpis(page, news):
    any_rec = next(iter(page.values()))
    assert any_rec["all_headlines_24h"] == kpis.headline_total(news, AS_OF).first()["n"]
    top = kpis.most_mentioned(news, AS_OF).first()
    assert (any_rec["most_mentioned_24h"]["stock_symbol"], any_rec["most_mentioned_24h"]["n"]) == tuple(top)


def test_drilldown_for_a_symbol(spark, news):
    sym = kpis.most_mentioned(news, AS_OF).first()["stock_symbol"]
    rec = dashboard.drilldown(news, AS_OF, sym).first()
    assert rec["stock_symbol"] == sym
    assert len(rec["sentiment_series"]) == 25
    volume = rec["volume_series"]
    assert volume[-1]["cumulative"] == sum(v["n"] for v in volume)
    assert [h["rank"] for h in rec["latest_headlines"]] == list(range(1, len(rec["latest_headlines"]) + 1))
    window_rows = news.where((F.col("stock_symbol") == sym) & (F.col("event_time") >= AS_OF - dt.timedelta(hours=24)))
    assert len(rec["latest_headlines"]) == min(20, window_rows.count())


def test_default_drilldown_is_first_symbol(spark, sf001, news):
    first = kpis.symbol_list(news).where("position = 1").first()["stock_symbol"]
    assert dashboard.symbol_drilldown(spark, sf001).first()["stock_symbol"] == first
