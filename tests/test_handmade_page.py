"""A hand-worked news page: every expected figure below was derived by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators import alerts, kpis, series
from newsflow.operators.news import HOUR, visible_at, with_times

AS_OF = dt.datetime(2024, 3, 10, 12, 30, 0)
INGESTED = "2024-03-10 12:20:00.000000"

# Rows made up for the test: (row_id, symbol, sentiment, source, published_at);
# the headline is h<row_id>.
ROWS = [
    (1, "AAA", "neutral", "wire", "2024-03-10T08:10:00Z"),
    (2, "AAA", "positive", "wire", "2024-03-10T10:30:00Z"),
    (3, "AAA", "positive", "daily", "2024-03-10T11:10:00Z"),
    (4, "AAA", "negative", "wire", "2024-03-10T11:30:00Z"),
    (5, "AAA", "negative", "daily", "2024-03-10T12:05:00Z"),
    (6, "AAA", "positive", None, "2024-03-10T12:10:00Z"),
    (7, "AAA", "negative", "wire", "2024-03-10T12:15:00Z"),
    (8, "AAA", "neutral", "blog", "junk"),
    (9, "BBB", "positive", "wire", "2024-03-10T11:00:00Z"),
    (10, "BBB", "neutral", "daily", "2024-03-10T12:00:00Z"),
    (11, "CCC", "negative", "wire", "2024-03-05T09:00:00Z"),
    (12, "CCC", "negative", "wire", "2024-03-05T13:00:00Z"),
    (13, "DDD", "positive", "wire", "2024-02-01T00:00:00Z"),
    (14, None, "neutral", "wire", "2024-03-09T12:30:00Z"),
    (15, "EEE", "positive", "wire", "2024-03-10T11:00:00Z"),
    (16, "EEE", "positive", "wire", "2024-03-10T11:45:00Z"),
    (17, "EEE", "negative", "wire", "2024-03-10T13:00:00Z"),
    (18, "FFF", "neutral", "wire", "2024-03-08T09:00:00Z"),
    (19, "FFF", "neutral", "wire", "2024-03-08T12:00:00Z"),
    # Stored after the instant: never counted.
    (20, "AAA", "positive", "wire", "2024-03-10T12:25:00Z"),
]

SCHEMA = (
    "row_id long, stock_symbol string, headline string, sentiment string, source string, "
    "published_at string, summary string, url string, ingestion_timestamp string"
)

# symbol: 24h total, pos/neu/neg %, latest, avg_hourly, last_count, spike, prev, last, shift
EXPECTED = {
    "AAA": (8, (37.5, 25.0, 37.5), "h8", 1.6, 4, True, 1.0, 0.25, True),
    "BBB": (2, (50.0, 50.0, 0.0), "h10", 1.0, 1, False, 1.0, 0.0, True),
    "CCC": (0, (None, None, None), None, 0.4, 1, True, None, 0.0, False),
    "DDD": (0, (None, None, None), None, 0.0, 0, False, None, 0.0, False),
    "EEE": (3, (66.666667, 0.0, 33.333333), "h17", 1.0, 1, False, 1.0, 0.5, False),
    "FFF": (0, (None, None, None), None, 0.5, 1, False, None, 0.0, False),
}


@pytest.fixture(scope="module")
def news(spark):
    rows = [
        (i, s, f"h{i}", sent, src, pub, None, f"https://news.example/{i}",
         INGESTED if i != 20 else "2024-03-10 12:40:00.000000")
        for i, s, sent, src, pub in ROWS
    ]
    return visible_at(with_times(spark.createDataFrame(rows, SCHEMA)), AS_OF)


def _r(x):
    return None if x is None else round(x, 6)


def test_overview(news):
    got = {r["stock_symbol"]: r for r in kpis.symbol_overview(news, AS_OF).collect()}
    assert set(got) == set(EXPECTED)
    for sym, (total, pcts, latest, *_rest) in EXPECTED.items():
        r = got[sym]
        assert r["total"] == total
        assert (_r(r["positive_pct"]), _r(r["neutral_pct"]), _r(r["negative_pct"])) == pcts
        assert r["latest_headline"] == latest


def test_alerts(news):
    got = {r["stock_symbol"]: r for r in alerts.alert_board(news, AS_OF).collect()}
    for sym, (*_head, avg, last_count, spike, prev, last, shift) in EXPECTED.items():
        r = got[sym]
        assert (_r(r["avg_hourly"]), r["last_count"], r["is_spike"]) == (avg, last_count, spike), sym
        assert (_r(r["prev_ratio"]), _r(r["last_ratio"]), r["is_shift"]) == (prev, last, shift), sym


def test_global_kpis(news):
    assert kpis.headline_total(news, AS_OF).first()["n"] == 14
    dist = {r["sentiment"]: r["n"] for r in kpis.sentiment_distribution(news, AS_OF).collect()}
    assert dist == {"positive": 6, "negative": 4, "neutral": 4}
    top = kpis.most_mentioned(news, AS_OF).collect()
    assert [(r["stock_symbol"], r["n"]) for r in top] == [("AAA", 8)]


def test_volume_matrix_days_and_columns(news):
    m = series.volume_matrix(series.daily_volume(news, AS_OF))
    assert "n_AAA" in m.columns and "n_DDD" not in m.columns
    assert [r["day"] for r in m.collect()] == [dt.date(2024, 3, 5), dt.date(2024, 3, 8), dt.date(2024, 3, 10)]


def test_volume_matrix_with_a_symbol_named_day(spark, tmp_path):
    daily = spark.createDataFrame([("DAY", dt.date(2024, 3, 5), 2)], "stock_symbol string, day date, n long")
    series.volume_matrix(daily).write.parquet(str(tmp_path / "matrix"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "matrix")).collect()] == [(dt.date(2024, 3, 5), 2)]


def test_far_off_hour_fills_the_whole_gap(spark):
    rows = [("AAA", "2024-02-29 05:00:00", 3), ("AAA", "2624-12-31 23:00:00", 1), ("BBB", "2024-01-01 00:00:00", 2)]
    counts = spark.createDataFrame(rows, "s string, h string, n long").withColumn("h", F.to_timestamp("h"))
    filled = series.fill_gaps(counts, ["s"], "h", ["n"], series.one_hour())
    total = filled.groupBy("s").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).orderBy("s").collect()
    hours = int((dt.datetime(2624, 12, 31, 23) - dt.datetime(2024, 2, 29, 5)).total_seconds() // 3600) + 1
    assert [tuple(r) for r in total] == [("AAA", hours, 4), ("BBB", 1, 2)]


def test_hourly_sentiment_last_hour_grid(news):
    grid = series.hourly_sentiment(news, AS_OF, HOUR).where("stock_symbol = 'AAA'").orderBy("hour").collect()
    assert [(r["hour"].hour, r["positive"], r["neutral"], r["negative"]) for r in grid] == [
        (11, 0, 0, 1),
        (12, 1, 1, 2),
    ]


def test_hourly_volume_zero_fills_observed_range(news):
    vol = series.hourly_volume(news, AS_OF).where("stock_symbol = 'AAA'").orderBy("hour").collect()
    assert [(r["hour"].hour, r["n"]) for r in vol] == [(8, 1), (9, 0), (10, 1), (11, 2), (12, 4)]


def test_top_sources_ties_and_nulls(news):
    got = [(r["stock_symbol"], r["rank"], r["source"], r["n"]) for r in kpis.top_sources(news, AS_OF).collect()]
    assert [g for g in got if g[0] == "AAA"] == [("AAA", 1, "wire", 4), ("AAA", 2, "daily", 2), ("AAA", 3, "blog", 1)]
    assert [g for g in got if g[0] == "BBB"] == [("BBB", 1, "daily", 1), ("BBB", 2, "wire", 1)]


def test_alert_messages_fire_only(news):
    msgs = {(r["kind"], r["stock_symbol"]): r["message"] for r in alerts.alert_messages(alerts.alert_board(news, AS_OF)).collect()}
    assert msgs[("volume_spike", "AAA")] == "Volume spike detected for AAA: 4 headlines in last hour (avg: 1.6)"
    assert msgs[("sentiment_shift", "BBB")] == "Sentiment shift detected for BBB: Positive ratio changed from 1.00 to 0.00"
    assert ("volume_spike", "FFF") not in msgs and ("sentiment_shift", "EEE") not in msgs


def test_hourly_baseline(news):
    got = {r["stock_symbol"]: (r["headlines"], r["hours"], round(r["avg_hourly"], 6))
           for r in series.hourly_baseline(news, AS_OF).collect()}
    assert got["AAA"] == (8, 5, 1.6)
    assert got["CCC"] == (2, 5, 0.4)
    assert got["DDD"] == (0, 0, 0.0)
    assert got["FFF"] == (2, 4, 0.5)
    assert got["EEE"] == (3, 3, 1.0)


def test_period_row_counts(news):
    got = {r["stock_symbol"]: (r["prev_rows"], r["last_rows"]) for r in alerts.positive_ratio(news, AS_OF).collect()}
    assert got["AAA"] == (2, 5)
    assert got["BBB"] == (1, 1)
    assert got["EEE"] == (1, 2)
    assert got["CCC"] == (0, 0) and got["FFF"] == (0, 0)
