import math

from helpers import duck_for

from newsflow.plans import history, history_sql


def test_approx_distinct_within_error(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in history.approx_distinct_articles(spark, sf001).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_for(sf001).execute(history_sql.EXACT_DISTINCT_ARTICLES_SQL).fetchall()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_lag_quantiles_within_rank_error(spark, sf001):
    lags = {}
    for sym, lag in duck_for(sf001).execute(history_sql.INGESTION_LAGS_SQL).fetchall():
        lags.setdefault(sym, []).append(lag)
    rows = history.ingestion_lag_quantiles(spark, sf001).collect()
    assert {r["stock_symbol"] for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r["stock_symbol"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_lag_s"]), (0.95, r["p95_lag_s"])):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_fingerprint_tells_null_from_text(spark):
    import datetime as dt

    from newsflow.operators import dedup

    # Articles made up for the test: the same strings in different fields, and nulls.
    rows = [
        ("AAA", None, "a", "p"),
        ("AAA", "a", None, "p"),
        ("AAA", "a", None, "p"),
        ("AAA", None, None, None),
        ("AAA", "", "", ""),
    ]
    df = spark.createDataFrame(rows, "stock_symbol string, url string, headline string, published_at string")
    df = df.withColumn("event_time", _march_first_ts())
    got = dedup.approx_distinct_articles(df).collect()
    assert [(r["stock_symbol"], r["day"], r["articles_approx"]) for r in got] == [("AAA", dt.date(2026, 3, 1), 4)]


def _march_first_ts():
    from pyspark.sql import functions as F

    return F.lit("2026-03-01 10:00:00").cast("timestamp")


def test_lag_quantiles_keep_future_rows(spark):
    from newsflow.operators import dedup
    from newsflow.operators.news import with_times

    # Rows made up for the test: lags of -60, 30, 60, 90 and 120 seconds, plus rows without
    # a usable publication time, which are left out.
    ing = "2026-03-01 10:00:00.000000"
    pubs = ["2026-03-01T10:01:00Z", "2026-03-01T09:59:30Z", "2026-03-01T09:59:00Z", "2026-03-01 09:58:30",
            "2026-03-01T11:58:00+02:00", "N/A", None]
    rows = [(i, "AAA", "h", "neutral", None, p, None, None, ing) for i, p in enumerate(pubs)]
    schema = (
        "row_id long, stock_symbol string, headline string, sentiment string, source string, "
        "published_at string, summary string, url string, ingestion_timestamp string"
    )
    r = dedup.ingestion_lag_quantiles(with_times(spark.createDataFrame(rows, schema))).first()
    assert (r["n"], r["p50_lag_s"], r["p95_lag_s"]) == (5, 60.0, 120.0)
