import datetime as dt

from newsflow.operators import ingest
from newsflow.sources.tables import ARTICLE_SCHEMA

FETCHED = dt.datetime(2024, 1, 2, 23, 0, 0)


def epoch(y, mo, d, h=0, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp())


def test_rules_in_order_and_lookback_dates(spark):
    # Fetched articles made up for the test.
    rows = [
        (FETCHED, " aapl\t", 1, "Kept: padded lower-case symbol", epoch(2024, 1, 2, 10), "wire", None, None, "c", ""),
        (FETCHED, "AAPL", 2, "Kept: 47 hours old, day before", epoch(2024, 1, 1), None, None, None, "c", ""),
        (FETCHED, "AAPL", 3, " ", epoch(2024, 1, 2), "wire", "s", "u", "c", ""),
        (FETCHED, "ZZZZ", 4, "unknown symbol", epoch(2024, 1, 2), "wire", "s", "u", "c", ""),
        (FETCHED, "OLD", 5, "inactive symbol", epoch(2024, 1, 2), "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 6, "", epoch(2024, 1, 2), "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 7, None, 0, "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 8, "zero epoch", 0, "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 9, "null epoch", None, "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 10, "two days before", epoch(2023, 12, 31, 23, 59, 59), "wire", "s", "u", "c", ""),
        (FETCHED, "AAPL", 11, "next day", epoch(2024, 1, 3), "wire", "s", "u", "c", ""),
    ]
    articles = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    watchlist = spark.createDataFrame(
        [("AAPL", "Apple", True, FETCHED), ("OLD", "Old Co", False, FETCHED)],
        "stock_symbol string, company_name string, active boolean, added_at timestamp",
    )
    checked = ingest.check_articles(articles, watchlist)
    reasons = {r["article_id"]: r["reason"] for r in checked.collect()}
    assert reasons == {
        1: None,
        2: None,
        3: None,
        4: "not_on_watchlist",
        5: "not_on_watchlist",
        6: "no_headline",
        7: "no_headline",
        8: "no_datetime",
        9: "no_datetime",
        10: "outside_lookback",
        11: "outside_lookback",
    }
    news = {r["headline"]: r for r in ingest.to_news(checked).collect()}
    assert news["Kept: padded lower-case symbol"]["stock_symbol"] == "AAPL"
    assert news["Kept: 47 hours old, day before"]["published_at"] == "2024-01-01T00:00:00Z"
    rejects = ingest.article_rejects(checked).collect()
    assert {r["stock_symbol"] for r in rejects} >= {"ZZZZ", "OLD"}
