import datetime as dt

from newsflow.functions.times import hour_of, window_start
from newsflow.operators import kpis
from newsflow.operators.news import for_symbol, select_present, tag_periods, trailing, with_times

AS_OF = dt.datetime(2024, 3, 10, 12, 30)


def _news(spark):
    # Rows made up for the test.
    rows = [
        (1, "AAA", "h1", "positive", "wire", "2024-03-10T12:00:00Z", None, "u1", "2024-03-10 12:20:00.000000"),
        (2, "AAA", "h2", "negative", "wire", "2024-03-10T11:00:00Z", None, "u2", "2024-03-10 12:20:00.000000"),
        (3, "BBB", "h3", "neutral", None, "2024-03-10T10:00:00Z", None, "u3", "2024-03-10 12:20:00.000000"),
    ]
    schema = (
        "row_id long, stock_symbol string, headline string, sentiment string, source string, "
        "published_at string, summary string, url string, ingestion_timestamp string"
    )
    return with_times(spark.createDataFrame(rows, schema))


def test_periods_symbol_filter_and_projection(spark):
    news = _news(spark)
    tagged = {r["row_id"]: r["period"] for r in tag_periods(news, AS_OF).collect()}
    assert tagged == {1: "last", 2: "prev", 3: None}
    assert [r["row_id"] for r in for_symbol(news, "BBB").collect()] == [3]
    assert for_symbol(news, None).count() == 3
    assert select_present(news, ["headline", "nope", "row_id"]).columns == ["headline", "row_id"]
    assert trailing(news, AS_OF, dt.timedelta(hours=2)).count() == 2


def test_preview_and_time_helpers(spark):
    news = _news(spark)
    assert kpis.preview(news, 2, ["row_id", "headline"]).count() == 2
    assert kpis.preview(news, 2, ["row_id", "headline"]).columns == ["row_id", "headline"]
    assert window_start(AS_OF, dt.timedelta(hours=24)) == dt.datetime(2024, 3, 9, 12, 30)
    assert hour_of(AS_OF) == dt.datetime(2024, 3, 10, 12, 0)
