"""Invariants: partitioning does not change results, gap filling keeps totals,
time parsing agrees with Python's parser on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsflow.functions.times import parse_utc
from newsflow.operators import alerts, dedup, kpis, series
from newsflow.plans import analytics

AS_OF = dt.datetime(2026, 3, 27, 18)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_survive_repartitioning(spark, sf001):
    news = analytics.news_at(spark, sf001, AS_OF)
    shuffled = news.repartition(7, "row_id")
    for op in (kpis.symbol_overview, kpis.latest_headlines, kpis.top_sources, alerts.alert_board, series.hourly_volume):
        assert _same(op(news, AS_OF), op(shuffled, AS_OF)), op.__name__
    assert _same(dedup.first_copies(news, copies="copies"), dedup.first_copies(shuffled, copies="copies"))


def test_gap_filling_keeps_totals(spark, sf001):
    news = analytics.news_at(spark, sf001, AS_OF)
    week = news.where(F.col("event_time") >= F.lit(AS_OF - dt.timedelta(days=7)))
    week = week.where(F.col("stock_symbol").isNotNull())
    expected = {r[0]: r[1] for r in week.groupBy("stock_symbol").agg(F.count("headline")).collect()}
    for op in (series.daily_volume, series.hourly_volume):
        got = {r[0]: r[1] for r in op(news, AS_OF).groupBy("stock_symbol").agg(F.sum("n")).collect()}
        assert got == expected, op.__name__


def _python_parse(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        try:
            value = dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if fmt.endswith("%z"):
            if not (text.endswith("Z") or text[-3] == ":"):
                return None
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return None


_digits = st.integers(min_value=0, max_value=99).map(lambda i: f"{i:02d}")
_stamp = st.builds(
    lambda y, mo, d, h, mi, s, sep, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{zone}",
    st.sampled_from(["2024", "2026", "1999"]),
    st.sampled_from(["01", "02", "03", "12", "13", "00"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32"]),
    st.sampled_from(["00", "09", "23", "24"]),
    _digits,
    _digits,
    st.sampled_from(["T", " "]),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00", "junk"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(_stamp, st.text(max_size=8), st.none()), min_size=200, max_size=200))
def test_parse_utc_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_utc("p")).collect()]
    for text, value in zip(texts, got):
        want = _python_parse(text)
        if text is not None and " " in text and text.endswith(("Z", "+02:00", "-05:30", "+14:00")):
            want = None
        assert value == want, text
