"""News tone against forum tone, day by day, beside a plain computation."""

import datetime as dt
from collections import defaultdict
from statistics import StatisticsError, correlation, fmean

import pytest

from newsflow.operators.news import with_times
from newsflow.plans import comments
from newsflow.sources.tables import read_table


def plain(spark, data_dir):
    news, forum = defaultdict(list), defaultdict(list)
    for r in with_times(read_table(spark, data_dir, "scored_news")).collect():
        if r.stock_symbol is not None and r.sentiment in ("positive", "neutral", "negative"):
            news[r.stock_symbol, r.event_time.date()].append({"positive": 1, "neutral": 0, "negative": -1}[r.sentiment])
    for r in comments.score_comments(spark, data_dir).collect():
        t = r.timestamp_utc
        if r.stock_symbol is not None and t is not None and 0 <= t < 253402300800:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=int(t // 86400))
            forum[r.stock_symbol, day].append(r.sentiment_score)
    pairs = defaultdict(list)
    for (symbol, day), tones in news.items():
        for lag in range(-3, 4):
            if later := forum.get((symbol, day + dt.timedelta(days=lag))):
                pairs[symbol, lag].append((fmean(tones), fmean(later)))
    out = {}
    for key, found in pairs.items():
        a, b = zip(*found, strict=True)
        flat = min(max(a) - min(a), max(b) - min(b)) < 1e-9
        try:
            out[key] = len(found), None if flat or len(found) < 3 else correlation(a, b)
        except StatisticsError:
            out[key] = len(found), None
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lead_lag(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = plain(spark, data_dir)
    got = {(r.stock_symbol, r.lag): (r.pairs, r.correlation) for r in comments.news_forum_lead_lag(spark, data_dir).collect()}
    assert got.keys() == want.keys() and any(c is not None for _, c in want.values())
    for key, (n, c) in want.items():
        assert got[key][0] == n and got[key][1] == (None if c is None else pytest.approx(c, abs=1e-9))
