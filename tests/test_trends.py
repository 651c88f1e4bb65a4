"""Trending terms and the forum's reaction to news, beside plain computations."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.ml.feature import StopWordsRemover

from newsflow.operators.news import with_times
from newsflow.operators.reaction import forum_reaction
from newsflow.plans import REPORT_AS_OF, analytics, comments
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table

from helpers import norm

DAY = dt.timedelta(days=1)


def plain_terms(rows):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    counts = defaultdict(lambda: (set(), set()))
    for r in rows:
        if r.ingestion_ts > REPORT_AS_OF or r.event_time < REPORT_AS_OF - 7 * DAY or None in (r.stock_symbol, r.headline):
            continue
        for term in set(r.headline.lower().split(" ")) - stop - {""}:
            counts[r.stock_symbol, term][r.event_time < REPORT_AS_OF - DAY].add((r.url, r.headline, r.published_at))
    by_symbol = defaultdict(list)
    for (symbol, term), (recent, earlier) in counts.items():
        if recent:
            by_symbol[symbol].append((-len(recent) / (len(earlier) + 1), -len(recent), term.encode(), len(earlier)))
    return norm(
        (symbol, rank, term.decode(), -recent, earlier, -lift)
        for symbol, found in by_symbol.items()
        for rank, (lift, recent, term, earlier) in enumerate(sorted(found)[:5], 1)
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trending_terms(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = plain_terms(with_times(read_table(spark, data_dir, "scored_news")).collect())
    assert want and norm(analytics.trending_terms(spark, data_dir).collect()) == want


def plain_reaction(news, scores):
    articles, said = defaultdict(set), defaultdict(list)
    for r in news:
        if r.stock_symbol is not None and r.published_ts is not None:
            articles[r.stock_symbol].add((r.url, r.headline, r.published_at, r.published_ts.replace(tzinfo=dt.UTC).timestamp()))
    for r in scores:
        if r.timestamp_utc is not None and 0 <= r.timestamp_utc < 253402300800:
            said[r.stock_symbol].append((r.timestamp_utc, r.sentiment_score))
    out = []
    for symbol, found in articles.items():
        before = [s for *_, t in found for at, s in said[symbol] if t - 86400 <= at < t]
        after = [s for *_, t in found for at, s in said[symbol] if t <= at < t + 86400]
        out.append((symbol, len(found), len(before), len(after), *(sum(x) / len(x) if x else None for x in (before, after))))
    return norm(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forum_reaction(spark, request, which):
    data_dir = request.getfixturevalue(which)
    news = with_times(read_table(spark, data_dir, "scored_news"))
    # A tenth of the articles by key is enough for the plain computation, which compares all pairs.
    few = news.where("pmod(xxhash64(url, headline, published_at), 10) = 0") if which == "sf001" else news
    forum, lexicon = (read_table(spark, data_dir, t) for t in ("forum_comments", "lexicon"))
    want = plain_reaction(few.collect(), comments.score_comments(spark, data_dir).collect())
    assert any(r[2] for r in want) and norm(forum_reaction(few, forum, lexicon).collect()) == want


def test_a_comment_counts_once_for_each_article_near_it(spark):
    # Articles and comments made up for the test. The edges: a day before, the same second, a day after.
    times = ["2026-03-02T00:00:00Z", "2026-03-02T12:00:00Z", "junk"]
    made = [(i, "AAA", "h", "u", "s", t, None, None, "2026-03-09 00:00:00.000000") for i, t in enumerate(times)]
    news = with_times(spark.createDataFrame(made + made + [(9, "BBB", *made[0][2:])], SCORED_TEXT_SCHEMA))
    first = dt.datetime(2026, 3, 2, tzinfo=dt.UTC).timestamp()
    said = [("AAA", first + s, "good") for s in (-86400.0, 0.0, 86400.0)] + [("AAA", float("nan"), "good"), ("AAA", first, None), (None, first, "good")]
    forum = spark.createDataFrame(said, "stock_symbol string, timestamp_utc double, comment_body string")
    lexicon = spark.createDataFrame([], "token string, kind string, weight double")
    got = {r.stock_symbol: tuple(r)[1:] for r in forum_reaction(news, forum, lexicon).collect()}
    assert got == {"AAA": (2, 2, 2, 0.0, 0.0), "BBB": (1, 0, 0, None, None)}
