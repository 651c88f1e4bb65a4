"""Stories against a plain computation, and a hand-worked one."""

import datetime as dt
from collections import defaultdict

import pytest

from newsflow.operators.news import with_times
from newsflow.operators.stories import story_spread
from newsflow.plans import history
from newsflow.sources.tables import SCORED_TEXT_SCHEMA, read_table

from helpers import norm


def plain(rows):
    told, out = defaultdict(set), []
    for r in rows:
        if None not in (r.stock_symbol, r.source, r.published_ts, r.headline) and r.headline.strip(" "):
            told[r.stock_symbol, r.headline].add((r.published_ts, r.source))
    for key, found in told.items():
        stories = []
        for at, source in sorted(found):
            if not stories or at - stories[-1][-1][0] > dt.timedelta(hours=24):
                stories.append([])
            stories[-1].append((at, source))
        for story in stories:
            first = {}
            for at, source in story:
                first.setdefault(source, at)
            if len(first) > 1:
                order = sorted(first, key=lambda s: (first[s], s.encode()))
                out.append((*key, story[0][0], story[-1][0], order))
    return norm(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stories_match_a_plain_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = plain(with_times(read_table(spark, data_dir, "scored_news")).collect())
    assert norm([tuple(r) for r in history.story_spread(spark, data_dir).collect()]) == want


def test_a_pause_begins_a_new_story(spark):
    # Rows made up for the test: two outlets at once, one exactly a day later, and another story after a longer pause.
    times = [("b", "01T10:00:00"), ("a", "01T10:00:00"), ("c", "02T10:00:00"), ("b", "03T10:00:01"), ("a", "03T12:00:00"), ("b", "03T13:00:00")]
    made = [(i, "AAA", "h", None, s, f"2026-03-{t}Z", None, None, "2026-03-09 00:00:00.000000") for i, (s, t) in enumerate(times)]
    news = with_times(spark.createDataFrame(made + made, SCORED_TEXT_SCHEMA))
    got = sorted((r.first_published.day, r.last_published.hour, r.sources) for r in story_spread(news).collect())
    assert got == [(1, 10, ["a", "b", "c"]), (3, 13, ["b", "a"])]
