"""Tables in parts: what a change rewrites, what readers see, and that no row is lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.operators.dedup import ARTICLE_KEY, last_copies
from newsflow.plans import history
from newsflow.session import run_dir
from newsflow.sources.parts import PartTable
from newsflow.sources.scored_store import SCORED_TABLE_SCHEMA, to_scored_rows
from newsflow.sources.tables import read_table

from helpers import norm


def rows(df):
    return norm([tuple(r) for r in df.collect()])


@pytest.fixture
def scattered(spark, sf001):
    """The scored table after four appends, with repeated rows."""
    table = PartTable(spark, run_dir(spark, "parts_test"), SCORED_TABLE_SCHEMA, "event_date")
    news = to_scored_rows(read_table(spark, sf001, "scored_news"))
    for k in range(4):
        table.append(news.where(F.col("row_id") % 4 == k).unionAll(news.where("row_id = 5")))
    return table


def by_date(table):
    return {r[0]: (r[1], r[2]) for r in table.files().groupBy("event_date").agg(F.sum("rows"), F.count("*")).collect()}


def test_compaction_keeps_every_row_in_one_file_a_date(scattered):
    before, files = rows(scattered.read()), by_date(scattered)
    assert max(n for _, n in files.values()) > 1
    scattered.compact()
    assert rows(scattered.read()) == before
    assert by_date(scattered) == {d: (n, 1) for d, (n, _) in files.items()}
    held = scattered.folders()
    scattered.compact()
    assert scattered.folders() == held


def test_compaction_to_small_files_settles_too(scattered):
    before, size = by_date(scattered), scattered.files().agg(F.max("bytes")).first()[0]
    content = rows(scattered.read())
    scattered.compact(file_bytes=size)
    after = by_date(scattered)
    assert all(after[d][1] <= n for d, (_, n) in before.items()) and rows(scattered.read()) == content
    scattered.compact(file_bytes=size)
    assert by_date(scattered) == after


def test_failed_compaction_leaves_the_table(scattered, monkeypatch):
    before, held = rows(scattered.read()), scattered.folders()
    digests = iter([{1: 1}, {1: 2}])
    monkeypatch.setattr(scattered, "_digest", lambda folders: next(digests))
    with pytest.raises(RuntimeError):
        scattered.compact()
    assert scattered.folders() == held and rows(scattered.read()) == before


def test_readers_keep_the_rows_they_began_with(spark, scattered):
    begun = scattered.read()
    n = begun.count()
    scattered.append(begun.limit(10))
    scattered.compact()
    assert begun.count() == n and scattered.read().count() == n + 10


def test_absent_table_reads_as_empty(spark):
    table = PartTable(spark, run_dir(spark, "parts_test"), SCORED_TABLE_SCHEMA, "event_date")
    assert table.read().schema == SCORED_TABLE_SCHEMA and table.read().count() == table.files().count() == 0
    table.compact()
    table.append(table.read())
    assert table.folders() == {}


def replay(news):
    """Daily merges in plain Python: the figures by day but for those of parts, and the last table."""
    held, out = {}, []
    for day in sorted({r.ingestion_timestamp[:10] for r in news}):
        arrived = [r for r in news if r.ingestion_timestamp[:10] == day]
        batch = {tuple(r[k] for k in ARTICLE_KEY): r for r in sorted(arrived, key=lambda r: r.row_id)}
        new = len(batch.keys() - held.keys())
        held |= batch
        out.append((dt.date.fromisoformat(day), len(arrived), new, len(batch) - new, len(held)))
    return out, held


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_merges(spark, request, which, monkeypatch):
    tables = []
    monkeypatch.setattr(history, "PartTable", lambda *a: tables.append(PartTable(*a)) or tables[-1])
    data_dir = request.getfixturevalue(which)
    news = read_table(spark, data_dir, "scored_news")
    want, held = replay(news.collect())
    got = sorted(map(tuple, history.merge_daily_news(spark, data_dir).collect()))
    assert [r[:5] for r in got] == want
    for _, _, inserted, replaced, articles, total, rewritten in got:
        assert rewritten <= min(total, inserted + replaced) and (total > 1 or articles < 1000)
    assert rows(tables[0].read().drop("part")) == norm(map(tuple, held.values()))


def test_merging_again_changes_nothing_and_other_parts_stay(spark, sf001):
    news = read_table(spark, sf001, "scored_news")
    table = PartTable(spark, run_dir(spark, "parts_test"), history.ARTICLE_TABLE_SCHEMA, "part")
    history.merge_articles(table, news)
    before, folders = rows(table.read()), table.folders()
    few = last_copies(news).orderBy("row_id").limit(3)
    counts = history.merge_articles(table, few)
    assert (counts.inserted, counts.replaced) == (0, 3) and counts.parts_rewritten <= 3
    assert rows(table.read()) == before
    assert len(folders.keys() - table.folders().keys()) == counts.parts_rewritten


def test_merge_replaces_rows_of_the_null_part(spark):
    table = PartTable(spark, run_dir(spark, "parts_test"), T.StructType.fromDDL("id long, n long, part string"), "part")
    for n in (1, 2):
        counts = table.merge(spark.createDataFrame([(7, n, None)], table.schema), ("id",))
    assert rows(table.read()) == norm([(7, 2, None)]) and (counts.inserted, counts.replaced) == (0, 1)
