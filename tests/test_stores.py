"""Stores never rewrite what they wrote: replays and merges add folders."""

from newsflow.session import child_dirs, run_dir
from newsflow.sources import scored_store
from newsflow.sources.tables import SCORED_TEXT_SCHEMA
from newsflow.streaming import counts
from newsflow.streaming.sinks import batch_update_writer, read_latest


def test_replayed_batch_does_not_double(spark):
    path = run_dir(spark, "sink_test")
    write = batch_update_writer(path)
    first = spark.createDataFrame([("AAA", "positive", 2), ("BBB", None, 1)], counts.SYMBOL_COUNT_SCHEMA)
    later = spark.createDataFrame([("AAA", "positive", 5)], counts.SYMBOL_COUNT_SCHEMA)
    write(first, 0)
    write(first, 0)
    write(later, 1)
    write(spark.createDataFrame([], counts.SYMBOL_COUNT_SCHEMA), 2)
    got = sorted(tuple(r) for r in read_latest(spark, path, ["stock_symbol", "sentiment"], counts.SYMBOL_COUNT_SCHEMA).collect())
    assert got == [("AAA", "positive", 5), ("BBB", None, 1)]
    assert len(child_dirs(spark, f"{path}/batch_id=0")) == 2
    assert child_dirs(spark, path) == ["batch_id=0", "batch_id=1"]


def test_merges_add_versions(spark):
    # Rows made up for the test: two copies of one article and another article.
    def row(i, headline):
        return (i, "AAA", headline, "neutral", "wire", "2026-03-01T00:00:00Z", None, f"https://x.example/{headline}",
                "2026-03-01 00:00:00.000000")

    table = run_dir(spark, "merge_test")
    a = spark.createDataFrame([row(1, "a"), row(2, "b")], SCORED_TEXT_SCHEMA)
    b = spark.createDataFrame([row(3, "a")], SCORED_TEXT_SCHEMA)
    scored_store.merge_by_article(spark, table, a)
    out = scored_store.merge_by_article(spark, table, b)
    assert sorted(r["row_id"] for r in out.collect()) == [2, 3]
    again = scored_store.merge_by_article(spark, table, a)
    assert sorted(r["row_id"] for r in again.collect()) == [2, 3]
    assert child_dirs(spark, table) == ["version=1", "version=2", "version=3"]


def test_typed_table_create_append_and_read_errors(spark, sf001, tmp_path):
    import pytest

    from newsflow.sources.tables import read_table

    target = run_dir(spark, "typed_table_test")
    empty = scored_store.read_scored_table(spark, target)
    assert empty.count() == 0 and empty.schema == scored_store.SCORED_TABLE_SCHEMA
    scored_store.ensure_scored_table(spark, target)
    assert child_dirs(spark, target) == []
    rows = scored_store.to_scored_rows(read_table(spark, sf001, "scored_news"))
    n = rows.count()
    scored_store.append_scored(rows, target)
    scored_store.ensure_scored_table(spark, target)
    scored_store.append_scored(rows, target)
    assert scored_store.read_scored_table(spark, target).count() == 2 * n
    assert all(d.startswith("event_date=") for d in child_dirs(spark, target))
    broken = tmp_path / "broken"
    broken.mkdir()
    # A file that is not Parquet, made up for the test.
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        scored_store.read_scored_table(spark, str(broken)).collect()


def test_resend_inflation_counts_null_as_one_value(spark):
    from newsflow.operators import dedup

    # Re-sent copies made up for the test; a null url is one value of the article key.
    rows = [
        ("AAA", None, "h", "p"),
        ("AAA", None, "h", "p"),
        ("AAA", "u", "h", "p"),
        ("BBB", "u", "h", "p"),
        (None, "u", "h", "p"),
    ]
    df = spark.createDataFrame(rows, "stock_symbol string, url string, headline string, published_at string")
    got = {r["stock_symbol"]: (r["rows"], r["articles"], r["inflation"]) for r in dedup.resend_inflation(df).collect()}
    assert got == {"AAA": (3, 2, 1.5), "BBB": (1, 1, 1.0)}


def test_first_and_last_copy_tie_rules(spark):
    from pyspark.sql import functions as F

    from newsflow.operators import dedup

    # Copies made up for the test: rows 5 and 3 share the earliest ingestion time.
    rows = [
        (5, "AAA", "u", "h", "p", "2026-03-01 10:00:00"),
        (3, "AAA", "u", "h", "p", "2026-03-01 10:00:00"),
        (1, "AAA", "u", "h", "p", "2026-03-01 11:00:00"),
        (9, "AAA", "u", "h", "p", "2026-03-01 09:30:00.5"),
        (2, None, None, None, None, "2026-03-01 12:00:00"),
        (4, None, None, None, None, "2026-03-01 12:00:00"),
    ]
    df = spark.createDataFrame(
        rows, "row_id long, stock_symbol string, url string, headline string, published_at string, t string"
    ).withColumn("ingestion_ts", F.col("t").cast("timestamp"))
    first = {r["stock_symbol"]: (r["row_id"], r["copies"]) for r in dedup.first_copies(df.drop("t"), copies="copies").collect()}
    assert first == {"AAA": (9, 4), None: (2, 2)}
    later = df.where("row_id != 9").drop("t")
    assert {r["stock_symbol"]: r["row_id"] for r in dedup.first_copies(later).collect()} == {"AAA": 3, None: 2}
    assert {r["stock_symbol"]: r["row_id"] for r in dedup.last_copies(df.drop("t", "ingestion_ts")).collect()} == {
        "AAA": 9,
        None: 4,
    }


def test_preview_gives_five_stored_rows(spark, sf001):
    from newsflow.plans.history import preview_stored_news
    from newsflow.sources.tables import read_table

    rows = preview_stored_news(spark, sf001)
    assert rows.count() == 5
    assert rows.exceptAll(read_table(spark, sf001, "scored_news")).isEmpty()


def test_many_tasks_write_few_files_a_date(spark, tmp_path):
    from pyspark.sql import functions as F

    from newsflow.sources.scored_store import SCORED_TABLE_SCHEMA, append_scored

    dates = F.date_add(F.lit("2026-03-01").cast("date"), F.pmod(F.col("id"), F.lit(5)).cast("int"))
    columns = [
        (dates if f.name == "event_date" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCORED_TABLE_SCHEMA.fields
    ]
    append_scored(spark.range(400).repartition(16).select(*columns), str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 400
    assert len(list((tmp_path / "table").glob("event_date=*/*.parquet"))) <= 10
