"""The chain from fetched articles to the report, and the named table."""

import pytest
from pyspark.sql import functions as F

from newsflow.plans import REPORT_AS_OF, history, ingest
from newsflow.session import run_dir
from newsflow.sources import scored_store
from newsflow.sources.tables import read_table
from newsflow.streaming import jobs


def test_every_published_article_is_stored_once_and_reported(spark, sf001, tmp_path):
    report = {r.stock_symbol: r for r in jobs.collect_score_report(spark, sf001).collect()}
    known = read_table(spark, sf001, "articles").where(F.col("fetched_at") <= F.lit(REPORT_AS_OF.isoformat()).cast("timestamp"))
    known.write.parquet(f"{tmp_path}/articles.parquet")
    read_table(spark, sf001, "watchlist").write.parquet(f"{tmp_path}/watchlist.parquet")
    news = ingest.collect_news(spark, str(tmp_path)).withColumn("at", F.to_timestamp("published_at"))
    recent = F.col("at") >= F.lit("2026-03-26 18:00:00").cast("timestamp")
    want = news.groupBy("stock_symbol").agg(F.count("*"), F.count_if(recent), F.max(F.when(recent, F.col("at")))).collect()
    assert {tuple(r) for r in want} == {(s, r.stored, r.total, r.latest_published_at) for s, r in report.items()}
    assert all(r.positive + r.neutral + r.negative == r.total for r in report.values()) and any(r.total for r in report.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_named_table_grows_by_appends(spark, request, which):
    data_dir = request.getfixturevalue(which)
    name = f"named_test_{which}"
    rows = {r.event_date: (r.rows_first, r.rows_total) for r in history.news_catalog_table(spark, data_dir, name=name).collect()}
    typed = scored_store.to_scored_rows(read_table(spark, data_dir, "scored_news"))
    early = F.col("ingestion_timestamp") <= F.lit(REPORT_AS_OF.isoformat()).cast("timestamp")
    want = typed.groupBy("event_date").agg(F.count_if(early), F.count("*")).collect()
    assert rows == {r[0]: (r[1], r[2]) for r in want}
    scored_store.ensure_named_table(spark, name, run_dir(spark, "elsewhere"))
    assert spark.sql(f"SELECT * FROM {name}").exceptAll(typed).isEmpty() and spark.table(name).count() == typed.count()
