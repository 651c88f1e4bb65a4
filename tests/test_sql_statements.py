"""Each batch job against its DuckDB statement, on sf0.01 and on the odd tables."""

import pytest

from newsflow.plans import (
    analytics,
    classifier,
    classifier_sql,
    comments,
    comments_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    news_sql,
)
from newsflow.streaming import counts as stream_counts
from newsflow.streaming import jobs as stream_jobs

from helpers import duck_for, same_rows

CASES = [
    (analytics.symbol_overview, news_sql.SYMBOL_OVERVIEW_SQL),
    (analytics.symbol_totals, news_sql.SYMBOL_TOTALS_SQL),
    (analytics.sentiment_shares, news_sql.SENTIMENT_SHARES_SQL),
    (analytics.latest_headline, news_sql.LATEST_HEADLINE_SQL),
    (analytics.most_mentioned, news_sql.MOST_MENTIONED_SQL),
    (analytics.headline_total, news_sql.HEADLINE_TOTAL_SQL),
    (analytics.sentiment_distribution, news_sql.SENTIMENT_DISTRIBUTION_SQL),
    (analytics.trailing_window, news_sql.TRAILING_WINDOW_SQL),
    (analytics.symbol_list, news_sql.SYMBOL_LIST_SQL),
    (analytics.latest_headlines, news_sql.LATEST_HEADLINES_SQL),
    (analytics.top_sources, news_sql.TOP_SOURCES_SQL),
    (analytics.daily_volume, news_sql.DAILY_VOLUME_SQL),
    (analytics.hourly_volume, news_sql.HOURLY_VOLUME_SQL),
    (analytics.hourly_sentiment, news_sql.HOURLY_SENTIMENT_SQL),
    (analytics.hourly_baseline, news_sql.HOURLY_BASELINE_SQL),
    (analytics.alert_board, news_sql.ALERT_BOARD_SQL),
    (analytics.volume_spikes, news_sql.VOLUME_SPIKES_SQL),
    (analytics.positive_ratio, news_sql.POSITIVE_RATIO_SQL),
    (analytics.sentiment_shifts, news_sql.SENTIMENT_SHIFTS_SQL),
    (analytics.alert_messages, news_sql.ALERT_MESSAGES_SQL),
    (analytics.source_sentiment_mix, news_sql.SOURCE_SENTIMENT_MIX_SQL),
    (history.dedup_news, history_sql.DEDUP_NEWS_SQL),
    (history.resend_inflation, history_sql.RESEND_INFLATION_SQL),
    (history.dedup_symbol_overview, history_sql.DEDUP_SYMBOL_OVERVIEW_SQL),
    (history.arrival_quality, history_sql.ARRIVAL_QUALITY_SQL),
    (history.scored_table_write, history_sql.SCORED_TABLE_WRITE_SQL),
    (history.scored_table_merge, history_sql.SCORED_TABLE_MERGE_SQL),
    (ingest.article_rejects, ingest_sql.ARTICLE_REJECTS_SQL),
    (ingest.decode_messages, ingest_sql.DECODE_MESSAGES_SQL),
    (ingest.collection_coverage, ingest_sql.COLLECTION_COVERAGE_SQL),
    (comments.lexicon_score, comments_sql.LEXICON_SCORE_SQL),
    (comments.score_comments, comments_sql.SCORE_COMMENTS_SQL),
    (comments.comment_sentiment_by_symbol, comments_sql.COMMENT_SENTIMENT_BY_SYMBOL_SQL),
    (comments.news_comment_sentiment, comments_sql.NEWS_COMMENT_SENTIMENT_SQL),
    (classifier.corpus_clean, classifier_sql.CORPUS_CLEAN_SQL),
    (classifier.label_index, classifier_sql.LABEL_INDEX_SQL),
    (classifier.headline_tokens, classifier_sql.HEADLINE_TOKENS_SQL),
    (classifier.idf_weights, classifier_sql.IDF_WEIGHTS_SQL),
    (stream_jobs.stream_score_resume, ingest_sql.STORED_MESSAGES_SQL),
    (stream_jobs.stream_symbol_counts, stream_counts.SYMBOL_COUNTS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    same_rows(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collect_news_fields_and_message(spark, request, which):
    import json

    data_dir = request.getfixturevalue(which)
    df = ingest.collect_news(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    for r in rows:
        msg = json.loads(r[6])
        assert sorted(msg) == sorted(df.columns[:6])
        assert tuple(msg[c] for c in df.columns[:6]) == r[:6]
    same_rows(df, duck_for(data_dir), ingest_sql.COLLECT_NEWS_SQL)
    same_rows(stream_jobs.stream_collect_news(spark, data_dir), duck_for(data_dir), ingest_sql.COLLECT_NEWS_SQL)
    rejects = ingest.article_rejects(spark, data_dir).count()
    assert len(rows) + rejects == duck_for(data_dir).execute("SELECT count(*) FROM articles").fetchall()[0][0]
