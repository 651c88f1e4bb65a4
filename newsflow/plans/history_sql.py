"""DuckDB statements of the history jobs, used to check the Spark jobs."""

from newsflow.plans.news_sql import AS_OF_SQL, TYPED_NEWS_SQL

DEDUP_NEWS_SQL = "WITH " + TYPED_NEWS_SQL + """,
r AS (SELECT *,
        row_number() OVER (PARTITION BY stock_symbol, url, headline, published_at
                           ORDER BY ingestion_ts, row_id) AS rn,
        count(*) OVER (PARTITION BY stock_symbol, url, headline, published_at) AS copies
      FROM typed)
SELECT row_id, stock_symbol, url, headline, published_at, sentiment, ingestion_timestamp,
       CAST(copies AS BIGINT) AS copies
FROM r WHERE rn = 1
"""

RESEND_INFLATION_SQL = """
SELECT stock_symbol, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (url, headline, published_at)) AS BIGINT) AS articles,
  count(*) / count(DISTINCT (url, headline, published_at)) AS inflation
FROM scored_news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol
"""

DEDUP_SYMBOL_OVERVIEW_SQL = "WITH " + TYPED_NEWS_SQL + f""",
v AS (SELECT * FROM typed WHERE ingestion_ts <= TIMESTAMP '{AS_OF_SQL}'),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol, url, headline, published_at
                                   ORDER BY ingestion_ts, row_id) AS rn FROM v),
once AS (SELECT * FROM r WHERE rn = 1),
c AS (
  SELECT stock_symbol,
    CAST(count(*) FILTER (WHERE event_time >= TIMESTAMP '{AS_OF_SQL}' - INTERVAL 24 HOUR) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE event_time >= TIMESTAMP '{AS_OF_SQL}' - INTERVAL 24 HOUR AND sentiment = 'positive') AS BIGINT) AS positive,
    CAST(count(*) FILTER (WHERE event_time >= TIMESTAMP '{AS_OF_SQL}' - INTERVAL 24 HOUR AND sentiment = 'neutral') AS BIGINT) AS neutral,
    CAST(count(*) FILTER (WHERE event_time >= TIMESTAMP '{AS_OF_SQL}' - INTERVAL 24 HOUR AND sentiment = 'negative') AS BIGINT) AS negative
  FROM once WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)
SELECT stock_symbol, total, positive, neutral, negative,
  CASE WHEN total > 0 THEN positive / total * 100 END AS positive_pct,
  CASE WHEN total > 0 THEN neutral / total * 100 END AS neutral_pct,
  CASE WHEN total > 0 THEN negative / total * 100 END AS negative_pct
FROM c
"""

SCORED_TABLE_WRITE_SQL = "WITH " + TYPED_NEWS_SQL + """
SELECT row_id, stock_symbol, headline, sentiment, source, published_ts AS published_at, summary, url,
  ingestion_ts AS ingestion_timestamp, event_time, CAST(event_time AS DATE) AS event_date
FROM typed
"""

SCORED_TABLE_MERGE_SQL = """
SELECT row_id, stock_symbol, headline, sentiment, source, published_at, summary, url, ingestion_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol, url, headline, published_at
                                   ORDER BY row_id DESC) AS rn FROM scored_news)
WHERE rn = 1
"""

# Exact figures for the approximate jobs; tests check the allowed error.
EXACT_DISTINCT_ARTICLES_SQL = "WITH " + TYPED_NEWS_SQL + """
SELECT stock_symbol, CAST(event_time AS DATE) AS day,
  CAST(count(DISTINCT (url, headline, published_at)) AS BIGINT) AS articles
FROM typed WHERE stock_symbol IS NOT NULL GROUP BY ALL
"""

INGESTION_LAGS_SQL = "WITH " + TYPED_NEWS_SQL + """
SELECT stock_symbol, epoch_us(ingestion_ts - published_ts) / 1e6 AS lag_s
FROM typed WHERE stock_symbol IS NOT NULL AND published_ts IS NOT NULL
"""

ARRIVAL_QUALITY_SQL = "WITH " + TYPED_NEWS_SQL + """,
c AS (SELECT stock_symbol, count(*) AS rows,
        count(*) FILTER (WHERE published_ts IS NULL) AS unparsed,
        count(*) FILTER (WHERE ingestion_ts > published_ts + INTERVAL 24 HOUR) AS late,
        count(*) FILTER (WHERE published_ts > ingestion_ts) AS future
      FROM typed WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)
SELECT stock_symbol, CAST(rows AS BIGINT) AS rows, CAST(unparsed AS BIGINT) AS unparsed,
  CAST(late AS BIGINT) AS late, CAST(future AS BIGINT) AS future,
  (unparsed + late + future) / rows AS shifted_share
FROM c
"""
