"""DuckDB statements of the collection jobs, used to check the Spark jobs."""

# Articles with the normalised symbol and the first failed rule (null = kept).
CHECKED_ARTICLES_SQL = """
WITH a AS (
  SELECT *, upper(trim(stock_symbol, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS symbol,
         CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_utc
  FROM articles),
w AS (SELECT DISTINCT stock_symbol FROM watchlist WHERE active),
checked AS (
  SELECT a.*, CASE
    WHEN w.stock_symbol IS NULL THEN 'not_on_watchlist'
    WHEN a.headline IS NULL OR a.headline = '' THEN 'no_headline'
    WHEN a.datetime IS NULL OR a.datetime = 0 THEN 'no_datetime'
    WHEN NOT coalesce(CAST(make_timestamp(a.datetime * 1000000) AS DATE)
         BETWEEN CAST(a.fetched_utc - INTERVAL 24 HOUR AS DATE) AND CAST(a.fetched_utc AS DATE), false)
      THEN 'outside_lookback'
  END AS reason
  FROM a LEFT JOIN w ON a.symbol = w.stock_symbol)
"""

# Kept rows as the six fields plus the message, written here in the same
# key order and without spaces, as the collection job writes it.
COLLECT_NEWS_SQL = "WITH " + CHECKED_ARTICLES_SQL.strip()[len("WITH "):] + """,
kept AS (
  SELECT symbol AS stock_symbol, headline, source,
    strftime(make_timestamp(datetime * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS published_at, summary, url
  FROM checked WHERE reason IS NULL)
SELECT *, CAST(json_object('stock_symbol', stock_symbol, 'headline', headline, 'source', source,
  'published_at', published_at, 'summary', summary, 'url', url) AS VARCHAR) AS message
FROM kept
"""

ARTICLE_REJECTS_SQL = "WITH " + CHECKED_ARTICLES_SQL.strip()[len("WITH "):] + """
SELECT fetched_utc AS fetched_at, stock_symbol, article_id, reason FROM checked WHERE reason IS NOT NULL
"""

COLLECTION_COVERAGE_SQL = "WITH " + CHECKED_ARTICLES_SQL.strip()[len("WITH "):] + """,
per AS (SELECT symbol, count(*) AS fetched,
          count(*) FILTER (WHERE reason IS NULL) AS published,
          count(*) FILTER (WHERE reason = 'no_headline') AS no_headline,
          count(*) FILTER (WHERE reason = 'no_datetime') AS no_datetime,
          count(*) FILTER (WHERE reason = 'outside_lookback') AS outside_lookback,
          max(fetched_utc) AS last_fetched_at
        FROM checked GROUP BY symbol)
SELECT w.stock_symbol, w.company_name, w.active,
  CAST(coalesce(fetched, 0) AS BIGINT) AS fetched, CAST(coalesce(published, 0) AS BIGINT) AS published,
  CAST(coalesce(no_headline, 0) AS BIGINT) AS no_headline, CAST(coalesce(no_datetime, 0) AS BIGINT) AS no_datetime,
  CAST(coalesce(outside_lookback, 0) AS BIGINT) AS outside_lookback, last_fetched_at
FROM watchlist w LEFT JOIN per ON w.stock_symbol = per.symbol
"""

DECODE_MESSAGES_SQL = """
WITH t AS (SELECT kafka_partition, kafka_offset, decode(value) AS txt FROM news_messages),
j AS (SELECT *, coalesce(json_valid(txt), false) AS ok FROM t),
o AS (SELECT *, CASE WHEN ok THEN txt END AS js FROM j),
k AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS obj FROM o),
v AS (SELECT *, CASE WHEN obj THEN js END AS doc FROM k)
SELECT kafka_partition, kafka_offset,
  doc ->> 'stock_symbol' AS stock_symbol,
  doc ->> 'headline' AS headline,
  doc ->> 'source' AS source,
  doc ->> 'published_at' AS published_at,
  doc ->> 'summary' AS summary,
  doc ->> 'url' AS url,
  obj AND (doc ->> 'headline') IS NOT NULL AS is_valid
FROM v
"""

# Every accepted message is stored once.
STORED_MESSAGES_SQL = f"SELECT kafka_partition, kafka_offset, CAST(1 AS BIGINT) AS rows_written FROM ({DECODE_MESSAGES_SQL}) WHERE is_valid"
