"""DuckDB statements of the news reports, used to check the Spark jobs.

They run over a view named ``scored_news`` and restate each report's
rules in plain SQL, independently of the DataFrame code.
"""

from newsflow.plans import REPORT_AS_OF

AS_OF_SQL = REPORT_AS_OF.strftime("%Y-%m-%d %H:%M:%S")

# Typed view: published_at parsed to UTC (Z or +hh:mm offsets converted,
# zoneless text taken as UTC, anything else null), ingestion time with
# microseconds, event_time = publication time else ingestion time.
TYPED_NEWS_SQL = r"""
parsed AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
           THEN timezone('UTC', try_strptime(regexp_replace(published_at, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END,
      CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
           THEN try_strptime(replace(published_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END
    ) AS published_ts,
    strptime(ingestion_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS ingestion_ts
  FROM scored_news
),
typed AS (SELECT *, coalesce(published_ts, ingestion_ts) AS event_time FROM parsed)
"""

# Rows visible at the report instant.
NEWS_SQL = (
    "WITH "
    + TYPED_NEWS_SQL
    + f""",
news AS (SELECT * FROM typed WHERE ingestion_ts <= TIMESTAMP '{AS_OF_SQL}')
"""
)

_DAY = f"TIMESTAMP '{AS_OF_SQL}' - INTERVAL 24 HOUR"
_WEEK = f"TIMESTAMP '{AS_OF_SQL}' - INTERVAL 7 DAY"
_LAST = f"TIMESTAMP '{AS_OF_SQL}' - INTERVAL 1 HOUR"
_PREV = f"TIMESTAMP '{AS_OF_SQL}' - INTERVAL 2 HOUR"

SYMBOL_TOTALS_SQL = NEWS_SQL + f"""
SELECT stock_symbol, CAST(count(*) FILTER (WHERE event_time >= {_DAY}) AS BIGINT) AS n
FROM news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol
"""

SENTIMENT_SHARES_SQL = NEWS_SQL + f""",
c AS (
  SELECT stock_symbol,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY}) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'positive') AS BIGINT) AS positive,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'neutral') AS BIGINT) AS neutral,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'negative') AS BIGINT) AS negative
  FROM news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)
SELECT stock_symbol, total, positive, neutral, negative,
  CASE WHEN total > 0 THEN positive / total * 100 END AS positive_pct,
  CASE WHEN total > 0 THEN neutral / total * 100 END AS neutral_pct,
  CASE WHEN total > 0 THEN negative / total * 100 END AS negative_pct
FROM c
"""

LATEST_HEADLINE_SQL = NEWS_SQL + f"""
SELECT stock_symbol, row_id, event_time, headline, sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY event_time DESC, row_id DESC) AS rn
  FROM news WHERE stock_symbol IS NOT NULL AND event_time >= {_DAY}) WHERE rn = 1
"""

SYMBOL_OVERVIEW_SQL = NEWS_SQL + f""",
c AS (
  SELECT stock_symbol,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY}) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'positive') AS BIGINT) AS positive,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'neutral') AS BIGINT) AS neutral,
    CAST(count(*) FILTER (WHERE event_time >= {_DAY} AND sentiment = 'negative') AS BIGINT) AS negative
  FROM news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol),
l AS (
  SELECT stock_symbol, headline, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY event_time DESC, row_id DESC) AS rn
    FROM news WHERE stock_symbol IS NOT NULL AND event_time >= {_DAY}) WHERE rn = 1)
SELECT c.stock_symbol, total, positive, neutral, negative,
  CASE WHEN total > 0 THEN positive / total * 100 END AS positive_pct,
  CASE WHEN total > 0 THEN neutral / total * 100 END AS neutral_pct,
  CASE WHEN total > 0 THEN negative / total * 100 END AS negative_pct,
  l.headline AS latest_headline, l.sentiment AS latest_sentiment
FROM c LEFT JOIN l ON c.stock_symbol = l.stock_symbol
"""

MOST_MENTIONED_SQL = NEWS_SQL + f"""
SELECT stock_symbol, CAST(count(*) AS BIGINT) AS n FROM news
WHERE stock_symbol IS NOT NULL AND event_time >= {_DAY}
GROUP BY stock_symbol ORDER BY n DESC, stock_symbol ASC LIMIT 1
"""

HEADLINE_TOTAL_SQL = NEWS_SQL + f"""
SELECT CAST(count(*) AS BIGINT) AS n FROM news WHERE event_time >= {_DAY}
"""

SENTIMENT_DISTRIBUTION_SQL = NEWS_SQL + f""",
c AS (SELECT sentiment, CAST(count(*) AS BIGINT) AS n FROM news
      WHERE event_time >= {_DAY} AND sentiment IS NOT NULL GROUP BY sentiment)
SELECT sentiment, n, n / sum(n) OVER () AS share FROM c
"""

TRAILING_WINDOW_SQL = NEWS_SQL + f"""
SELECT row_id, stock_symbol, sentiment, event_time FROM news WHERE event_time >= {_DAY}
"""

SYMBOL_LIST_SQL = NEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY stock_symbol) AS INTEGER) AS position, stock_symbol
FROM (SELECT DISTINCT stock_symbol FROM news WHERE stock_symbol IS NOT NULL)
"""

LATEST_HEADLINES_SQL = NEWS_SQL + f"""
SELECT stock_symbol, CAST(rn AS INTEGER) AS rank, row_id, event_time, headline, sentiment, source, url, summary
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY event_time DESC, row_id DESC) AS rn
  FROM news WHERE stock_symbol IS NOT NULL AND event_time >= {_WEEK}) WHERE rn <= 20
"""

TOP_SOURCES_SQL = NEWS_SQL + f""",
c AS (SELECT stock_symbol, source, CAST(count(*) AS BIGINT) AS n FROM news
      WHERE stock_symbol IS NOT NULL AND source IS NOT NULL AND event_time >= {_WEEK}
      GROUP BY stock_symbol, source)
SELECT stock_symbol, CAST(rn AS INTEGER) AS rank, source, n FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY n DESC, source ASC) AS rn FROM c)
WHERE rn <= 5
"""

DAILY_VOLUME_SQL = NEWS_SQL + f""",
w AS (SELECT stock_symbol, CAST(event_time AS DATE) AS day, headline FROM news
      WHERE stock_symbol IS NOT NULL AND event_time >= {_WEEK}),
b AS (SELECT stock_symbol, min(day) AS lo, max(day) AS hi FROM w GROUP BY stock_symbol),
g AS (SELECT stock_symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT stock_symbol, day, count(headline) AS n FROM w GROUP BY ALL)
SELECT g.stock_symbol, g.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.stock_symbol = c.stock_symbol AND g.day = c.day
"""

HOURLY_VOLUME_SQL = NEWS_SQL + f""",
w AS (SELECT stock_symbol, date_trunc('hour', event_time) AS hour, headline FROM news
      WHERE stock_symbol IS NOT NULL AND event_time >= {_WEEK}),
b AS (SELECT stock_symbol, min(hour) AS lo, max(hour) AS hi FROM w GROUP BY stock_symbol),
g AS (SELECT stock_symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b),
c AS (SELECT stock_symbol, hour, count(headline) AS n FROM w GROUP BY ALL)
SELECT g.stock_symbol, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.stock_symbol = c.stock_symbol AND g.hour = c.hour
"""

HOURLY_SENTIMENT_SQL = NEWS_SQL + f""",
w AS (SELECT stock_symbol, date_trunc('hour', event_time) AS hour, sentiment FROM news
      WHERE stock_symbol IS NOT NULL AND event_time >= {_DAY}
        AND date_trunc('hour', event_time) <= date_trunc('hour', TIMESTAMP '{AS_OF_SQL}')),
s AS (SELECT DISTINCT stock_symbol FROM w),
g AS (SELECT stock_symbol, unnest(generate_series(date_trunc('hour', {_DAY}),
        date_trunc('hour', TIMESTAMP '{AS_OF_SQL}'), INTERVAL 1 HOUR)) AS hour FROM s),
c AS (SELECT stock_symbol, hour,
        count(*) FILTER (WHERE sentiment = 'positive') AS positive,
        count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
        count(*) FILTER (WHERE sentiment = 'negative') AS negative
      FROM w GROUP BY ALL)
SELECT g.stock_symbol, g.hour,
  CAST(coalesce(c.positive, 0) AS BIGINT) AS positive,
  CAST(coalesce(c.neutral, 0) AS BIGINT) AS neutral,
  CAST(coalesce(c.negative, 0) AS BIGINT) AS negative
FROM g LEFT JOIN c ON g.stock_symbol = c.stock_symbol AND g.hour = c.hour
"""

HOURLY_BASELINE_SQL = NEWS_SQL + f""",
a AS (SELECT stock_symbol,
        count(headline) FILTER (WHERE event_time >= {_WEEK}) AS headlines,
        min(date_trunc('hour', event_time)) FILTER (WHERE event_time >= {_WEEK}) AS lo,
        max(date_trunc('hour', event_time)) FILTER (WHERE event_time >= {_WEEK}) AS hi
      FROM news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol),
h AS (SELECT stock_symbol, CAST(headlines AS BIGINT) AS headlines,
        CAST(coalesce(date_diff('hour', lo, hi) + 1, 0) AS BIGINT) AS hours FROM a)
SELECT stock_symbol, headlines, hours,
  CASE WHEN hours > 0 THEN headlines / hours ELSE 0.0 END AS avg_hourly FROM h
"""

# Both alerts per symbol, with the figures behind them.
_ALERT_BOARD_BODY = f""",
w AS (SELECT stock_symbol, date_trunc('hour', event_time) AS hour, headline FROM news
      WHERE stock_symbol IS NOT NULL AND event_time >= {_WEEK}),
hc AS (SELECT stock_symbol, hour, count(headline) AS n FROM w GROUP BY ALL),
sp AS (SELECT stock_symbol, min(hour) AS first_hour, max(hour) AS last_hour, sum(n) AS total,
         arg_max(n, hour) AS last_n FROM hc GROUP BY stock_symbol),
pr AS (SELECT stock_symbol,
         count(*) FILTER (WHERE event_time >= {_LAST}) AS last_rows,
         count(*) FILTER (WHERE event_time >= {_LAST} AND sentiment = 'positive') AS last_pos,
         count(*) FILTER (WHERE event_time >= {_LAST} AND sentiment = 'negative') AS last_neg,
         count(*) FILTER (WHERE event_time >= {_PREV} AND event_time < {_LAST}) AS prev_rows,
         count(*) FILTER (WHERE event_time >= {_PREV} AND event_time < {_LAST} AND sentiment = 'positive') AS prev_pos,
         count(*) FILTER (WHERE event_time >= {_PREV} AND event_time < {_LAST} AND sentiment = 'negative') AS prev_neg
       FROM news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol),
board AS (
  SELECT pr.stock_symbol, sp.last_hour,
    CAST(coalesce(sp.last_n, 0) AS BIGINT) AS last_count,
    coalesce(sp.total / (date_diff('hour', sp.first_hour, sp.last_hour) + 1), 0.0) AS avg_hourly,
    CAST(pr.last_rows AS BIGINT) AS last_rows, CAST(pr.prev_rows AS BIGINT) AS prev_rows,
    CASE WHEN pr.prev_pos + pr.prev_neg > 0 THEN pr.prev_pos / (pr.prev_pos + pr.prev_neg) END AS prev_ratio,
    CASE WHEN pr.last_pos + pr.last_neg > 0 THEN pr.last_pos / (pr.last_pos + pr.last_neg) ELSE 0.0 END AS last_ratio
  FROM pr LEFT JOIN sp ON pr.stock_symbol = sp.stock_symbol),
flags AS (
  SELECT *,
    coalesce(avg_hourly > 0 AND last_count > 2 * avg_hourly, false) AS is_spike,
    coalesce(last_rows > 0 AND prev_rows > 0 AND prev_ratio IS NOT NULL
             AND abs(last_ratio - prev_ratio) > 0.5, false) AS is_shift
  FROM board)
"""

ALERT_BOARD_SQL = NEWS_SQL + _ALERT_BOARD_BODY + """
SELECT stock_symbol, last_hour, last_count, avg_hourly, is_spike, prev_ratio, last_ratio, is_shift FROM flags
"""

VOLUME_SPIKES_SQL = NEWS_SQL + _ALERT_BOARD_BODY + """
SELECT stock_symbol, last_hour, last_count, avg_hourly, is_spike FROM flags
"""

POSITIVE_RATIO_SQL = NEWS_SQL + _ALERT_BOARD_BODY + """
SELECT stock_symbol, prev_rows, last_rows, prev_ratio, last_ratio FROM flags
"""

SENTIMENT_SHIFTS_SQL = NEWS_SQL + _ALERT_BOARD_BODY + """
SELECT stock_symbol, prev_ratio, last_ratio, is_shift FROM flags
"""

ALERT_MESSAGES_SQL = NEWS_SQL + _ALERT_BOARD_BODY + """
SELECT 'volume_spike' AS kind, stock_symbol,
  printf('Volume spike detected for %s: %d headlines in last hour (avg: %.1f)', stock_symbol, last_count, round(avg_hourly, 1)) AS message
FROM flags WHERE is_spike
UNION ALL
SELECT 'sentiment_shift' AS kind, stock_symbol,
  printf('Sentiment shift detected for %s: Positive ratio changed from %.2f to %.2f', stock_symbol, round(prev_ratio, 2), round(last_ratio, 2)) AS message
FROM flags WHERE is_shift
"""

SOURCE_SENTIMENT_MIX_SQL = NEWS_SQL + f"""
SELECT source, CAST(count(*) AS BIGINT) AS rows,
  count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share,
  count(*) FILTER (WHERE sentiment = 'neutral') / count(*) AS neutral_share,
  count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_share
FROM news WHERE source IS NOT NULL AND event_time >= {_WEEK} GROUP BY source
"""
