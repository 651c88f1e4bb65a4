"""DuckDB statements of the comment jobs, used to check the Spark jobs."""

# Cleaning: lower-case, drop "http" plus the following non-whitespace run,
# keep ASCII letters and whitespace (space, tab, newline, VT, FF, CR).
# Scoring: booster before, negator within three tokens before, contrast
# halves before / 1.5x after the first contrast word; s / sqrt(s^2 + 15).
_SCORE_BODY = r"""
t AS (SELECT key, list_filter(string_split_regex(cleaned, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks FROM texts),
p AS (SELECT key, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos FROM t),
h AS (SELECT p.key, p.pos, l.kind, coalesce(l.weight, 0.0) AS weight FROM p JOIN lexicon l ON p.token = l.token),
v AS (
  SELECT h.key, h.pos, h.weight AS base,
    coalesce((SELECT sum(b.weight) FROM h b WHERE b.key = h.key AND b.kind = 'booster' AND b.pos = h.pos - 1), 0.0) AS boost,
    EXISTS (SELECT 1 FROM h n WHERE n.key = h.key AND n.kind = 'negator' AND n.pos BETWEEN h.pos - 3 AND h.pos - 1) AS negated,
    (SELECT min(x.pos) FROM h x WHERE x.key = h.key AND x.kind = 'contrast') AS fc
  FROM h WHERE h.kind = 'valence'),
vv AS (
  SELECT key, (CASE WHEN base < 0 THEN base - boost ELSE base + boost END)
      * (CASE WHEN negated THEN -0.74 ELSE 1.0 END)
      * (CASE WHEN fc IS NULL THEN 1.0 WHEN pos < fc THEN 0.5 ELSE 1.5 END) AS v
  FROM v),
s AS (SELECT key, sum(v) AS s FROM vv GROUP BY key),
scores AS (
  SELECT texts.*, CASE WHEN s.s IS NULL THEN 0.0 ELSE s.s / sqrt(s.s * s.s + 15) END AS score
  FROM texts LEFT JOIN s ON texts.key = s.key)
"""

_CLEAN = r"""regexp_replace(regexp_replace(lower(comment_body), 'http[^ \t\n\x0B\f\r]+', '', 'g'), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')"""

LEXICON_SCORE_SQL = f"""
WITH texts AS (SELECT DISTINCT {_CLEAN} AS cleaned, {_CLEAN} AS key
               FROM forum_comments WHERE comment_body IS NOT NULL),
""" + _SCORE_BODY + """
SELECT cleaned AS cleaned_comment, score FROM scores
"""

SCORE_COMMENTS_SQL = f"""
WITH texts AS (SELECT stock_symbol, timestamp_utc, comment_body, {_CLEAN} AS cleaned, row_number() OVER () AS key
               FROM forum_comments WHERE comment_body IS NOT NULL),
""" + _SCORE_BODY + """
SELECT stock_symbol, timestamp_utc, comment_body, cleaned AS cleaned_comment, score AS sentiment_score FROM scores
"""

COMMENT_SENTIMENT_BY_SYMBOL_SQL = f"""
WITH texts AS (SELECT stock_symbol, {_CLEAN} AS cleaned, row_number() OVER () AS key
               FROM forum_comments WHERE comment_body IS NOT NULL AND stock_symbol IS NOT NULL),
""" + _SCORE_BODY + """
SELECT stock_symbol, CAST(count(*) AS BIGINT) AS comments, avg(score) AS mean_score,
  min(score) AS min_score, max(score) AS max_score
FROM scores GROUP BY stock_symbol
"""

NEWS_COMMENT_SENTIMENT_SQL = f"""
WITH texts AS (SELECT stock_symbol, {_CLEAN} AS cleaned, row_number() OVER () AS key
               FROM forum_comments WHERE comment_body IS NOT NULL AND stock_symbol IS NOT NULL),
""" + _SCORE_BODY + """,
cs AS (SELECT stock_symbol, count(*) AS comments, avg(score) AS mean_score FROM scores GROUP BY stock_symbol),
ns AS (SELECT stock_symbol, count(*) AS news_rows,
         count(*) FILTER (WHERE sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE sentiment IN ('positive', 'neutral', 'negative')) AS lab
       FROM scored_news WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)
SELECT coalesce(ns.stock_symbol, cs.stock_symbol) AS stock_symbol,
  CAST(coalesce(ns.news_rows, 0) AS BIGINT) AS news_rows,
  CASE WHEN ns.lab > 0 THEN ns.pos / ns.lab END AS news_positive_share,
  CAST(coalesce(cs.comments, 0) AS BIGINT) AS comments, cs.mean_score
FROM ns FULL OUTER JOIN cs ON ns.stock_symbol = cs.stock_symbol
"""
