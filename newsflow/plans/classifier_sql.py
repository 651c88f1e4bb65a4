"""DuckDB statements of the corpus jobs, used to check the Spark jobs."""

CORPUS_CLEAN_SQL = """
SELECT sentiment, text FROM labelled_headlines
WHERE sentiment IS NOT NULL AND text IS NOT NULL AND sentiment IN ('positive', 'negative', 'neutral')
"""

LABEL_INDEX_SQL = """
WITH c AS (SELECT sentiment, CAST(count(*) AS BIGINT) AS n FROM labelled_headlines
           WHERE sentiment IS NOT NULL AND text IS NOT NULL AND sentiment IN ('positive', 'negative', 'neutral')
           GROUP BY sentiment)
SELECT sentiment, n, CAST(row_number() OVER (ORDER BY n DESC, sentiment ASC) - 1 AS INTEGER) AS label_index FROM c
"""

# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")),
# the 181 words the classifier removes, in that list's order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against between "
    "into through during before after above below to from up down in out on off over under again "
    "further then once here there when where why how all any both each few more most other some "
    "such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't "
    "doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Tokens: lower-case, split at every single whitespace character (space, tab,
# newline, VT, FF, CR); leading and inner empty tokens stay, trailing ones go;
# a text without whitespace is one token (an empty text gives [""]).
_TOKENS = r"""
parts AS (SELECT text, string_split_regex(lower(text), '[ \t\n\x0B\f\r]') AS p FROM texts),
tokens AS (
  SELECT text,
    CASE WHEN NOT regexp_matches(text, '[ \t\n\x0B\f\r]') THEN [lower(text)]
         ELSE p[1:coalesce(list_max(list_transform(generate_series(1, len(p)),
                                                   lambda i: CASE WHEN p[i] <> '' THEN i END)), 0)]
    END AS words
  FROM parts),
filtered AS (
  SELECT text, words, list_filter(words, lambda w: NOT list_contains(""" + _STOP_LIST + """, w)) AS filtered
  FROM tokens)
"""

HEADLINE_TOKENS_SQL = """
WITH texts AS (SELECT DISTINCT text FROM labelled_headlines WHERE text IS NOT NULL),
""" + _TOKENS + """
SELECT text, words, filtered FROM filtered
"""

IDF_WEIGHTS_SQL = """
WITH texts AS (
  SELECT row_number() OVER () AS doc, text FROM labelled_headlines
  WHERE sentiment IS NOT NULL AND text IS NOT NULL AND sentiment IN ('positive', 'negative', 'neutral')),
parts AS (SELECT doc, text, string_split_regex(lower(text), '[ \t\n\x0B\f\r]') AS p FROM texts),
tokens AS (
  SELECT doc,
    CASE WHEN NOT regexp_matches(text, '[ \t\n\x0B\f\r]') THEN [lower(text)]
         ELSE p[1:coalesce(list_max(list_transform(generate_series(1, len(p)),
                                                   lambda i: CASE WHEN p[i] <> '' THEN i END)), 0)]
    END AS words
  FROM parts),
terms AS (
  SELECT DISTINCT doc, unnest(list_filter(words, lambda w: NOT list_contains(""" + _STOP_LIST + """, w))) AS term
  FROM tokens),
df AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM terms GROUP BY term),
n AS (SELECT count(*) AS n FROM texts)
SELECT term, df, ln((n + 1) / (df + 1)) AS idf FROM df, n
"""
