"""Lexicon sentiment scoring of comment text, entirely in Spark SQL.

The scorer follows the rule-based approach of Hutto and Gilbert (ICWSM
2014) over a caller-supplied ``(token, kind, weight)`` table whose kinds are
``valence``, ``booster``, ``negator`` and ``contrast``. Cleaned text has no
capitals or punctuation left, so the rules that apply are:

* a booster directly before a valence word adds its weight away from zero
  (subtracts from a negative valence, adds otherwise);
* a negator among the three tokens before it multiplies it by -0.74;
* with a contrast word in the text, valences before the first one are
  halved and those after it weigh 1.5 times;
* the sum ``s`` is normalised to ``s / sqrt(s^2 + 15)``; no valence word
  gives 0.0.

Plan: Spark builds the lexicon once into a table of small maps, indexed by
a hash of the token, and every text's tokens are looked up in it row by row.
Scoring therefore adds no shuffle, however often a text repeats, and a
lookup takes the same time in a short lexicon and a long one. A lexicon is a
list of words, so its size is bounded by a language's vocabulary and not by
the number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import clean_comment
from newsflow.sources.sizing import spread

NEGATION_FACTOR = -0.74
NEGATION_REACH = 3
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
NORMALISATION_ALPHA = 15.0

# Maps that the lexicon's entries are dealt over.
LOOKUP_CELLS = 1 << 14


def tokenize(text: Column) -> Column:
    """Whitespace-separated tokens, empty tokens dropped."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != F.lit(""))


def _score_hits(scored: DataFrame, hits: str, out: str) -> DataFrame:
    """Add ``out``, the normalised score of each row's lexicon ``hits``.

    The hits are sorted by position. Positions are unique, so a booster
    directly before a valence word can only be the previous hit, and a
    negator within three tokens only one of the three previous hits: each
    valence looks at a fixed number of neighbours, and a text with many
    hits is scored in linear time. Shared values get their own projection
    so that they are computed once per row.
    """
    step1 = scored.withColumn("_sorted", F.array_sort(F.col(hits))).withColumn(
        "_contrast",
        F.array_min(F.transform(F.filter(F.col(hits), lambda x: x["kind"] == "contrast"), lambda x: x["pos"])),
    )
    sorted_hits = F.col("_sorted")

    def value(h: Column, i: Column) -> Column:
        prev = [F.get(sorted_hits, i - k) for k in range(1, NEGATION_REACH + 1)]
        boost = F.when(
            (prev[0]["kind"] == "booster") & (prev[0]["pos"] == h["pos"] - 1), prev[0]["weight"]
        ).otherwise(F.lit(0.0))
        boosted = F.when(h["weight"] < 0, h["weight"] - boost).otherwise(h["weight"] + boost)
        negated = F.lit(False)
        for p in prev:
            negated = negated | F.coalesce(
                (p["kind"] == "negator") & (p["pos"] >= h["pos"] - NEGATION_REACH), F.lit(False)
            )
        fc = F.col("_contrast")
        contrast = (
            F.when(fc.isNull(), F.lit(1.0))
            .when(h["pos"] < fc, F.lit(BEFORE_CONTRAST))
            .otherwise(F.lit(AFTER_CONTRAST))
        )
        v = boosted * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0)) * contrast
        return F.when(h["kind"] == "valence", v)

    step2 = step1.withColumn(
        "_values", F.filter(F.transform(sorted_hits, value), lambda v: v.isNotNull())
    ).withColumn("_sum", F.aggregate(F.col("_values"), F.lit(0.0), lambda acc, x: acc + x))
    s = F.col("_sum")
    empty = F.coalesce(F.size("_values"), F.lit(0)) == 0
    score = F.when(empty, F.lit(0.0)).otherwise(s / F.sqrt(s * s + NORMALISATION_ALPHA))
    return step2.withColumn(out, score).drop("_sorted", "_contrast", "_values", "_sum")


def _cell(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(LOOKUP_CELLS)).cast("int")


def lookup_table(lexicon: DataFrame) -> DataFrame:
    """The lexicon as one value: an array of ``token -> struct(kind, weight)`` maps.

    A token's map stands at the place its hash gives. Of a repeated token the
    entry with the smallest kind, then weight, counts. Null tokens are skipped,
    and so are valence words and boosters without a weight.
    """
    weighted = F.col("kind").isin("valence", "booster")
    entries = (
        lexicon.where(F.col("token").isNotNull() & F.col("kind").isNotNull() & (~weighted | F.col("weight").isNotNull()))
        .groupBy("token")
        .agg(F.min(F.struct("kind", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"))).alias("entry"))
    )
    filled = entries.groupBy(_cell(F.col("token")).alias("cell")).agg(F.collect_list(F.struct("token", "entry")).alias("entries"))
    cells = lexicon.sparkSession.range(LOOKUP_CELLS).select(F.col("id").cast("int").alias("cell")).join(filled, "cell", "left")
    in_order = F.array_sort(F.collect_list(F.struct("cell", "entries")))
    return cells.agg(F.transform(in_order, lambda c: F.map_from_entries(c["entries"])).alias("lookup"))


def _hits(tokens: Column, lookup: Column) -> Column:
    tagged = F.transform(
        F.transform(tokens, lambda w: F.try_element_at(F.get(lookup, _cell(w)), w)),
        lambda e, i: F.when(
            e.isNotNull(), F.struct(i.alias("pos"), e["kind"].alias("kind"), e["weight"].alias("weight"))
        ),
    )
    return F.filter(tagged, lambda x: x.isNotNull())


def lexicon_scores(
    texts: DataFrame,
    keys: list[str],
    text_col: str,
    lexicon: DataFrame,
    carry: list[str] | None = None,
    score_col: str = "score",
) -> DataFrame:
    """Score ``text_col`` on every row of ``texts``.

    Returns the ``keys`` and ``carry`` columns with the score, one row per
    input row. Null or empty text scores 0.0.
    """
    keep = list(dict.fromkeys([*keys, *(carry or [])]))
    looked_up = texts.withColumn("_lookup", lookup_table(lexicon).scalar())
    with_hits = looked_up.select(*keep, _hits(tokenize(F.col(text_col)), F.col("_lookup")).alias("_hits"))
    return _score_hits(with_hits, "_hits", score_col).select(*keep, score_col)


def distinct_comment_scores(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct cleaned text of the non-null comment bodies.

    Spam repeats collapse in the ``distinct`` before any token work; the
    ``distinct`` is the plan's only shuffle.
    """
    texts = (
        spread(comments.where(F.col("comment_body").isNotNull()))
        .select(clean_comment("comment_body").alias("cleaned_comment"))
        .distinct()
    )
    return lexicon_scores(texts, ["cleaned_comment"], "cleaned_comment", lexicon)


def score_comments(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every comment with a non-null body, its cleaned text and its score.

    Scoring is row-local, so the job is a scan, a filter and a projection.
    """
    rows = spread(comments.where(F.col("comment_body").isNotNull())).select(
        "stock_symbol",
        "timestamp_utc",
        "comment_body",
        clean_comment("comment_body").alias("cleaned_comment"),
    )
    return lexicon_scores(
        rows,
        ["stock_symbol", "timestamp_utc", "comment_body", "cleaned_comment"],
        "cleaned_comment",
        lexicon,
        score_col="sentiment_score",
    )


def comment_sentiment_by_symbol(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per symbol: comment count and mean, min and max score.

    Comments are first counted per (symbol, cleaned text), so repeated
    spam is scored once per symbol and weighted by its count.
    """
    pairs = (
        spread(comments.where(F.col("comment_body").isNotNull() & F.col("stock_symbol").isNotNull()))
        .groupBy("stock_symbol", clean_comment("comment_body").alias("cleaned_comment"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    scored = lexicon_scores(pairs, ["stock_symbol", "cleaned_comment"], "cleaned_comment", lexicon, carry=["_n"])
    return scored.groupBy("stock_symbol").agg(
        F.sum("_n").alias("comments"),
        (F.sum(F.col("score") * F.col("_n")) / F.sum("_n")).alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def news_comment_sentiment(news: DataFrame, by_symbol: DataFrame) -> DataFrame:
    """News sentiment per symbol beside the forum sentiment per symbol."""
    label = F.col("sentiment")
    news_side = (
        news.where(F.col("stock_symbol").isNotNull())
        .groupBy("stock_symbol")
        .agg(
            F.count(F.lit(1)).alias("news_rows"),
            F.count_if(F.coalesce(label == "positive", F.lit(False))).alias("_pos"),
            F.count_if(F.coalesce(label.isin("positive", "neutral", "negative"), F.lit(False))).alias("_lab"),
        )
    )
    comment_side = by_symbol.select("stock_symbol", "comments", "mean_score")
    joined = news_side.join(comment_side, "stock_symbol", "full_outer")
    return joined.select(
        "stock_symbol",
        F.coalesce(F.col("news_rows"), F.lit(0)).cast("long").alias("news_rows"),
        F.try_divide(F.col("_pos"), F.col("_lab")).cast("double").alias("news_positive_share"),
        F.coalesce(F.col("comments"), F.lit(0)).cast("long").alias("comments"),
        "mean_score",
    )
