"""Delete later copies of repeated runs of lines.

Every line starts a suffix of its document's line sequence. Prefix doubling
ranks the suffixes by their first 1, 2, 4, ... lines: two suffixes with equal
ranks at ``k`` lines, and equal ranks ``k`` lines further on, are equal over
``2k``. Suffixes that share a rank are an interval of the suffix array whose
common prefix has at least that many lines. Overlapping repeats in a document
join to its maximal repeated runs.

A line of several words says enough to be a run by itself, and so does a
document's only line where it is the whole of another document too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.store import keep

BUCKETS = 1024

# A line ends where the next one that isn't blank begins, so blank lines belong to the line before.
LINE_BREAK = r"\n(?=[^\S\n]*\S)"

# Scripts written without spaces: each of their characters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORD = rf"\s*+(?:[{UNSPACED}]|[^\s{UNSPACED}]++)"


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by (head, tail) and drop those that no other one equals.

    A rank is the number of repeated suffixes that sort before it. It is
    summed up over the distinct pairs, first within ranges and then over
    them, so a pair may be as frequent as it likes.
    """
    pairs = suffixes.groupBy("head", "tail").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "line")).alias("first"))
    pairs = pairs.where("n > 1").withColumn("range", F.shiftright(F.xxhash64("head"), 54))
    before = pairs.groupBy("range").agg(F.sum("n").alias("size"))
    before = before.select("range", F.expr("sum(size) OVER (ORDER BY range) - size").alias("before"))
    within = Window.partitionBy("range").orderBy(F.xxhash64("head"), "head", "tail")
    ranks = pairs.join(before, "range").select(
        "head", "tail", "first", (F.col("before") + F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("rank")
    )
    return suffixes.join(ranks, ["head", "tail"]).drop("head", "tail")


def repeated_runs(docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """Lines that belong to a later copy of a run.

    A run has at least ``min_lines`` lines, or is one line of at least
    ``min_words`` words. A document of one shorter line is a copy of others
    that are the same line and no more. Returns doc_id, key (of the row's id
    and text) and lines, the indices of the lines to delete. The first copy,
    by doc_id and place, stays.
    """
    long = F.col("body").rlike(rf"\A(?:{WORD}){{{min_words}}}")
    lines = (
        docs.where(F.col(text) != "")
        .select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text).alias("key"), F.col(text).alias("text"))
        .select("doc_id", "key", (~F.col("text").rlike(LINE_BREAK)).alias("whole"), F.posexplode(F.split("text", LINE_BREAK)).alias("line", "body"))
        .select("doc_id", "key", "line", "whole", F.xxhash64(F.rtrim("body", F.lit(" \t\n\v\f\r"))).alias("head"), long.alias("long"))
        .select("doc_id", "key", "line", "head", (F.col("whole") & ~F.col("long") & F.lit(min_lines > 1)).cast("long").alias("tail"), F.expr("long OR whole").alias("alone"))
        .dropDuplicates(["key", "line"])
    )
    ranks, length = keep(_ranked(keep(lines, "lines")), "line-ranks"), 1
    single = _later(ranks.where("alone"), 1)
    while length < min_lines:
        step = min(length, min_lines - length)
        ahead = ranks.select("key", (F.col("line") - step).alias("line"), F.col("rank").alias("tail"))
        pairs = ranks.select("doc_id", "key", "line", F.col("rank").alias("head")).join(ahead, ["key", "line"])
        ranks, length = keep(_ranked(pairs), "line-ranks"), length + step
    covered = _later(ranks, min_lines).unionAll(single)
    return covered.groupBy("doc_id", "key").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _later(ranks: DataFrame, length: int) -> DataFrame:
    """The lines of all runs of ``length`` lines but the first of each rank."""
    later = ranks.where(~F.struct("doc_id", "key", "line").eqNullSafe(F.col("first")))
    return later.select("doc_id", "key", F.explode(F.sequence("line", F.col("line") + (length - 1))).alias("line"))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 2, id_col: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """``docs`` without later copies of repeated line runs, and columns
    n_lines and n_removed (which replace any of those names).

    A line of ``min_words`` words or more goes wherever it repeats, a shorter
    one only within a run of ``min_lines`` lines or as a whole document. White space at a line's end doesn't count. A document made of copies only
    ends up with empty text. Null and empty texts stay as they are, with no
    lines; rows repeated as a whole are one document and stay equal.
    """
    runs = repeated_runs(docs, min_lines, id_col, text, min_words).select(F.col("key").alias("_key"), F.col("lines").alias("_gone"))
    body = docs.withColumn("_key", F.xxhash64(id_col, text)).join(runs, "_key", "left")
    lines = F.split(F.col(text), LINE_BREAK)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return (
        body.withColumn("n_lines", F.when(F.coalesce(F.col(text), F.lit("")) == "", 0).otherwise(F.size(lines)))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
        .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
        .drop("_key", "_gone")
    )
