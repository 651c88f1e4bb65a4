"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their piece ids. ``run`` writes every stage's result to the
shared folder, so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.decontamination import find_leaks
from newsflow.llm.jaccard_join import near_copies
from newsflow.llm.line_runs import drop_repeated_lines
from newsflow.llm.pieces import encode_pieces
from newsflow.llm.quality import fit_quality, score_quality
from newsflow.llm.queries import MIN_QUALITY, PIECE_MODEL, clean_labels
from newsflow.llm.store import keep
from newsflow.llm.token_files import tokenizer_path
from newsflow.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without usable labels, keep all."""
    scored = score_quality(docs, fit_quality(docs, clean_labels(spark, data_dir)))
    return scored.where(F.coalesce("quality", F.lit(1.0)) >= MIN_QUALITY).select(docs.columns)


def drop_line_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents that held nothing else."""
    cut = drop_repeated_lines(docs).where("n_removed = 0 OR text <> ''")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, once."""
    firsts = near_copies(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("_first"))
    return docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    # Ids may be null or shared, so a row goes by its id and text.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(rows, read_table(spark, data_dir, "benchmark"), id_col="_row").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, with its next best segmentations."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_line_copies),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
