"""Corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.decontamination import find_leaks
from newsflow.llm.hamming_search import nearest_codes, sign_code
from newsflow.llm.jaccard_join import near_copies
from newsflow.llm.line_runs import drop_repeated_lines
from newsflow.llm.packing import shard_by_bytes
from newsflow.llm.phrases import drop_repeated_passages
from newsflow.llm.pieces import decode_pieces, encode_pieces
from newsflow.llm.quality import fit_quality, keep_views, score_quality
from newsflow.llm.ranked_search import index_documents, search
from newsflow.llm.secret_scan import scan_secrets
from newsflow.llm.token_files import read_token_files, tokenizer_path, with_starts, write_token_files
from newsflow.session import run_dir
from newsflow.sources import read_table

SHARDS = 16
BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
WORD_BPE, CONTEXT_TOKENS = "word_bpe_49k.json", 2048
EMBEDDING_BITS = 64
MIN_QUALITY = 0.5
BASE_KINDS = ("assign", "access", "hex")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for training text: 1 for good documents that aren't toxic."""
    good = (F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    return read_table(spark, data_dir, "labels").select("doc_id", good.cast("int").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good, non-toxic text, and whether to keep it."""
    views = keep_views(read_table(spark, data_dir, "documents"))
    scored = score_quality(views, fit_quality(views, clean_labels(spark, data_dir)))
    return scored.select("doc_id", "quality", (F.coalesce("quality", F.lit(1.0)) >= MIN_QUALITY).alias("keep"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents over 16 shards of nearly equal bytes, equal texts together."""
    placed = shard_by_bytes(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and the number of other texts that are similar to it."""
    return near_copies(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus into binary record files, read them back, and locate each document in the id stream."""
    folder = run_dir(spark, "token-files")
    index = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path(BYTE_BPE), BYTE_BPE_END)
    return with_starts(read_token_files(index, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by their components' signs, for every row whose id is divisible by 100."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code("embedding", EMBEDDING_BITS).alias("code")
    )
    return nearest_codes(codes, codes.where("id % 100 = 0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    Spans are written as kind:start:end; ``base_sha256`` digests those of the
    three general kinds, ``spans`` lists those with checksums too.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = {f"n_{k}": F.expr(f"size(filter(secrets, s -> s.kind = '{k}'))").cast("long") for k in BASE_KINDS}
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best piece segmentations of every document, and whether the best one decodes to its text."""
    model = tokenizer_path(PIECE_MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model, "decoded")
    return decoded.select("doc_id", "ids", "score", "others", F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the passage and its alignment score."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, how many of them stand in passages of earlier documents, and a digest of the others."""
    cut = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search(index_documents(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
