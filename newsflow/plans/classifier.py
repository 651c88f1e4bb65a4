"""Classifier jobs: corpus preparation, training, evaluation and scoring.

The fitted model is saved under the shared checkpoint folder, in a new
folder per training run for each corpus location and content; the newest
complete one replaces earlier ones for every reader. Jobs that score load it
and train only when no model has been saved yet or the corpus has changed.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from newsflow.operators import classifier as clf
from newsflow.session import checkpoint_root, child_dirs, create_empty, path_exists, use_utc
from newsflow.sources.sizing import spread
from newsflow.sources.tables import read_labelled_csv, read_table, table_path

# File that marks a model whose every part has been saved.
COMPLETE = "_COMPLETE"

# L2 regularisation strengths to choose from, and parts of the corpus that each are judged by a model of the others.
L2_STRENGTHS, TUNING_FOLDS = (0.0, 0.001, 0.01, 0.1), 3


def load_training_file(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Add a headerless Latin-1 training file to the corpus that the classifier jobs read under ``data_dir``."""
    read_labelled_csv(spark, path).write.mode("append").parquet(table_path(data_dir, "labelled_headlines"))
    return read_table(spark, data_dir, "labelled_headlines")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned labelled corpus: complete rows with an exact label."""
    return clf.clean_corpus(read_table(spark, data_dir, "labelled_headlines"))


def model_root(spark: SparkSession, data_dir: str) -> str:
    """The folder holding the models trained on ``data_dir``'s corpus as it is now."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    row_hash = F.xxhash64("sentiment", "text")
    content = corpus(spark, data_dir).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0)), F.coalesce(F.bit_xor(row_hash), F.lit(0))
    )
    version = hashlib.sha1(repr(tuple(map(int, content.first()))).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/newsflow/models/headline-{digest}/corpus-{version}"


def model_path(spark: SparkSession, data_dir: str) -> str | None:
    """The newest completely saved model for ``data_dir``, or None."""
    root = model_root(spark, data_dir)
    for name in reversed(child_dirs(spark, root)):
        if name.startswith("trained=") and path_exists(spark, f"{root}/{name}/{COMPLETE}"):
            return f"{root}/{name}"
    return None


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the training split, save it as the newest model, return model and splits."""
    train, test = clf.split_corpus(corpus(spark, data_dir))
    model = fit_cached(train)
    save_as_newest(spark, data_dir, model)
    return model, train, test


def fit_cached(train: DataFrame, **settings: float) -> PipelineModel:
    """Fit on rows that are read once."""
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return clf.fit(train, **settings)
    finally:
        train.unpersist()


def save_as_newest(spark: SparkSession, data_dir: str, model: PipelineModel) -> None:
    """Save a model for ``data_dir``, where it replaces earlier ones for every job that loads it."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{model_root(spark, data_dir)}/trained={stamp}-{uuid.uuid4().hex[:8]}"
    clf.save_model(model, path)
    create_empty(spark, f"{path}/{COMPLETE}")


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Load the newest saved model, training and saving one first if there is none."""
    path = model_path(spark, data_dir)
    if path is None:
        train_and_save(spark, data_dir)
        path = model_path(spark, data_dir)
    return clf.load_model(path)


def corpus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus after the input guards."""
    return corpus(spark, data_dir).select("sentiment", "text")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's label numbering, most frequent label first."""
    return clf.label_index(corpus(spark, data_dir))


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and stop-word-free tokens of each distinct corpus text."""
    return clf.headline_tokens(read_table(spark, data_dir, "labelled_headlines").select("text"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts of each distinct corpus text."""
    return clf.term_frequencies(read_table(spark, data_dir, "labelled_headlines").select("text"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of every term over the cleaned corpus."""
    return clf.idf_weights(corpus(spark, data_dir))


def corpus_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus with the held-out rows marked."""
    train, test = clf.split_corpus(corpus(spark, data_dir).select("sentiment", "text"))
    return train.withColumn("is_test", F.lit(False)).unionByName(test.withColumn("is_test", F.lit(True)))


def train_headline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate on the held-out rows, save; one row of figures."""
    use_utc(spark)
    model, train, test = train_and_save(spark, data_dir)
    scored = clf.predict(model, test)
    figures = (
        train.agg(F.count(F.lit(1)).alias("n_train"))
        .join(scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(
            (F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy")))
    )
    order = F.array(*[F.lit(lbl) for lbl in clf.model_labels(model)])
    return figures.select("n_train", "n_test", "accuracy", order.alias("label_order"))


def tune_headline_classifier(spark: SparkSession, data_dir: str, strengths: tuple[float, ...] = L2_STRENGTHS) -> DataFrame:
    """Accuracy of each regularisation strength over three folds; the best one's model is trained on all rows and saved."""
    use_utc(spark)
    rows = corpus(spark, data_dir).select("sentiment", "text")
    right = clf.cross_validate(rows, strengths, TUNING_FOLDS)
    n = rows.count()
    # A corpus without rows leaves nothing to choose by and nothing to train on.
    best = min(strengths, key=lambda strength: (-right[strength], strength))
    if n:
        save_as_newest(spark, data_dir, fit_cached(rows, reg_param=best))
    figures = [(strength, n, right[strength] / n if n else None, strength == best) for strength in strengths]
    return spark.createDataFrame(figures, "reg_param double, n_scored long, accuracy double, is_best boolean")


def audit_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training headlines with the label that a classifier gives them without having seen them, to find wrong labels."""
    return clf.judge_unseen(corpus(spark, data_dir))


def batch_score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every cleaned corpus row with the saved model."""
    model = saved_model(spark, data_dir)
    scored = clf.predict(model, spread(corpus(spark, data_dir).select("sentiment", "text")))
    return scored.select(
        "sentiment", "text", F.col("predicted").alias("prediction"), "p_positive", "p_neutral", "p_negative"
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out counts per (actual, predicted) label pair."""
    model = saved_model(spark, data_dir)
    _, test = clf.split_corpus(corpus(spark, data_dir))
    return clf.confusion_counts(spark, clf.predict(model, test))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall and F1 per label of the saved classifier."""
    return clf.label_metrics(confusion_counts(spark, data_dir))


def fit_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier's non-zero coefficients and its intercepts."""
    return clf.coefficients(spark, saved_model(spark, data_dir))


def rescore_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how often the current model disagrees with stored sentiment."""
    model = saved_model(spark, data_dir)
    rows = spread(
        read_table(spark, data_dir, "scored_news")
        .where(F.col("headline").isNotNull() & F.col("stock_symbol").isNotNull())
        .select("stock_symbol", "headline", "sentiment")
    )
    scored = clf.predict(model, rows, text_col="headline")
    differs = F.coalesce(F.col("sentiment") != F.col("predicted"), F.lit(True))
    return (
        scored.groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(differs).alias("disagreements"))
        .select("stock_symbol", "rows", "disagreements", (F.col("disagreements") / F.col("rows")).alias("rate"))
    )
