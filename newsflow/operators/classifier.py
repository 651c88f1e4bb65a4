"""The three-class headline sentiment classifier, on Spark ML.

Stages: label index (most frequent label first), lower-case whitespace
tokens, English stop words removed, hashed term counts (262,144 wide),
inverse document frequency, multinomial logistic regression without
regularisation. The fitted ``PipelineModel`` is saved and loaded as one
unit, and scoring (batch or streaming) always decodes predictions through
the model's own label list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StopWordsRemover, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

LABELS = ("positive", "negative", "neutral")
NUM_FEATURES = 262_144
HELD_OUT_FOLDS = 5
SPLIT_SEED = 42
MAX_ITER = 100

# Training rows that a single task takes alone, and the most that each of several tasks takes.
ROWS_OF_ONE_TASK, ROWS_PER_TASK = 100_000, 1_000_000


def name_corpus_columns(df: DataFrame) -> DataFrame:
    """Name the first two columns ``sentiment`` and ``text``; keep the rest."""
    first, second, *rest = df.columns
    return df.toDF("sentiment", "text", *rest)


def drop_incomplete(corpus: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; an empty text is not null."""
    return corpus.na.drop(how="any")


def keep_labels(corpus: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Keep rows whose label is exactly one of ``labels`` (no trimming or case folding)."""
    return corpus.where(F.col("sentiment").isin(*labels))


def clean_corpus(df: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Complete rows whose label is exactly one of ``labels``; repeats stay."""
    return keep_labels(drop_incomplete(name_corpus_columns(df)), labels)


def label_index(corpus: DataFrame) -> DataFrame:
    """Labels numbered from 0 by descending count, ties alphabetical.

    The window runs over the grouped labels (at most a handful of rows).
    """
    counts = corpus.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("sentiment"))
    return counts.select("sentiment", "n", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "words", output_col: str = "filtered_words") -> StopWordsRemover:
    """English stop words, matched case-insensitively; order and repeats kept."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
        caseSensitive=False,
        locale="en_US",
    )


def headline_tokens(texts: DataFrame) -> DataFrame:
    """Distinct non-null texts with their tokens and stop-word-free tokens."""
    distinct = texts.where(F.col("text").isNotNull()).select("text").distinct()
    words = tokenizer().transform(distinct)
    return stop_words_remover(output_col="filtered").transform(words).select("text", "words", "filtered")


def term_frequencies(texts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per distinct text and distinct term: the count and the hashed index."""
    tokens = headline_tokens(texts)
    counts = (
        tokens.select("text", F.explode("filtered").alias("term"))
        .groupBy("text", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    one_term = counts.withColumn("_term", F.array("term"))
    hashed = HashingTF(inputCol="_term", outputCol="_hashed", numFeatures=num_features).transform(one_term)
    return hashed.select("text", "term", F.unwrap_udt("_hashed")["indices"][0].alias("feature_index"), "tf")


def idf_weights(corpus: DataFrame) -> DataFrame:
    """Per term: rows containing it and ``ln((N + 1) / (df + 1))`` over N rows."""
    filtered = stop_words_remover(output_col="filtered").transform(tokenizer().transform(corpus.select("text")))
    n_docs = corpus.select(F.count(F.lit(1))).scalar()
    df = (
        filtered.select(F.explode(F.array_distinct("filtered")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    return df.select("term", "df", F.log((n_docs + 1) / (F.col("df") + 1)).alias("idf"))


def split_corpus(corpus: DataFrame, folds: int = HELD_OUT_FOLDS, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train rows and held-out rows, one in ``folds``, whatever the input's layout.

    Copies of a row are counted, then dealt to the folds in turn from one that
    a seeded hash of the row picks, so a repeated row is in both parts in the
    right shares and every later call holds out the same rows.
    """
    copies = corpus.groupBy(*corpus.columns).agg(F.count(F.lit(1)).alias("_n"))
    first = F.pmod(F.xxhash64(F.lit(seed), *corpus.columns), F.lit(folds))
    held = F.floor((F.col("_n") + first + folds - 1) / folds) - F.floor((first + folds - 1) / folds)
    return _repeated(copies, F.col("_n") - held), _repeated(copies, held)


def _repeated(rows: DataFrame, times: Column, chunk: int = 10_000) -> DataFrame:
    """Each row ``times`` over, without ``_n``; a row repeated very often is made by several tasks."""
    columns = [c for c in rows.columns if c != "_n"]
    counted = rows.withColumn("_times", times.cast("long")).where("_times > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, F.lit(chunk).cast("long"))
    chunks = counted.withColumn("_from", F.explode(starts)).repartition(*columns, "_from")
    n = F.least(F.lit(chunk), F.col("_times") - F.col("_from")).cast("int")
    return chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n))).select(*columns)


def keyed_split(corpus: DataFrame, key: F.Column | None = None, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / held-out split that ignores partitioning.

    Rows whose ``pmod(key, folds)`` is 0 are held out; the default key is
    a hash of the text, so repeated texts always land on the same side.
    """
    k = F.pmod(key if key is not None else F.xxhash64("text"), F.lit(folds))
    return corpus.where(k != 0), corpus.where(k == 0)


def deal_folds(corpus: DataFrame, folds: int, seed: int = SPLIT_SEED) -> DataFrame:
    """The corpus with a ``fold`` from 0 on; copies of a row are dealt to all folds in turn."""
    copies = corpus.groupBy(*corpus.columns).agg(F.count(F.lit(1)).alias("_all"))
    first = F.pmod(F.xxhash64(F.lit(seed), *corpus.columns), F.lit(folds))
    dealt = copies.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    turn = F.pmod(F.col("fold") - first, F.lit(folds))
    return _repeated(dealt.withColumn("_n", F.floor((F.col("_all") + folds - 1 - turn) / folds)).drop("_all"), F.col("_n"))


def fit_tasks(rows: int) -> tuple[int, int]:
    """How many tasks share the training rows, and the depth of the tree that adds up their gradients.

    What is left at the top of the tree goes to the Spark driver in every step
    of a fit. With 28 tasks and depth 3, and four times as many tasks for each
    further level, a single gradient is left, however many rows there are.
    """
    if rows <= ROWS_OF_ONE_TASK:
        return 1, 2
    tasks, depth = 28, 3
    while rows > tasks * ROWS_PER_TASK:
        tasks, depth = 4 * tasks, depth + 1
    return tasks, depth


def fit_each(
    train: DataFrame, strengths: tuple[float, ...], num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER
) -> Iterator[tuple[float, PipelineModel]]:
    """A model for each regularisation strength; they share the stages before the last, which are fitted once.

    Every step of a fit sends a gradient to the Spark driver. Terms that the
    training rows lack have no weight in any model, so they are left out while
    fitting, and a step costs as much as the vocabulary is large.
    """
    tasks, depth = fit_tasks(train.count())
    train = train.coalesce(tasks)
    *stages, last = pipeline(num_features, max_iter).getStages()
    last.setAggregationDepth(depth)
    features = Pipeline(stages=stages).fit(train)
    held = np.flatnonzero(features.stages[-1].docFreq)
    rows = features.transform(train).select("label", narrow("features", held).alias("held_features"))
    rows = (rows.repartition(tasks) if tasks > 1 else rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for strength in strengths:
            fitted = last.copy({last.featuresCol: "held_features", last.regParam: strength}).fit(rows)
            yield strength, PipelineModel([*features.stages, widen(fitted, held, num_features)])
    finally:
        rows.unpersist()


def narrow(features: str, held: np.ndarray) -> Column:
    """Sparse vectors over the features ``held`` (ascending) alone; the others must be absent from every row.

    A row costs as much as it has terms, not as the vocabulary is large.
    """
    width = max(1, len(held))
    return F.udf(lambda v: SparseVector(width, np.searchsorted(held, v.indices), v.values), VectorUDT())(features)


def widen(model: LogisticRegressionModel, held: np.ndarray, num_features: int) -> LogisticRegressionModel:
    """A model of the features ``held`` as one of all features, of which the others have no weight."""
    weights = np.zeros((model.coefficientMatrix.numRows, num_features))
    weights[:, held] = model.coefficientMatrix.toArray()
    matrix = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    sc = SparkSession.active().sparkContext
    java = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        model.uid, _py2java(sc, matrix).compressed(), _py2java(sc, model.interceptVector), model.numClasses, len(weights) > 1
    )
    return model._copyValues(LogisticRegressionModel(java)).setFeaturesCol("features")


def cross_validate(corpus: DataFrame, strengths: tuple[float, ...], folds: int) -> dict[float, int]:
    """How many rows each regularisation strength gets right, each row judged by a model that hasn't seen its fold."""
    dealt = deal_folds(corpus, folds).persist(StorageLevel.MEMORY_AND_DISK)
    right = dict.fromkeys(strengths, 0)
    try:
        for fold in range(folds):
            train, held = dealt.where(F.col("fold") != fold).drop("fold"), dealt.where(F.col("fold") == fold)
            if held.isEmpty() or train.isEmpty():
                continue
            for strength, model in fit_each(train, strengths):
                right[strength] += predict(model, held).where("predicted = sentiment").count()
    finally:
        dealt.unpersist()
    return right


def judge_unseen(corpus: DataFrame, folds: int = HELD_OUT_FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Each distinct (text, sentiment) with its rows ``n``, judged by a model that hasn't seen the text.

    ``prediction`` is the most probable label, ``p_given`` the probability of
    the given one (0 if the model doesn't know it) and ``is_suspect`` tells
    whether they differ. All three are null where the other folds are empty.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(folds))
    dealt = corpus.select("sentiment", "text", fold.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = corpus.groupBy("text", "sentiment").agg(F.count(F.lit(1)).alias("n")).withColumn("fold", fold)
    probability = F.coalesce(*(F.when(F.col("sentiment") == label, F.col(f"p_{label}")) for label in LABELS), F.lit(0.0))
    judged = []
    try:
        for i in range(folds):
            train, held = dealt.where(F.col("fold") != i).drop("fold"), distinct.where(F.col("fold") == i)
            if train.isEmpty():
                judged.append(held.selectExpr("*", "CAST(NULL AS STRING) AS predicted", "CAST(NULL AS DOUBLE) AS p_given"))
                continue
            [(_, model)] = fit_each(train, (0.0,))
            judged.append(predict(model, held).select(*held.columns, "predicted", probability.alias("p_given")))
    finally:
        dealt.unpersist()
    return reduce(DataFrame.unionByName, judged).select(
        "text", "sentiment", "n", F.col("predicted").alias("prediction"), "p_given", (F.col("predicted") != F.col("sentiment")).alias("is_suspect")
    )


def pipeline(num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER, reg_param: float = 0.0) -> Pipeline:
    """The six-stage classifier pipeline, unfitted; ``reg_param`` is the strength of its L2 regularisation."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc"),
            tokenizer(),
            stop_words_remover(),
            HashingTF(inputCol="filtered_words", outputCol="raw_features", numFeatures=num_features),
            IDF(inputCol="raw_features", outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", family="auto", regParam=reg_param, maxIter=max_iter
            ),
        ]
    )


def fit(train: DataFrame, num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER, reg_param: float = 0.0) -> PipelineModel:
    """Fit the pipeline on the training rows."""
    [(_, model)] = fit_each(train, (reg_param,), num_features, max_iter)
    return model


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the fitted pipeline at ``path``, which must not exist yet."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; load it once, before scoring starts."""
    return PipelineModel.load(path)


def model_labels(model: PipelineModel) -> list[str]:
    """The fitted label list; index i is class i."""
    return list(model.stages[0].labels)


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Classify ``text_col`` (non-null) and add ``predicted`` and ``p_<label>``.

    Only the feature and classifier stages run, so the rows need no label
    column and any ``sentiment`` column passes through untouched. The
    model reads a column named ``text``; with another ``text_col`` that
    column is (re)set to it. Works on streaming DataFrames too.
    """
    labels = model_labels(model)
    scoring = PipelineModel(stages=model.stages[1:])
    staged = rows if text_col == "text" else rows.withColumn("text", F.col(text_col))
    decoded = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(
        scoring.transform(staged)
    )
    probs = vector_to_array(F.col("probability"))
    p_cols = [
        (probs[labels.index(lbl)] if lbl in labels else F.lit(None).cast("double")).alias(f"p_{lbl}")
        for lbl in LABELS
    ]
    return decoded.select(*[F.col(c) for c in staged.columns], "predicted", *p_cols)


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the given label."""
    return predictions.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy"))


def confusion_counts(spark: SparkSession, predictions: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Counts per (actual, predicted) label pair, zeros included."""
    counts = predictions.groupBy(
        F.col("sentiment").alias("actual"), F.col("predicted").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
    grid_schema = T.StructType([T.StructField("actual", T.StringType()), T.StructField("predicted", T.StringType())])
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], grid_schema)
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def label_metrics(confusion: DataFrame) -> DataFrame:
    """Per label, from (actual, predicted, n) counts: support, predicted
    count, true positives, precision (null when never predicted), recall
    (null without support) and F1."""
    per_label = (
        confusion.select(F.col("actual").alias("label"), F.col("n").alias("support_n"), F.lit(0).alias("pred_n"),
                         F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp_n"))
        .unionByName(
            confusion.select(F.col("predicted").alias("label"), F.lit(0).alias("support_n"), F.col("n").alias("pred_n"),
                             F.lit(0).alias("tp_n"))
        )
        .groupBy("label")
        .agg(
            F.sum("support_n").alias("support"),
            F.sum("pred_n").alias("predicted"),
            F.sum("tp_n").alias("true_positives"),
        )
    )
    precision = F.try_divide(F.col("true_positives"), F.col("predicted")).cast("double")
    recall = F.try_divide(F.col("true_positives"), F.col("support")).cast("double")
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return per_label.select(
        "label",
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("true_positives").cast("long").alias("true_positives"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(f1, F.when(precision.isNotNull() & recall.isNotNull(), F.lit(0.0))).alias("f1"),
    )


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Non-zero coefficients and all intercepts of the fitted classifier.

    The Spark driver holds the coefficients as parameters of the model, one
    vector a label; Spark lists their values.
    """
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    labels = [
        (label, i, Vectors.dense(matrix[i]), float(lr.interceptVector[i])) for i, label in enumerate(model_labels(model))
    ]
    rows = spark.createDataFrame(labels, ["label", "label_index", "weights", "intercept"]).withColumn(
        "label_index", F.col("label_index").cast("int")
    )
    weights = rows.select(
        "label", "label_index", F.lit("coefficient").alias("kind"), F.posexplode(vector_to_array("weights")).alias("feature_index", "value")
    )
    intercepts = rows.select(
        "label", "label_index", F.lit("intercept").alias("kind"), F.lit(None).cast("int").alias("feature_index"), F.col("intercept").alias("value")
    )
    return weights.where("value <> 0").unionByName(intercepts)
