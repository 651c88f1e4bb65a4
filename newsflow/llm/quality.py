"""Document quality by co-training two classifiers.

One sees the words of a text, the other the page's metadata: source,
language, length and layout. In each round both judge all unlabelled documents,
and each labels those that it is sure of for the other. A last model weighs both views, fitted on
labelled documents that neither has seen.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.store import keep

CONTENT, METADATA = "_quality_content", "_quality_metadata"
CONTENT_FEATURES, METADATA_FEATURES = 1 << 16, 1 << 10
STEM_LETTERS = 5

# Few steps, and weights for few features: this judges documents not seen before best.
SPARSE = {"maxIter": 10, "regParam": 0.004, "elasticNetParam": 1.0}

# Share of right labels that a view's sure predictions must reach on held-out documents.
SURE = 0.98


class QualityModel(NamedTuple):
    """The models of both views and the one that weighs them."""

    content: LogisticRegressionModel
    metadata: LogisticRegressionModel
    both: LogisticRegressionModel


def add_views(docs: DataFrame, text: str = "text", metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """``docs`` with the feature vectors of both views.

    Content: which words and word stems occur. Metadata: the given columns,
    length, words a line, and how many words are capitals, marks or repeats.
    Documents that have both already stay as they are.
    """
    if {CONTENT, METADATA} <= set(docs.columns):
        return docs
    words = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn(
        "_words", F.array_distinct(F.split(F.lower("_text"), r"\s+"))
    )
    n = F.greatest(F.size(F.split("_text", r"\s+")), F.lit(1))
    layout = {
        "_length": F.log1p(F.length("_text").cast("double")),
        "_line": F.log1p(n / F.size(F.split("_text", "\n"))),
        "_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}{2,}")) / n,
        "_marks": F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s]{2,}")) / n,
        "_distinct": F.size("_words") / n,
    }
    named = {f"_column{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(metadata)}
    stems = F.transform("_words", lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM_LETTERS)))
    rows = words.withColumns(layout | named | {"_terms": F.concat("_words", stems)})
    rows = HashingTF(numFeatures=CONTENT_FEATURES, binary=True, inputCol="_terms", outputCol=CONTENT).transform(rows)
    hasher = FeatureHasher(inputCols=[*layout, *named], outputCol=METADATA, numFeatures=METADATA_FEATURES)
    return hasher.transform(rows).drop("_text", "_words", "_terms", *layout, *named)


def keep_views(docs: DataFrame, id_col: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The ids and feature vectors of ``docs`` as a stored table, which can be fitted on and scored in their place."""
    return keep(add_views(docs, text, metadata).select(id_col, CONTENT, METADATA), "quality-views")


def _fit(rows: DataFrame, view: str, **settings: float) -> LogisticRegressionModel:
    """One view's model. The sample is small, so a few partitions do and save a shuffle each step."""
    out = {"predictionCol": "", "probabilityCol": f"{view}_probability", "rawPredictionCol": f"{view}_margin"}
    return LogisticRegression(featuresCol=view, labelCol="_label", **settings, **out).fit(rows.coalesce(4))


def _margins(rows: DataFrame, *models: LogisticRegressionModel) -> DataFrame:
    """Add each model's log-odds for label 1 as a number."""
    for model in models:
        name = model.getRawPredictionCol()
        rows = model.transform(rows).withColumn(name, vector_to_array(name)[1]).drop(model.getProbabilityCol())
    return rows


def _sure_from(held: pd.DataFrame, margin: str, label: int) -> float:
    """The least margin, in favour of ``label``, from which held-out predictions are right often enough.

    One wrong prediction is added, so that a few right ones prove nothing.
    """
    rows = pd.DataFrame({"m": held[margin] * (1 if label else -1), "right": held["_label"] == label})
    rows = rows.sort_values("m", ascending=False)
    share = rows["right"].cumsum() / range(2, len(rows) + 2)
    good = rows["m"][(share >= SURE) & (rows["m"] > 0)]
    return float(good.min()) if len(good) else float("inf")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rounds: int = 2,
    n_labelled: int = 20_000,
    n_exchanged: int = 5_000,
    id_col: str = "doc_id",
    text: str = "text",
    metadata: tuple[str, ...] = ("source", "lang"),
) -> QualityModel | None:
    """Fit on a sample of at most ``n_labelled`` labelled documents, and on what the views tell each other.

    ``labels`` has ``id_col`` and label (0 or 1; rows with null are left
    out). All other documents are judged in each round. Of those that one view
    is sure of, about ``n_exchanged`` go to the other, so that they don't
    outnumber the given labels in a large corpus. Both samples follow a hash of
    the id and don't depend on the files' layout. None if the labelled
    documents don't hold both classes.
    """
    ids = labels.where("label IS NOT NULL").groupBy(F.col(id_col).alias("_id")).agg(F.max("label").cast("double").alias("_label"))
    held_out = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0
    views = docs if {CONTENT, METADATA} <= set(docs.columns) else keep_views(docs, id_col, text, metadata)
    views = views.select(F.col(id_col).alias("_id"), CONTENT, METADATA)
    chosen = ids.join(views.select("_id"), "_id", "left_semi").orderBy(F.xxhash64("_id"), "_id").limit(n_labelled)
    labelled = keep(views.join(F.broadcast(chosen), "_id"), "quality-labelled").withColumn("_held", held_out)
    classes = labelled.groupBy("_held").agg(F.min("_label"), F.max("_label")).collect()
    if len(classes) < 2 or any(low == high for _, low, high in classes):
        return None
    train, held = labelled.where("NOT _held"), labelled.where("_held")
    sets = {view: train.select(view, "_label") for view in (CONTENT, METADATA)}
    for last in [False] * rounds + [True]:
        models = {view: _fit(rows, view, **SPARSE) for view, rows in sets.items()}
        scored = _margins(held, *models.values())
        if last:
            break
        seen = scored.select("_label", *(f"{v}_margin" for v in models)).toPandas()
        told = _exchange(views, ids, models, seen, n_exchanged)
        for view, other in ((CONTENT, METADATA), (METADATA, CONTENT)):
            sure = told.select(other, F.col(f"{view}_label").alias("_label")).where("_label IS NOT NULL")
            sets[other] = train.select(other, "_label").unionAll(sure)
    return QualityModel(models[CONTENT], models[METADATA], _fit(_both(scored), "_views", maxIter=10, regParam=0.002))


def _exchange(
    views: DataFrame, ids: DataFrame, models: dict[str, LogisticRegressionModel], seen: pd.DataFrame, n: int
) -> DataFrame:
    """Documents without a given label, with the label that each view is sure of (else null): about ``n`` a view."""
    labels = {}
    for view in models:
        good, bad = (_sure_from(seen, f"{view}_margin", label) for label in (1, 0))
        margin = F.col(f"{view}_margin")
        labels[f"{view}_label"] = F.when(margin >= good, 1.0).when(-margin >= bad, 0.0)
    # All are judged and counted by id alone; feature vectors are only moved for those that are chosen.
    judged = _margins(views, *models.values()).withColumns(labels)
    sure = judged.select("_id", *labels).where(F.coalesce(*labels).isNotNull()).join(ids, "_id", "left_anti")
    counts = sure.agg(*(F.count(label).alias(label) for label in labels)).first()
    draw = F.pmod(F.xxhash64("_id", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    shares = {label: n / max(n, counts[label]) for label in labels}
    few = _margins(views.where(draw < max(shares.values())), *models.values()).withColumns(labels)
    few = few.withColumns({label: F.when(draw < share, F.col(label)) for label, share in shares.items()})
    chosen = few.where(F.coalesce(*labels).isNotNull()).select("_id", CONTENT, METADATA, *labels)
    return keep(chosen.join(ids, "_id", "left_anti"), "quality-exchange")


def _both(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"{CONTENT}_margin", f"{METADATA}_margin"], outputCol="_views").transform(rows)


def score_quality(
    docs: DataFrame, model: QualityModel | None, text: str = "text", metadata: tuple[str, ...] = ("source", "lang")
) -> DataFrame:
    """``docs`` with quality, the calibrated probability of label 1.

    Null and empty texts are judged by their metadata. Repeated rows get the
    same score; an existing column quality is replaced. Without a model
    (see ``fit_quality``) quality is null.
    """
    if model is None:
        return docs.withColumn("quality", F.lit(None).cast("double"))
    views = _both(_margins(add_views(docs, text, metadata), model.content, model.metadata))
    scored = model.both.transform(views)
    return scored.withColumn("quality", vector_to_array("_views_probability")[1]).select(
        *(c for c in docs.columns if c != "quality"), "quality"
    )
