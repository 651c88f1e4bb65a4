from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from newsflow.operators import classifier as clf
from newsflow.plans import classifier as jobs


def test_feature_index_is_the_hashing_stages(spark):
    tf = HashingTF(numFeatures=262144)
    terms = ["profit", "rises", "falls", "gain", "", "café", "ab", "abc", "abcd", "abcde", "münchen", "🚀"]
    rows = clf.term_frequencies(spark.createDataFrame([(t,) for t in terms], "text string")).collect()
    got = {r["term"]: r["feature_index"] for r in rows}
    assert got == {t: tf.indexOf(t) for t in terms}
    assert [got[t] for t in ["profit", "rises", "falls"]] == [151176, 138422, 97096]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("Aa  B, c ",), ("a zz  zz up up, NOT",), ("",)], "text string")
    rows = {r["text"]: r for r in clf.headline_tokens(df).collect()}
    assert rows["Aa  B, c "]["words"] == ["aa", "", "b,", "c"]
    assert rows["a zz  zz up up, NOT"]["filtered"] == ["zz", "", "zz", "up,"]
    assert rows[""]["words"] == [""]


def test_label_order_ties_alphabetical(spark):
    df = spark.createDataFrame([("z", "t"), ("z", "t"), ("b", "t"), ("a", "t")], "sentiment string, text string")
    got = [(r["sentiment"], r["label_index"]) for r in clf.label_index(df).orderBy("label_index").collect()]
    assert got == [("z", 0), ("a", 1), ("b", 2)]


def test_idf_example(spark):
    import math

    corpus = spark.createDataFrame(
        [("positive", "profit rises rises"), ("negative", "profit falls"), ("neutral", "profit")],
        "sentiment string, text string",
    )
    got = {r["term"]: (r["df"], r["idf"]) for r in clf.idf_weights(corpus).collect()}
    assert got["profit"] == (3, 0.0)
    assert got["rises"][0] == 1 and abs(got["rises"][1] - math.log(2)) < 1e-12
    assert abs(got["falls"][1] - math.log(2)) < 1e-12


def test_clean_corpus_guards(spark):
    rows = [("positive", "café, x"), ("neutral", None), ("Positive", "a"), ("mixed", "b"), ("neutral ", "c"),
            (None, "d"), ("negative", "")]
    df = spark.createDataFrame(rows, "c0 string, c1 string")
    got = sorted(tuple(r) for r in clf.clean_corpus(df).collect())
    assert got == [("negative", ""), ("positive", "café, x")]


def test_training_file_keeps_texts_as_they_are(spark, tmp_path):
    # A training file made up for the test: quotes, a comma, a line break, a backslash, empty text and null.
    texts = ["café, x", 'he said ""up, then down"" today', "two\nlines", "back\\slash\\", " spaced ", "", None]
    path = tmp_path / "corpus.csv"
    path.write_bytes("\n".join('"neutral",' + ("" if t is None else f'"{t}"') for t in texts).encode("latin-1"))
    loaded = jobs.load_training_file(spark, str(path), str(tmp_path / "tables"))
    assert {r.text for r in loaded.collect()} == {t and t.replace('""', '"') for t in texts}
    assert jobs.corpus_clean(spark, str(tmp_path / "tables")).count() == len(texts) - 1
    assert jobs.load_training_file(spark, str(path), str(tmp_path / "tables")).count() == 2 * len(texts)


def test_folds_hold_each_row_once(spark):
    rows = [("neutral", f"t{i % 7}") for i in range(100)] + [("positive", "one")]
    corpus = spark.createDataFrame(rows, "sentiment string, text string")
    dealt = clf.deal_folds(corpus, 3)
    assert sorted(tuple(r)[:2] for r in dealt.collect()) == sorted(rows)
    per_fold = {r[0]: r[1] for r in dealt.where("text <> 'one'").groupBy("fold").count().collect()}
    assert set(per_fold) == {0, 1, 2} and all(28 <= n <= 38 for n in per_fold.values())


def test_tuning_saves_the_best_model(spark, sf001, tmp_path):
    # A tenth of the corpus, in a folder of its own, so that other tests keep their model.
    data_dir = str(tmp_path)
    jobs.read_table(spark, sf001, "labelled_headlines").where("abs(hash(text)) % 10 = 0").write.parquet(f"{data_dir}/labelled_headlines.parquet")
    rows = jobs.tune_headline_classifier(spark, data_dir).collect()
    n = jobs.corpus_clean(spark, data_dir).count()
    assert [r.reg_param for r in rows] == [0.0, 0.001, 0.01, 0.1] and all(r.n_scored == n for r in rows)
    best = max(r.accuracy for r in rows)
    assert [r.is_best for r in rows] == [r.reg_param == min(x.reg_param for x in rows if x.accuracy == best) for r in rows]
    saved = jobs.saved_model(spark, data_dir)
    assert saved.stages[-1].getOrDefault("regParam") == next(r.reg_param for r in rows if r.is_best)


def test_split_sizes_and_multiset(spark, sf001):
    split = jobs.corpus_split(spark, sf001)
    n = split.count()
    n_test = split.where("is_test").count()
    assert abs(n_test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5
    assert split.drop("is_test").exceptAll(jobs.corpus_clean(spark, sf001)).count() == 0


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return jobs.train_headline_classifier(spark, sf001).first()


def test_training_beats_majority_and_reloads(spark, sf001, trained):
    corpus = jobs.corpus(spark, sf001)
    _, test = clf.split_corpus(corpus)
    counts = [r["count"] for r in test.groupBy("sentiment").count().collect()]
    assert trained["n_test"] == sum(counts)
    assert trained["n_train"] + trained["n_test"] == corpus.count()
    assert trained["accuracy"] >= max(counts) / sum(counts)
    assert trained["label_order"][0] == "neutral"
    model = PipelineModel.load(jobs.model_path(spark, sf001))
    assert jobs.model_path(spark, sf001).split("/")[-1].startswith("trained=")
    again = clf.predict(model, test).select("text", "predicted", "p_neutral")
    first = clf.predict(jobs.saved_model(spark, sf001), test).select("text", "predicted", "p_neutral")
    assert again.exceptAll(first).count() == 0


def test_confusion_counts_add_up(spark, sf001, trained):
    rows = jobs.confusion_counts(spark, sf001).collect()
    assert len(rows) == 9
    total = sum(r["n"] for r in rows)
    diagonal = sum(r["n"] for r in rows if r["actual"] == r["predicted"])
    assert total == trained["n_test"]
    assert abs(diagonal / total - trained["accuracy"]) < 1e-12


def test_batch_scores_are_probabilities(spark, sf001, trained):
    from pyspark.sql import functions as F

    scored = jobs.batch_score_headlines(spark, sf001)
    bad = scored.where(F.abs(F.col("p_positive") + F.col("p_neutral") + F.col("p_negative") - 1) > 1e-9).count()
    assert bad == 0
    per_text = scored.groupBy("text").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.where("k > 1").count() == 0


def test_term_frequencies_sum_to_token_counts(spark, sf001):
    from pyspark.sql import functions as F

    tf = jobs.term_frequencies(spark, sf001)
    per_text = tf.groupBy("text").agg(F.sum("tf").alias("n"))
    tokens = jobs.headline_tokens(spark, sf001).select("text", F.size("filtered").alias("n"))
    assert per_text.exceptAll(tokens).count() == 0
    hashing = HashingTF(numFeatures=262144)
    sample = tf.limit(50).collect()
    assert all(r["feature_index"] == hashing.indexOf(r["term"]) for r in sample)


def test_keyed_split_is_stable_and_disjoint(spark, sf001):
    rows = jobs.corpus_clean(spark, sf001)
    train, test = clf.keyed_split(rows)
    again_train, again_test = clf.keyed_split(rows.repartition(3))
    assert train.count() + test.count() == rows.count()
    assert test.exceptAll(again_test).count() == 0 and again_test.exceptAll(test).count() == 0
    assert train.select("text").intersect(test.select("text")).count() == 0


def test_reloaded_model_predicts_as_the_fitted_one(spark, sf001):
    model, _, test = jobs.train_and_save(spark, sf001)
    reloaded = PipelineModel.load(jobs.model_path(spark, sf001))
    cols = ["text", "predicted", "p_positive", "p_neutral", "p_negative"]
    fitted = clf.predict(model, test).select(cols)
    loaded = clf.predict(reloaded, test).select(cols)
    assert fitted.exceptAll(loaded).count() == 0 and loaded.exceptAll(fitted).count() == 0


def test_label_metrics_match_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    model = jobs.saved_model(spark, sf001)
    _, test = clf.split_corpus(jobs.corpus(spark, sf001))
    labels = clf.model_labels(model)
    scored = clf.predict(model, test).select(
        F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("sentiment")).cast("double").alias("label"),
        F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("predicted")).cast("double").alias("prediction"),
    )
    got = {r["label"]: r for r in jobs.classifier_metrics(spark, sf001).collect()}
    for i, name in enumerate(labels, start=1):
        for metric, column in (("precisionByLabel", "precision"), ("recallByLabel", "recall"), ("fMeasureByLabel", "f1")):
            ev = MulticlassClassificationEvaluator(metricName=metric, metricLabel=float(i))
            assert abs(ev.evaluate(scored) - got[name][column]) < 1e-9, (name, metric)
    assert sum(r["support"] for r in got.values()) == test.count()


def test_stated_stop_words_are_the_removers(spark):
    from pyspark.ml.feature import StopWordsRemover

    from newsflow.plans.classifier_sql import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181 and {"no", "not", "up", "down"} <= set(ENGLISH_STOP_WORDS)


def test_split_ignores_layout_and_divides_copies(spark):
    rows = spark.range(40_000).selectExpr("'neutral' sentiment", "if(id < 25000, 'same', concat('t', id)) text")
    train, test = clf.split_corpus(rows)
    again_train, again_test = clf.split_corpus(rows.repartition(7))
    assert train.unionAll(test).exceptAll(rows).isEmpty() and train.count() + test.count() == 40_000
    assert test.exceptAll(again_test).isEmpty() and again_test.exceptAll(test).isEmpty()
    assert train.exceptAll(again_train).isEmpty()
    assert test.where("text = 'same'").count() == 5_000
    assert abs(test.count() - 8_000) <= 4 * (0.16 * 40_000) ** 0.5


def test_model_follows_the_corpus_and_must_be_complete(spark, tmp_path):
    # A tiny corpus made up for the test.
    rows = [("positive", "profit rises"), ("negative", "profit falls"), ("neutral", "profit flat")] * 10
    path = str(tmp_path / "labelled_headlines.parquet")
    spark.createDataFrame(rows, "sentiment string, text string").write.parquet(path)
    assert jobs.model_path(spark, str(tmp_path)) is None
    half_saved = f"{jobs.model_root(spark, str(tmp_path))}/trained=2"
    model, _, _ = jobs.train_and_save(spark, str(tmp_path))
    model.write().save(half_saved)
    saved = jobs.model_path(spark, str(tmp_path))
    assert saved is not None and saved != half_saved
    swapped = [("negative" if s == "positive" else "positive" if s == "negative" else s, t) for s, t in rows]
    spark.createDataFrame(swapped, "sentiment string, text string").write.mode("overwrite").parquet(path)
    assert jobs.model_path(spark, str(tmp_path)) is None
    scored = clf.predict(jobs.saved_model(spark, str(tmp_path)), spark.createDataFrame([("profit rises",)], "text string"))
    assert scored.first()["predicted"] == "negative"


def test_coefficients_are_the_models(spark, sf001, trained):
    model = jobs.saved_model(spark, sf001)
    matrix = model.stages[-1].coefficientMatrix.toArray()
    rows = jobs.fit_classifier_coefficients(spark, sf001).collect()
    weights = [r for r in rows if r["kind"] == "coefficient"]
    assert len(weights) == (matrix != 0).sum() and len(rows) == len(weights) + 3
    assert all(matrix[r["label_index"], r["feature_index"]] == r["value"] for r in weights)


def test_labels_are_audited_by_models_that_have_not_seen_them(spark):
    # Headlines made up for the test: the first word decides the label, but for a few wrongly labelled ones.
    words = {"positive": "gains", "negative": "losses", "neutral": "meets"}
    rows = [(label, f"{word} {label}{i}") for label, word in words.items() for i in range(40)]
    wrong = [("negative", "gains oddly"), ("neutral", "losses strangely")]
    rows += wrong + rows[:5] + [("positive", ""), ("neutral", "gains positive1")]
    got = {(r.sentiment, r.text): r for r in clf.judge_unseen(spark.createDataFrame(rows, "sentiment string, text string")).collect()}
    assert {k: r.n for k, r in got.items()} == Counter(rows)
    assert all(got[k].is_suspect and got[k].p_given < 0.5 for k in wrong)
    assert all(r.is_suspect == (r.prediction != r.sentiment) and 0 <= r.p_given <= 1 for r in got.values())
    assert got["neutral", "gains positive1"].prediction == got["positive", "gains positive1"].prediction == "positive"


def test_audit_of_tiny_corpora(spark):
    empty = spark.createDataFrame([], "sentiment string, text string")
    assert clf.judge_unseen(empty).collect() == []
    [only] = clf.judge_unseen(spark.createDataFrame([("positive", "up")] * 3, empty.schema)).collect()
    assert (only.n, only.prediction, only.is_suspect) == (3, None, None)


def test_audit_agrees_with_most_labels(spark, sf001):
    rows = jobs.audit_training_labels(spark, sf001).collect()
    assert sum(r.n for r in rows) == jobs.corpus(spark, sf001).count()
    by_label = Counter()
    for r in rows:
        by_label[r.sentiment] += r.n
    agreed = sum(r.n for r in rows if not r.is_suspect)
    assert agreed / by_label.total() >= max(by_label.values()) / by_label.total() - 0.02


def test_steps_of_a_fit_weigh_only_terms_that_occur(spark, monkeypatch):
    # A tiny corpus made up for the test.
    rows = [("positive", "profit rises"), ("negative", "profit falls"), ("neutral", "profit flat"), ("neutral", "outlook rises")] * 5
    corpus = spark.createDataFrame(rows, "sentiment string, text string").coalesce(1)
    widths, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, df: widths.append(len(df.first()[self.getFeaturesCol()])) or fit(self, df))
    for labels in (3, 2, 1):
        train = corpus.where(F.col("sentiment").isin(*["neutral", "positive", "negative"][:labels]))
        model, plain = clf.fit(train), clf.pipeline().fit(train)
        assert widths[-2] <= 5 < widths[-1]
        assert model.stages[-1].numFeatures == clf.NUM_FEATURES and len(model.stages) == len(plain.stages)
        unseen = spark.createDataFrame([(t,) for t in ("profit rises", "profit falls", "never seen", "")], "text string")
        for got, want in zip(clf.predict(model, unseen).collect(), clf.predict(plain, unseen).collect(), strict=True):
            assert got["predicted"] == want["predicted"]
            assert list(got[2:]) == [p if p is None else pytest.approx(p, abs=1e-4) for p in want[2:]]


def test_a_step_of_a_fit_sends_one_gradient_however_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(clf, "ROWS_OF_ONE_TASK", 10)
    # Texts made up for the test.
    rows = [("positive", "profit rises"), ("negative", "profit falls"), ("neutral", "profit flat"), ("neutral", "outlook rises")] * 30
    corpus = spark.createDataFrame(rows, "sentiment string, text string")
    sc = spark.sparkContext
    plain = clf.pipeline(1_024, max_iter=3).fit(corpus)
    for per_task, tasks in ((1_000, 28), (4, 112)):
        monkeypatch.setattr(clf, "ROWS_PER_TASK", per_task)
        group = f"one gradient, {tasks} tasks"
        sc.setJobGroup(group, group)
        try:
            model = clf.fit(corpus, 1_024, max_iter=3)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        jobs_run = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
        stages = [[tracker.getStageInfo(i) for i in sorted(job.stageIds)] for job in jobs_run]
        steps = [sums for job in stages if (sums := [s.numTasks for s in job if s and "RDDLossFunction" in s.name])]
        assert steps and {(sums[0], sums[-1]) for sums in steps} == {(tasks, 1)}
        for got, want in zip(clf.predict(model, corpus).collect(), clf.predict(plain, corpus).collect(), strict=True):
            assert list(got[-3:]) == pytest.approx(list(want[-3:]), abs=1e-6)
