"""Leak search, nearest codes and the quality classifier on small made-up rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_leaks
from newsflow.llm import hamming_search, quality
from newsflow.llm.decontamination import align, find_leaks
from newsflow.llm.hamming_search import nearest_codes, sign_code
from newsflow.llm.quality import fit_quality, score_quality
from newsflow.llm.words import split_words


def test_edited_leaks_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a bitter green potion tonight"
    edited = item.replace("lazy", "sleepy").replace("bitter ", "")
    other = "nothing of the kind stands in this text, which only shares the quick brown fox jumps with it"
    rows = [(1, f"Before. {item.upper()}! After."), (2, f"x {edited} y"), (3, other), (4, None), (5, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "Short one")], "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert set(leaks) == {(1, 7), (2, 7), (None, 7)}
    assert leaks[1, 7].score == 1 and leaks[1, 7].passage == item.upper()
    assert find_leaks(docs, items.where("false")).count() == 0


def test_only_leaking_rows_are_dropped(spark, tmp_path):
    item = "seven wizards brew a bitter green potion for the king tonight"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, "clean"), (2, item), (2, "clean too"), (3, None)]
    kept = drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (2, "clean too"), (3, None)}


def test_leaks_match_alignment_of_all_pairs(spark):
    """Made-up items, of which 12 differ in one word only, against copies with replaced, dropped and added words."""
    rng = random.Random(11)
    items = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (1, 3, 4, 5, 8, 15, 15, 20, 40)]
    items += [[*items[5][:7], f"name{i}", *items[5][8:]] for i in range(12)]
    copies = [[w for k, word in enumerate(item) for w in ([word, "new"] if k % 2 else [word])] for item in items]
    for item in items * 8:
        edits = {k: rng.choice([["other"], [], ["more", item[k]]]) for k in rng.sample(range(len(item)), len(item) // 4)}
        copies.append([w for k, word in enumerate(item) for w in edits.get(k, [word])])
    texts = [["before", "it", *copy, "after", "it"] for copy in copies]
    hashes = [split_words(pa.array([" ".join(t)]), loose=True).hash for t in (*items, *texts)]
    want = {}
    for i, item in enumerate(hashes[: len(items)]):
        for d, text in enumerate(hashes[len(items) :]):
            if (score := align(item, text)[0]) >= 0.6:
                want[d, i] = score
    docs, benchmark = (spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(x)], f"{c} long, text string") for x, c in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, benchmark).collect()} == want


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(3)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(40)] for i in range(300)} | {i: [1.0] * 40 for i in range(300, 330)}
    rows = [*vectors.items(), (400, None), (401, [1.0])]
    codes = spark.createDataFrame(rows, "id long, v array<double>").select("id", sign_code("v", 40).alias("code"))
    got = {}
    for r in nearest_codes(codes, codes.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    for q in range(0, 330, 50):
        away = [(sum((a > 0) != (b > 0) for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items()]
        assert got.pop(q) == sorted(away)[:5]
    assert not got


def test_a_task_answers_a_bounded_number_of_queries(spark, monkeypatch):
    codes = spark.range(400).select("id", F.array(F.col("id").cast("int"), F.lit(0)).alias("code"))
    want = sorted(nearest_codes(codes, codes, 3).collect())

    def sizes(k):
        return lambda index, queries: pa.table({"query": queries["query"], "id": [queries.num_rows] * queries.num_rows, "distance": pa.array([0] * queries.num_rows, pa.int32())})

    monkeypatch.setattr(hamming_search, "TASK_QUERIES", 50, raising=False)
    assert sorted(nearest_codes(codes, codes, 3).collect()) == want
    monkeypatch.setattr(hamming_search, "_search", sizes)
    assert max(r.id for r in nearest_codes(codes, codes, 3).collect()) < 100


def test_classifier_tells_held_out_documents_apart(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < 0.6
        text = " ".join(rng.choice(["calm", "clear", "plain"] if good else ["spam", "junk", "buy"]) + str(rng.randrange(9)) for _ in range(30))
        rows.append((i, text if i else None, "a", "en"))
        if i % 2:
            labels.append((i, int(good)))
        rows[-1] += (int(good),)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, truth int")
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, label int"), rounds=1)
    scored = score_quality(docs, model).where("doc_id % 2 = 0 AND doc_id > 0").collect()
    assert sum((r.quality > 0.5) == bool(r.truth) for r in scored) > 0.95 * len(scored)
    assert fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, label int")) is None
    assert score_quality(docs.limit(0), model).count() == 0


def test_views_tell_each_other_labels(spark):
    """Words tell half of the made-up documents apart, sources the other half; all unlabelled ones are judged."""
    rng = random.Random(8)
    rows, labels, truth = [], [], {}
    for i in range(4000):
        good, told_by_words = rng.random() < 0.5, i % 4 < 2
        truth[i] = float(good)
        words = (["calm", "clear"] if good else ["spam", "junk"]) if told_by_words else ["the", "of"]
        source = "any" if told_by_words else ("books" if good else "adverts")
        rows.append((i, " ".join(rng.choice(words) + str(rng.randrange(3)) for _ in range(20)), source, "en"))
        if i % 2:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = []
    exchange = quality._exchange

    def watched(*args):
        found.append(exchange(*args))
        return found[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_exchange", watched)
        for n in (5_000, 100):
            assert fit_quality(docs, spark.createDataFrame(labels, "doc_id long, label int"), rounds=1, n_exchanged=n)
    whole, few = ([r for r in told.collect()] for told in found)
    assert all(r["_id"] % 2 == 0 for r in whole)
    for view, told_by_words in ((quality.CONTENT, True), (quality.METADATA, False)):
        own = [r for r in whole if r[f"{view}_label"] is not None and (r["_id"] % 4 < 2) == told_by_words]
        assert len(own) > 900 and sum(r[f"{view}_label"] == truth[r["_id"]] for r in own) > 0.97 * len(own)
        assert 50 < sum(r[f"{view}_label"] is not None for r in few) < 150
