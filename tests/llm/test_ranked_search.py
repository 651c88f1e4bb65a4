"""Ranked search against scores of all documents."""

import math
import re
from collections import Counter

import pytest

from newsflow.llm import ranked_search
from newsflow.llm.ranked_search import index_documents, search


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def rank_all(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts.items():
            m = 100 - 90 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text))
            )
            scored.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1, 7, 256])
def test_search_equals_scores_of_all_documents(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 60)
    # Made up for the test: null, empty, absent and repeated terms, and passages of the documents.
    items = [(0, None), (1, "--"), (2, "nowhere"), (3, "A a, a! EDITED"), (4, "one Été 日本"), (5, "w1\x00w2_w3")]
    items += [(i, texts[i][:150]) for i in range(8, len(texts), 6)]
    index = index_documents(docs.coalesce(1))
    if block < 256:
        small = spark.createDataFrame(docs.collect(), docs.schema).repartition(9)
        index = index_documents(small)
    found = search(index, spark.createDataFrame(items, "item_id long, text string"), k=block % 10 + 1)
    assert sorted(map(tuple, found.collect())) == rank_all(enumerate(texts), items, block % 10 + 1)


def test_repeated_rows_and_no_rows(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "same words"), (1, "same")], "item_id long, text string")
    twice = spark.createDataFrame([(5, "same words"), (5, "same words"), (None, "same words"), (6, "other")], "doc_id long, text string")
    got = sorted((r.item_id, r["rank"], r.doc_id) for r in search(index_documents(twice), items).collect())
    assert got == [(1, 1, 5), (1, 1, 5), (1, 2, 5), (1, 2, 5)]
    assert search(index_documents(no_docs), items).count() == 0
    assert search(index_documents(docs), items.where("item_id < 0")).count() == 0
