"""Periodic runs against brute force, and the grammar's answers against plain comparison."""

import random
import re

import numpy as np

from newsflow.llm import periodic_runs
from newsflow.llm.periodic_runs import agreement, collapse_runs, find_runs, recompress
from newsflow.llm.words import mix


def brute_force(words, min_length):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, 2 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i) + 1
    return sorted((i, j - i, q) for (i, j), q in found.items())


def periodic_texts(rng):
    """Made-up texts in which stretches repeat, within others too."""
    out = [None, "", " \n", "a", "a " * 11, "a " * 12, "a\n" * 500, "a b " * 6 + "a", "x " + "a b c d e f g " * 2]
    for _ in range(60):
        body = []
        while len(body) < 150:
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
            if rng.random() < 0.3:
                unit = unit * rng.randint(2, 4) + [rng.choice("xyz")]
            body += unit * rng.choice([1, 1, 2, 3, 6])
        out.append(" ".join(body[: rng.randint(1, 150)]))
    return out


def test_runs_match_brute_force(spark, texts):
    rows = periodic_texts(random.Random(3)) + texts
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs.repartition(2)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(words, 12)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert (got[i].n_words, got[i].kept) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_grammar_tells_how_far_places_agree():
    rng = random.Random(5)
    for size in (1, 2, 30, 400):
        word = [rng.choice([1, 2, 3]) for _ in range(size)]
        symbols = mix(np.array([100, *(word * 3), 101], np.uint64))
        a, b = np.array([(i, j) for i in range(1, len(symbols) - 1, 7) for j in range(i + 1, len(symbols) - 1, 5)] or [(1, 2)]).T
        levels = recompress(symbols)
        for back in (False, True):
            want = []
            for i, j in zip(a, b, strict=True):
                n = 0
                while symbols[i - n - 1 if back else i + n] == symbols[j - n - 1 if back else j + n]:
                    n += 1
                want.append(n)
            assert agreement(levels, a, b, back).tolist() == want


def test_short_runs_and_small_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PAIRS", 3)
    rng = random.Random(9)
    for _ in range(50):
        word = [rng.choice([1, 2]) for _ in range(rng.randint(1, 60))]
        start, end, period = find_runs(mix(np.array([100, *word, 101], np.uint64)), len(word) // 2, 2)
        assert sorted(zip(start - 1, end - start, period, strict=True)) == brute_force(word, 2)


def test_no_rows(no_docs):
    assert collapse_runs(no_docs).count() == 0
