"""Near copies, repeated passages and repeated line runs against brute force."""

import re
from itertools import combinations

from newsflow.llm import jaccard_join
from newsflow.llm.jaccard_join import near_copies
from newsflow.llm.line_runs import drop_repeated_lines
from newsflow.llm.phrases import drop_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies_match_all_pairs(docs, texts):
    def grams(text):
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    distinct = sorted({t or "" for t in texts})
    sets = {t: grams(t) for t in distinct}
    links = {t: {t} for t in distinct}
    for a, b in combinations(distinct, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    linked = {t: set(n) for t, n in links.items()}
    for _ in distinct:
        linked = {t: set().union(*(linked[n] for n in found)) for t, found in linked.items()}
    first = {t: min(i for i, other in enumerate(texts) if (other or "") in linked[t]) for t in distinct}
    want = {i: (first[t or ""], len(links[t or ""]) - 1) for i, t in enumerate(texts)}
    assert {r[0]: (r[1], r[2]) for r in near_copies(docs).collect()} == want


def test_passages_match_brute_force(docs, texts):
    first = {}
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, text in enumerate(texts):
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert any(gone for _, gone, _ in want.values())
    assert {r[0]: tuple(r[1:]) for r in drop_repeated_passages(docs).collect()} == want


def test_later_line_runs_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\ny"), (3, "b\nz"), (4, "a\nb\nc\nd"), (5, None), (6, ""), (7, "q\nq\nq")]
    cut = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in cut.collect()}
    assert got == {
        1: ("a\nb\nc\nd", 4, 0),
        2: ("x\ny", 4, 2),
        3: ("b\nz", 2, 0),
        4: ("", 4, 4),
        5: (None, 0, 0),
        6: ("", 0, 0),
        7: ("q", 3, 2),
    }


def test_a_line_of_enough_words_goes_alone(spark):
    notice, long = "free to use and share", "one long passage on a single line " * 10
    rows = [(1, f"a\n{notice}\nb"), (2, f"c\n{notice} \nd\nb"), (3, long), (4, f"e\n{long}"), (5, "b"), (6, "b"), (7, "四字熟語集\nb"), (8, "x\n四字熟語集")]
    cut = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_removed) for r in cut.collect()}
    assert got == {
        1: (f"a\n{notice}\nb", 0),
        2: ("c\nd\nb", 1),
        3: (long, 0),
        4: ("e", 1),
        5: ("b", 0),
        6: ("", 1),
        7: ("四字熟語集\nb", 0),
        8: ("x", 1),
    }


def test_empty_tables(no_docs):
    assert near_copies(no_docs).count() == drop_repeated_passages(no_docs).count() == drop_repeated_lines(no_docs).count() == 0


def test_runs_follow_the_threshold(spark, monkeypatch):
    """Pairs of made-up texts at a similarity of 0.5, all in groups that are split as often as can be."""
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 0)
    rows = []
    for i in range(400):
        shared = [f"w{i}x{k}" for k in range(34)]
        rows += [(2 * i + side, " ".join([*shared, *(f"w{i}y{side}z{k}" for k in range(15))])) for side in (0, 1)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.5)
    assert found.where("n_links = 1 AND class_id = doc_id - doc_id % 2").count() >= 0.97 * len(rows)
    assert jaccard_join.runs_needed(0.8, 0.99) == 9 and jaccard_join.runs_needed(1.0, 0.99) == 1
