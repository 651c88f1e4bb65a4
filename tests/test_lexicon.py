import pytest

from newsflow.operators import lexicon as L

# A small lexicon with invented weights, for the test.
LEXICON = [
    ("profit", "valence", 2.0),
    ("wins", "valence", 2.5),
    ("great", "valence", 3.0),
    ("loss", "valence", -2.0),
    ("warns", "valence", -1.0),
    ("flat", "valence", 0.0),
    ("strong", "booster", 0.3),
    ("heavy", "booster", 0.3),
    ("slightly", "booster", -0.3),
    ("no", "negator", None),
    ("not", "negator", None),
    ("isnt", "negator", None),
    ("but", "contrast", None),
]

CASES = [
    ("profit", 0.4588),
    ("strong profit", 0.5106),
    ("no profit", -0.3570),
    ("profit but loss", -0.4588),
    ("", 0.0),
    ("   ", 0.0),
    ("nothing here", 0.0),
    ("heavy loss", -0.5106),
    ("not a b c profit", 0.4588),
    ("not a b profit", -0.3570),
    ("not a profit", -0.3570),
    ("strong  profit", 0.5106),
    ("strong flat", 0.0772),
]


@pytest.fixture(scope="module")
def lex(spark):
    return spark.createDataFrame(LEXICON, "token string, kind string, weight double")


def brute_force(text, lexicon):
    kinds = {t: (k, w) for t, k, w in lexicon}
    toks = [t for t in text.split() if t]
    contrast = [i for i, t in enumerate(toks) if kinds.get(t, (None,))[0] == "contrast"]
    s, any_valence = 0.0, False
    for i, t in enumerate(toks):
        kind, w = kinds.get(t, (None, None))
        if kind != "valence":
            continue
        any_valence = True
        v = w
        if i > 0 and kinds.get(toks[i - 1], (None,))[0] == "booster":
            b = kinds[toks[i - 1]][1]
            v = v - b if v < 0 else v + b
        if any(kinds.get(toks[j], (None,))[0] == "negator" for j in range(max(0, i - 3), i)):
            v *= -0.74
        if contrast:
            v *= 0.5 if i < contrast[0] else 1.5
        s += v
    return 0.0 if not any_valence else s / (s * s + 15) ** 0.5


def test_documented_scores(spark, lex):
    texts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id long, t string")
    got = {r["id"]: r["score"] for r in L.lexicon_scores(texts, ["id"], "t", lex).collect()}
    for i, (t, expected) in enumerate(CASES):
        assert round(got[i], 4) == expected, t
        assert abs(got[i] - brute_force(t, LEXICON)) < 1e-12, t


def test_null_text_scores_zero(spark, lex):
    texts = spark.createDataFrame([(1, None), (2, "")], "id long, t string")
    assert [r["score"] for r in L.lexicon_scores(texts, ["id"], "t", lex).collect()] == [0.0, 0.0]


def test_score_comments_keeps_repeats_and_drops_null_bodies(spark, lex):
    # Comments made up for the test: a repeated spam line and a null body.
    rows = [("AAA", 1.0, "Great PROFIT!!"), ("AAA", 2.0, "Great PROFIT!!"), ("BBB", None, None), (None, 3.0, "no profit")]
    comments = spark.createDataFrame(rows, "stock_symbol string, timestamp_utc double, comment_body string")
    out = L.score_comments(comments, lex).collect()
    assert len(out) == 3
    assert sorted(r["cleaned_comment"] for r in out) == ["great profit", "great profit", "no profit"]
    by = L.comment_sentiment_by_symbol(comments, lex).collect()
    assert [(r["stock_symbol"], r["comments"]) for r in by] == [("AAA", 2)]


def test_random_texts_match_brute_force(spark, lex):
    import random

    rng = random.Random(7)
    vocab = [t for t, _, _ in LEXICON] + ["x", "y", "z"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    got = {r["id"]: r["score"] for r in L.lexicon_scores(df, ["id"], "t", lex).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert abs(got[i] - brute_force(t, LEXICON)) < 1e-9, t


def _exchanges_of_texts(plan):
    """Hash exchanges outside the subquery that builds the lookup table."""
    return sum("Exchange hashpartitioning" in line and "cleaned_comment" in line for line in plan.splitlines())


def test_plan_has_no_python_udf_and_one_exchange(spark, lex, sf001):
    from newsflow.plans import comments

    plan = comments.lexicon_score(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert _exchanges_of_texts(plan) == 1
    per_row = comments.score_comments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert _exchanges_of_texts(per_row) == 0


def test_repeated_and_weightless_tokens(spark):
    entries = [
        ("it's", "valence", 9.0), ("back\\slash", "valence", -2.0), ("it's", "valence", 2.0),
        ("plain", "valence", None), ("quite", "booster", None), (None, "valence", 1.0),
    ]
    lex = spark.createDataFrame(entries, "token string, kind string, weight double")
    texts = ["it's", "back\\slash", "its", "plain", "quite it's", "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    for order in (lex, lex.orderBy("weight"), lex.repartition(5)):
        got = [round(r["score"], 4) for r in L.lexicon_scores(df, ["id"], "t", order).orderBy("id").collect()]
        assert got == [0.4588, -0.4588, 0.0, 0.0, 0.4588, 0.0]


def test_long_lexicon_scores_as_a_short_one(spark, lex):
    filler = spark.range(30_000).selectExpr("concat('filler', id) token", "'valence' kind", "1.0D weight")
    df = spark.createDataFrame(list(enumerate(t for t, _ in CASES)), "id long, t string")
    short, long = (L.lexicon_scores(df, ["id"], "t", x).orderBy("id").collect() for x in (lex, lex.unionAll(filler)))
    assert short == long


def test_empty_lexicon_scores_zero(spark, lex):
    df = spark.createDataFrame([(1, "profit")], "id long, t string")
    assert L.lexicon_scores(df, ["id"], "t", lex.limit(0)).first()["score"] == 0.0


def test_comments_csv_with_quotes_and_newlines(spark, lex, tmp_path):
    from newsflow.sources.tables import read_comments_csv

    # A comments file made up for the test: a doubled quote, a newline and a comma
    # inside quoted fields, an empty body (read as null) and a plain row.
    path = tmp_path / "comments.csv"
    path.write_text(
        "stock_symbol,timestamp_utc,comment_body\n"
        'AAA,1700000000.5,"He said ""great profit"", then\nleft"\n'
        "BBB,1700000001.0,\n"
        "CCC,,no profit\n",
        encoding="utf-8",
    )
    rows = read_comments_csv(spark, str(path)).collect()
    assert len(rows) == 3
    assert rows[0]["comment_body"] == 'He said "great profit", then\nleft'
    assert rows[0]["timestamp_utc"] == 1700000000.5
    assert rows[1]["comment_body"] is None and rows[2]["timestamp_utc"] is None
    scored = {r["stock_symbol"]: r for r in L.score_comments(read_comments_csv(spark, str(path)), lex).collect()}
    assert set(scored) == {"AAA", "CCC"}
    assert scored["AAA"]["cleaned_comment"] == "he said great profit then\nleft"
    assert round(scored["CCC"]["sentiment_score"], 4) == -0.3570
