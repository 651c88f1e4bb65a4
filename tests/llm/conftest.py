import os
import random

import pytest

from newsflow.session import builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        builder("corpus-tests", master="local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with exact and edited copies, shared passages, repeated words, white space, null and empty."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "naïve", "日本"]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    shared, out = words(20), [None, "", "  \n ", "one", "one", "a " * 40, "b " * 40, "a " * 30 + "b " * 30]
    for _ in range(30):
        body = words(rng.randint(5, 120))
        out.append(" ".join(body))
        if rng.random() < 0.5:
            body[rng.randrange(len(body))] = "edited"
            out.append("\n".join([" ".join(body[:40]), " ".join(body[40:])]))
        if rng.random() < 0.4:
            out.append(" ".join(words(15) + shared + words(15)))
        if rng.random() < 0.3:
            out.append(out[-1])
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, key int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
