import random

import pytest
from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, numbered from 1; languages and sources cycle, with nulls."""

    def build(texts, ids=None):
        rows = [
            (i, t, ["en", "de", None][k % 3], ["a", "a", "b", None][k % 4], None if t is None else len(t))
            for k, (i, t) in enumerate(zip(ids or range(1, len(texts) + 1), texts, strict=True))
        ]
        return spark.createDataFrame(rows, DOCS)

    return build


@pytest.fixture()
def prose():
    """Made-up word sequences of a given length."""
    rng = random.Random(7)

    def build(n, vocabulary=5000):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    return build


#: Made-up odd texts: null, empty, blank, control characters, other scripts, one giant word.
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "a\x0bb\x0cc\x1cd e", "Ünïcödé ΣΑΣ \U0001f600 é", "x" * 3_000_000]
