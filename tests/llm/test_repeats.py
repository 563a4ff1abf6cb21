import random
import re

from pyspark.sql.classic.dataframe import DataFrame

from framewise.llm import words
from framewise.llm.repeats import without_repeats
from tests.llm.conftest import ODD_TEXTS


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(texts, window):
    first, out = {}, []
    for i, t in enumerate(texts):
        w = split(t)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k : k + window]), i)
    for i, t in enumerate(texts):
        w = split(t)
        cut = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                cut.update(range(k, k + window))
        out.append([x for k, x in enumerate(w) if k not in cut])
    return out


def test_cuts_equal_a_comparison_of_all_windows(spark, documents, prose):
    rng = random.Random(5)
    passages = [prose(rng.randint(9, 60)) for _ in range(8)]
    texts = []
    for _ in range(80):
        parts = [prose(rng.randrange(30)) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        whole = [w for p in parts for w in p]
        if whole and rng.random() < 0.4:
            whole[rng.randrange(len(whole))] = "edited"
        texts.append(rng.choice([" ", "\n", " \t"]).join(whole))
    texts += [texts[0], texts[1], *ODD_TEXTS, ODD_TEXTS[-1], "same " * 40, "same " * 45]
    docs = documents(texts).withColumnRenamed("lang", "removed")
    for window in (10, 11):
        got = {r.doc_id: r for r in without_repeats(docs, window).collect()}
        for i, kept in enumerate(expected(texts, window), 1):
            assert split(got[i].text) == kept, i
            assert (got[i].n_words, got[i].n_removed) == (len(split(texts[i - 1])), len(split(texts[i - 1])) - len(kept))
            assert sum(r["last"] - r["first"] + 1 for r in got[i].removed) == got[i].n_removed
            if not got[i].n_removed:
                assert got[i].text == texts[i - 1]


def test_rows_without_id_repeated_ids_and_empty_tables(spark, documents, prose):
    text = " ".join(prose(30))
    got = without_repeats(documents([text, text, text + " end", text, "x"], [None, 4, 8, 9, 9]), 10).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 30), (4, 0), (8, 30), (9, 0), (9, 30)]
    assert without_repeats(documents([]), 10).count() == 0


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    import numpy as np

    data = np.frombuffer((" ".join(f"word{i}" for i in range(2000)) + " " + "y" * 5000 + " end").encode(), np.uint8)
    whole = words.WordHasher()
    starts, ends = whole.bounds(data)
    one = whole.hashes(data, starts, ends)
    assert len(set(one.tolist())) == len(one)
    monkeypatch.setattr(words, "SLICE_BYTES", 6000)
    small = words.WordHasher()
    assert (small.hashes(data, starts, ends) == one).all()


def test_texts_are_hashed_by_one_python_step(spark, documents, prose, monkeypatch):
    """A second step in the same task would need a worker of its own."""
    plans, collect = [], DataFrame.toArrow

    def noted(table):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return collect(table)

    monkeypatch.setattr(DataFrame, "toArrow", noted)
    without_repeats(documents([" ".join(prose(60)) for _ in range(3)]), 10)
    assert plans and plans[0].count("MapInArrow") == 1
