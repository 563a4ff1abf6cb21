from collections import Counter

from pyspark.sql import functions as F

from framewise.llm import mixing
from framewise.llm.mixing import leaf_budgets, mix


def grants(spark, leaves, weights, budget):
    table = spark.createDataFrame(leaves, "d string, l string, s string, capacity long")
    return {(r.d, r.l, r.s): r.granted for r in leaf_budgets(table, ["d", "l", "s"], weights, budget).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = [("x", "en", "a", 10), ("x", "en", "b", 1000), ("x", "de", "a", 1000), ("y", "en", "a", 1000)]
    got = grants(spark, leaves, [{}, {}, {}], 400)
    # a gives 10 of its 50; b makes up for it, and neither de nor y changes.
    assert got == {("x", "en", "a"): 10, ("x", "en", "b"): 90, ("x", "de", "a"): 100, ("y", "en", "a"): 200}
    got = grants(spark, [("x", "en", "a", 10), ("x", "en", "b", 20), *leaves[2:]], [{}, {}, {}], 400)
    assert got == {("x", "en", "a"): 10, ("x", "en", "b"): 20, ("x", "de", "a"): 170, ("y", "en", "a"): 200}


def test_weights_zero_weights_and_more_than_there_is(spark):
    leaves = [("x", "en", "a", 50), ("y", "en", "a", 500), ("z", "en", "a", 500)]
    assert grants(spark, leaves, [{"x": 3.0, "z": 0.0}, {}, {}], 40) == {("x", "en", "a"): 30, ("y", "en", "a"): 10}
    assert grants(spark, leaves, [{}, {}, {}], 9999) == {("x", "en", "a"): 50, ("y", "en", "a"): 500, ("z", "en", "a"): 500}


def test_leaves_fill_their_budgets_from_whole_epochs_and_a_prefix(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "STEP_ROWS", 20)
    texts = ["one two three"] * 60 + ["w " * 5] * 300 + [None, "", "solo"]
    docs = documents(texts).withColumn("epoch", F.lit("mine"))
    levels = {"kind": F.when(F.col("doc_id") <= 60, "short").otherwise("long")}
    rows = mix(docs, levels, [{"short": 1.0, "long": 3.0}], budget_share=1.0, max_epochs=4, seed=3).collect()
    total = 60 * 3 + 300 * 5 + 1
    used = Counter()
    for r in rows:
        used[r.kind] += len((r.text or "").split())
    assert 0 <= round(total / 4) - used["short"] < 3 and 0 <= round(total * 3 / 4) - used["long"] < 5
    copies = Counter(r.doc_id for r in rows)
    assert {copies[i] for i in range(1, 61)} == {2, 3}
    assert all(sorted(r.epoch for r in rows if r.doc_id == i) == list(range(copies[i])) for i in (1, 2, 3, 70, 71))
    again = mix(docs.repartition(7), levels, [{"short": 1.0, "long": 3.0}], budget_share=1.0, max_epochs=4, seed=3)
    assert Counter(r.doc_id for r in again.collect()) == copies


def test_everything_once_nothing_and_empty_tables(spark, documents):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    docs = documents(["a b", None, "", "c", "d e f"] * 5, [1, 1, None, None, 5] * 5)
    assert mix(docs, levels, [{}, {}], 1.0, max_epochs=1).count() == 25
    assert mix(documents([]), levels, [{}, {}], 1.0).count() == 0
    assert sum(len((r.text or "").split()) for r in mix(docs, levels, [{}, {}], 0.0).collect()) == 0
