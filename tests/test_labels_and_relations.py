"""Spellings of labels, relations between columns, and the sums behind matrices and densities."""

import math

import numpy as np
import pytest

from framewise.operators.association import relationship_strength
from framewise.operators.charts import violin_density
from framewise.operators.correlation import correlation_matrix
from framewise.operators.labels import harmonized

NAN = float("nan")


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_each_label_gets_its_usual_spelling(spark, broadcast_limit):
    texts = ["Café", "Café", "Café ", "CAFÉ", "cafe", None, "b a", "B a", "\tb a\n", ""]
    df = spark.createDataFrame([(i, t, "Café" if i else "CAFÉ") for i, t in enumerate(texts)], "n int, a string, b string")
    got = harmonized(df, ["a", "b"], broadcast_limit)
    rows = sorted(map(tuple, got.collect()))
    assert [r[1] for r in rows] == ["Café", "Café", "Café", "Café", "cafe", None, *["\tb a\n"] * 3, ""]
    assert {r[2] for r in rows} == {"Café"}
    assert sorted(map(tuple, harmonized(got, ["a", "b"]).collect())) == rows


def test_relations_of_all_kinds(spark):
    rows = [(1.0, 2, "a", True, 5), (2.0, 4, "a", True, 5), (3.0, 6, "b", False, 5), (NAN, 1, "b", None, 5), (4.0, 8, None, False, 5)]
    df = spark.createDataFrame(rows, "x double, y int, g string, f boolean, c int")
    got = {(r.column_x, r.column_y): (r.n, r.strength) for r in relationship_strength(df, ["x", "g", "y", "f", "c"]).collect()}
    assert len(got) == 10
    assert got["x", "y"] == (4, pytest.approx(1.0))
    # Means 1.5, 1.5 and 3 about 2: 1.5 of the squared distances' 2.
    assert got["x", "g"] == (3, pytest.approx(math.sqrt(0.75)))
    assert got["g", "f"] == (3, pytest.approx(1.0))
    assert got["x", "c"] == (4, None) and got["g", "c"] == (4, None) and got["f", "c"] == (4, None)


def test_relations_of_an_empty_table(spark):
    got = relationship_strength(spark.createDataFrame([], "x double, y int, g string, h string"), ["x", "y", "g", "h"]).collect()
    assert len(got) == 6 and all(r.n == 0 and r.strength is None for r in got)


def test_matrix_equals_numpy_on_many_partitions(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) + 1e6
    x[:, 1] += x[:, 0]
    x[:, 3] = 0.1
    x[rng.random(x.shape) < 0.2] = NAN
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double").repartition(7)
    got = {(r.column_x, r.column_y): (r.n, r.r) for r in correlation_matrix(df, list("abcd")).collect()}
    assert len(got) == 16
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            expected = None if "d" in (a, b) else pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-8)
            assert got[a, b] == (len(both), expected)


def test_matrix_moves_no_row(spark):
    df = spark.range(1_000).selectExpr("id a", "id * id b", "-id c")
    plan = correlation_matrix(df, ["a", "b", "c"])._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression") :]
    assert "MapInArrow" in below and "Generate" not in below and "Aggregate" not in below


def test_density_of_every_category_equals_numpy(spark):
    rng = np.random.default_rng(5)
    values = {None: [1.0, 2.0], 3: rng.normal(size=300).round(1), 4: rng.normal(5, 2, 50), 5: [2.0, 2.0], 6: [1.0]}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [(3, NAN), (4, None)]
    got = violin_density(spark.createDataFrame(rows, "k int, v double").repartition(5), "k", "v").collect()
    assert [(r.x, r.grid_index) for r in got] == [(k, i) for k in (3, 4) for i in range(100)]
    for k in (3, 4):
        v = np.array(values[k])
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        density = np.exp(-0.5 * ((grid[:, None] - v) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        np.testing.assert_allclose([r.y for r in got if r.x == k], grid, atol=1e-12)
        np.testing.assert_allclose([r.density for r in got if r.x == k], density, rtol=1e-9)
