import numpy as np
import pytest

from framewise.functions.quantiles import approx_quantiles, exact_quantiles, values_at_ranks

PROBS = [("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p0", 0.0), ("p1", 1.0)]


def _expected(values):
    arr = np.sort(np.asarray(values, dtype=float))
    return {a: float(np.quantile(arr, p)) for a, p in PROBS}


@pytest.mark.parametrize("accuracy", [100, 10000])
def test_exact_quantiles_match_numpy_on_skewed_groups(spark, accuracy):
    rng = np.random.default_rng(7)
    rows = []
    # hot group: a third of the rows, many repeats of one value plus a long tail
    hot = np.concatenate([np.full(3000, 5.0), rng.exponential(10, 3000).round(2)])
    rows += [("hot", float(v)) for v in hot]
    rows += [("wide", float(v)) for v in rng.normal(0, 1, 9000)]
    rows += [("tiny", 1.0), ("tiny", 2.0), ("tiny", 3.0), ("tiny", 10.0)]
    rows += [("one", 42.0)]
    rows += [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, accuracy=accuracy).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        exp = _expected(vals)
        assert got[g]["n"] == len(vals)
        for a, _ in PROBS:
            assert got[g][a] == pytest.approx(exp[a], rel=1e-12, abs=1e-12), (g, a)


def test_exact_quantiles_fixture_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(df, [], "v", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 4.75)


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(0, 1, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = approx_quantiles(df, [], "v", [("median", 0.5)], accuracy=1000).collect()[0]
    lo, hi = np.quantile(vals, [0.5 - 0.002, 0.5 + 0.002])
    assert lo <= r["median"] <= hi


def test_values_at_ranks_of_counted_values(spark):
    """Counts stand for repeated values; ranks outside a group give nothing."""
    rng = np.random.default_rng(11)
    groups = {"wide": rng.normal(0, 1, 3000), "outlier": np.append(rng.random(2000).round(2), 1e9), "one": np.array([7.0]), None: np.array([1.0, -np.inf])}
    rows = [(g, float(v), int(c)) for g, values in groups.items() for v, c in zip(values, rng.integers(1, 9, len(values)))]
    table = spark.createDataFrame(rows, "g string, _v double, _c long")
    expected = {}
    for g in groups:
        values = np.sort(np.repeat([v for k, v, _ in rows if k == g], [c for k, _, c in rows if k == g]))
        expected |= {(g, k): values[k] for k in {0, len(values) // 2, len(values) - 1}}
    ranks = spark.createDataFrame([*expected, ("one", 99), ("none", 0)], "g string, _rank long")
    got = values_at_ranks(table, ranks, ["g"]).collect()
    assert {(r.g, r["_rank"]): r["_v"] for r in got} == expected
