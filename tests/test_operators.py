import math

import numpy as np
import pytest

from framewise.operators import advice, charts, correlation, duplicates, outliers, profile

GAPS = [(0, None, 3, "b"), (1, 1.0, 3, None), (2, 2.0, 1, "a"), (3, None, 1, "b"), (4, 3.0, None, "a"), (5, 10.0, 4, None), (6, None, None, "c")]


@pytest.fixture(params=["null", "nan"])
def gaps(spark, request):
    rows = GAPS if request.param == "null" else [(r, float("nan") if x is None else x, k, c) for r, x, k, c in GAPS]
    return spark.createDataFrame(rows, "row_id bigint, x double, k bigint, cat string")


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_missing_and_profiles(gaps):
    m = by(profile.missing_report(gaps), "column_name")
    assert (m["x"]["n_missing"], m["x"]["pct_missing"]) == (3, 42.86)
    assert (m["k"]["n_missing"], m["cat"]["pct_missing"]) == (2, 28.57)
    d = by(profile.describe_numeric(gaps, ["x"]), "column_name")["x"]
    assert (d["n"], d["mean"], d["min"], d["q1"], d["median"], d["q3"], d["max"]) == (4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)
    c = by(profile.describe_categorical(gaps), "column_name")["cat"]
    assert (c["n"], c["n_unique"], c["top"], c["freq"]) == (5, 3, "a", 2)
    o = profile.table_overview(gaps).collect()[0]
    assert (o["n_rows"], o["n_columns"], o["dtypes"]) == (7, 4, ["bigint", "double", "string"])


def test_diagnostics_and_advice(gaps):
    a = by(advice.imputation_advice(gaps), "column_name")
    assert a["x"]["skewness"] == pytest.approx(1.763633, abs=1e-6)
    assert a["k"]["skewness"] == pytest.approx(-0.165635, abs=1e-6)
    assert (a["x"]["method"], a["k"]["method"], a["cat"]["method"]) == ("median", "mean", "mode")
    assert "row_id" not in a


@pytest.mark.parametrize(
    "values,iqr_rows,z_rows",
    [(list(range(1, 12)) + [100], [11], [11]), ([1, 2, 3, 4, 100], [4], []), ([1, 2, 3, 4, 7], [], [])],
)
def test_outliers(spark, values, iqr_rows, z_rows):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "row_id bigint, v double")
    assert sorted(r["row_id"] for r in outliers.detect_outliers(df, "v", "iqr").collect()) == iqr_rows
    assert sorted(r["row_id"] for r in outliers.detect_outliers(df, "v", "zscore").collect()) == z_rows


def test_duplicates(spark):
    rows = [(0, 1, "x"), (1, 1, "x"), (2, 1, "x"), (3, 2, "y"), (4, 2, "z"), (5, None, None), (6, None, None), (7, 3, "w")]
    df = spark.createDataFrame(rows, "row_id bigint, a bigint, b string")
    assert sorted(r["row_id"] for r in duplicates.duplicate_rows(df, ["a", "b"], "row_id").collect()) == [1, 2, 6]
    assert sorted(r["row_id"] for r in duplicates.drop_duplicated(df, ["a", "b"]).collect()) == [3, 4, 7]
    assert sorted(r["row_id"] for r in duplicates.drop_duplicated(df, ["a", "b"], "first", "row_id").collect()) == [0, 3, 4, 5, 7]
    s = duplicates.duplicate_summary(df, ["a", "b"]).collect()[0]
    assert (s["total_duplicates"], s["unique_rows"], s["pct_duplicates"]) == (3, 3, 50.0)
    d = by(duplicates.duplicates_by_column(df, ["a", "b"]), "column_name")
    assert (d["a"]["n_duplicated"], d["b"]["n_duplicated"]) == (7, 5)


def test_duplicates_treat_nan_as_equal(spark):
    df = spark.createDataFrame([(0, float("nan")), (1, float("nan")), (2, None), (3, 1.0)], "row_id bigint, v double")
    assert sorted(r["row_id"] for r in duplicates.drop_duplicated(df, ["v"]).collect()) == [2, 3]


def test_correlation(spark):
    rows = [(1.0, 2.0, 1.0), (2.0, 1.0, 1.0), (3.0, 4.0, 1.0), (4.0, 3.0, 1.0), (5.0, None, 1.0), (None, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    r = correlation.pair_correlation(df, "x", "y").collect()[0]
    assert (r["n"], r["r"]) == (4, pytest.approx(0.6))
    m = {(r["column_x"], r["column_y"]): r["r"] for r in correlation.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(m) == 9 and m[("x", "y")] == m[("y", "x")] and m[("x", "x")] == 1.0
    assert m[("x", "c")] is None and m[("c", "c")] is None


def test_chart_groups(spark):
    rows = [(0, "b", 1.0), (1, "a", 5.0), (2, "b", 2.0), (3, "b", 3.0), (4, "b", 10.0), (5, None, 7.0), (6, "a", None)]
    df = spark.createDataFrame(rows, "row_id bigint, g string, y double")
    bars = [tuple(r) for r in charts.bar_stats(df, "g", "y").collect()]
    assert bars == [(0, "b", 4, 4.0), (1, "a", 1, 5.0)]
    ci = by(charts.mean_bootstrap_ci(df, "g", "y", replicates=200), "x")
    assert ci["a"]["ci_lo"] is None and ci["b"]["ci_lo"] <= 4.0 <= ci["b"]["ci_hi"]
    v = charts.violin_density(df, "g", "y").collect()
    assert {r["x"] for r in v} == {"b"} and len(v) == 100
    h = 1.0
    s = np.std([1, 2, 3, 10], ddof=1)
    h = s * 4 ** -0.2
    assert h == pytest.approx(3.093943, abs=1e-6)
    dens = lambda g: sum(math.exp(-0.5 * ((g - y) / h) ** 2) for y in [1, 2, 3, 10]) / (4 * h * math.sqrt(2 * math.pi))
    assert dens(2.0) == pytest.approx(0.094565, abs=1e-6)
    for r in v:
        assert r["density"] == pytest.approx(dens(r["y"]), rel=1e-9)
    shares = by(profile.value_shares(df, "g"), "value")
    assert (shares["b"]["pct"], shares["a"]["pct"]) == (66.7, 33.3)


def test_histogram_and_box_on_fixture(gaps):
    bins = [tuple(r) for r in charts.histogram(gaps, "x").collect()]
    assert [(b[2], b[3]) for b in bins] == [(4.0, 3), (7.0, 0), (10.0, 1)]
    box = charts.box_stats(gaps, ["x"]).collect()[0]
    assert (box["whisker_lo"], box["whisker_hi"], box["n_fliers"]) == (1.0, 4.75, 1)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.gamma(2, 3, 3000), [0.0, 0.0, 40.0]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = charts.histogram(df, "v").collect()
    counts, edges = np.histogram(vals, bins=len(got), range=(vals.min(), vals.max()))
    assert [r["n"] for r in got] == list(counts)
    assert np.allclose([r["bin_lo"] for r in got], edges[:-1])
    assert sum(r["n"] for r in got) == len(vals)


def test_grouped_histograms_match_numpy(spark):
    rng = np.random.default_rng(9)
    rows = [("a", float(v)) for v in rng.normal(0, 1, 500)] + [("b", float(v)) for v in rng.exponential(2, 300)] + [("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = charts.histogram_by(df, ["g"], "v").collect()
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        part = [r for r in got if r["g"] == g]
        if g == "c":
            assert [(r["bin_lo"], r["bin_hi"], r["n"]) for r in part] == [(3.5, 4.5, 1)]
            continue
        counts, _ = np.histogram(vals, bins=len(part), range=(vals.min(), vals.max()))
        assert [r["n"] for r in part] == list(counts)


def test_named_columns_of_any_kind_have_a_mode(spark):
    from framewise.operators.profile import categorical_profile, describe_categorical

    df = spark.createDataFrame([(10, True), (9, True), (9, False), (10, None)], "age int, member boolean")
    assert [tuple(r) for r in categorical_profile(df, ["age"]).collect()] == [("age", 2, "9")]
    assert [tuple(r) for r in describe_categorical(df, ["member"]).collect()] == [("member", 3, 2, "true", 2)]


def test_error_bars_keep_types_and_split_by_hue(spark):
    rows = [(x, h, float(v)) for x in (10, 9) for h in ("p", "q") for v in range(40)]
    df = spark.createDataFrame(rows, "x int, h string, y double")
    got = charts.mean_bootstrap_ci(df, "x", "y", hue="h", replicates=200).collect()
    assert [(r["x"], r["hue"], r["n"]) for r in got] == [(9, "p", 40), (10, "p", 40), (9, "q", 40), (10, "q", 40)]
    assert all(r["ci_lo"] < r["mean"] == 19.5 < r["ci_hi"] for r in got)


def test_removing_duplicates_keeps_negative_zero(spark):
    df = spark.createDataFrame([(0, -0.0), (1, 1.0)], "row_id int, v double")
    for keep in ("none", "first"):
        kept = duplicates.drop_duplicated(df, ["v"], keep, "row_id").orderBy("row_id").collect()
        assert [str(r["v"]) for r in kept] == ["-0.0", "1.0"]


@pytest.mark.parametrize("draw", [charts.histogram_by, charts.box_by])
def test_values_of_large_groups_are_not_sorted_by_group(spark, draw):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = draw(spark.range(1_000).selectExpr("id % 2 AS g", "cast(id AS double) AS v"), ["g"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") >= 1
    assert plan.count("SortMergeJoin") == 1  # of two tables with a row per bin or group
