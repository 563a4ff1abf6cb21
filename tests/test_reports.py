"""Reports, advice and scaling comparison against pandas on the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from framewise.plans import readings, rides, survey

NUMERIC = ("int32", "int64", "float64")


def _numpy_round(x, d):
    return np.rint(x * 10**d) / 10**d


@pytest.fixture(scope="module")
def tables(sf001):
    return {t: pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("rides", "readings", "responses")}


def _present(s):
    return s.dropna()


def _expected_diagnostics(df):
    out = {}
    n = len(df)
    for c in df.columns:
        s = df[c]
        miss = int(s.isna().sum())
        if miss == 0:
            continue
        p = _present(s)
        row = {"n_missing": miss, "pct_missing": _numpy_round(100 * miss / n, 2), "n_unique": p.nunique()}
        if str(s.dtype) in NUMERIC or str(s.dtype).startswith("Int"):
            v = p.astype(float)
            sk = None if len(v) < 3 else (0.0 if v.var(ddof=0) == 0 else float(v.skew()))
            sd = v.std(ddof=1) if len(v) > 1 else 0.0
            has = None if len(v) == 0 else (False if not sd else bool((np.abs(v - v.mean()) / sd > 3).any()))
            row.update(skewness=sk, has_outliers=has, numeric=True)
        else:
            row.update(skewness=None, has_outliers=None, numeric=False)
        out[c] = row
    return out


def _check_diagnostics(got, exp):
    assert set(got) == set(exp)
    for c, e in exp.items():
        g = got[c]
        assert (g["n_missing"], g["n_unique"]) == (e["n_missing"], e["n_unique"]), c
        assert g["pct_missing"] == pytest.approx(e["pct_missing"])
        if e["skewness"] is None:
            assert g["skewness"] is None
        else:
            assert g["skewness"] == pytest.approx(e["skewness"], rel=1e-6, abs=1e-9)
        assert g["has_outliers"] == e["has_outliers"], c


def test_fill_diagnostics(spark, sf001, tables):
    got = {r["column_name"]: r for r in rides.fill_diagnostics(spark, sf001).collect()}
    _check_diagnostics(got, _expected_diagnostics(tables["rides"]))


def test_fill_advice_and_advised_fill(spark, sf001, tables):
    df = tables["readings"]
    exp = _expected_diagnostics(df)
    got = {r["column_name"]: r for r in readings.fill_advice(spark, sf001).collect()}
    _check_diagnostics(got, exp)
    for c, e in exp.items():
        if e["n_missing"] == len(df):
            method = "constant"
        elif not e["numeric"]:
            method = "mode"
        elif e["has_outliers"] or (e["skewness"] is not None and abs(e["skewness"]) > 0.5):
            method = "median"
        else:
            method = "mean"
        assert got[c]["method"] == method
    filled = readings.advised_fill(spark, sf001).toPandas().set_index("row_no").sort_index()
    base = df.set_index("row_no").sort_index()
    for c, e in exp.items():
        s = base[c]
        p = s.dropna()
        m = got[c]["method"]
        if m == "mean":
            fill = p.astype(float).mean()
        elif m == "median":
            fill = p.astype(float).median()
        elif m == "mode":
            counts = p.value_counts()
            fill = sorted(counts[counts == counts.max()].index, key=lambda v: str(v).encode())[0] if e["numeric"] is False else None
        else:
            fill = 0
        out = filled[c]
        assert out.isna().sum() == 0 or m == "mode" and fill is None
        mask = s.isna()
        if m in ("mean", "median"):
            assert np.allclose(out[mask].astype(float), fill)
            assert np.allclose(out[~mask].astype(float), s[~mask].astype(float))
        elif m == "mode" and fill is not None and not isinstance(fill, pd.Timestamp):
            assert (out[mask] == fill).all()


def test_insight_statistics(spark, sf001, tables):
    df = tables["rides"]
    got = {(r["section"], r["column_name"], r["metric"]): (r["value_num"], r["value_text"]) for r in rides.insight_statistics(spark, sf001).collect()}
    assert got[("overview", None, "n_rows")][0] == len(df) and got[("overview", None, "n_columns")][0] == 18
    for c in df.columns:
        s = df[c]
        if s.isna().any():
            assert got[("missing", c, "n_missing")][0] == s.isna().sum()
            assert got[("missing", c, "pct_missing")][0] == pytest.approx(_numpy_round(100 * s.isna().sum() / len(df), 2))
        if str(s.dtype) in NUMERIC:
            v = s.dropna().astype(float)
            assert got[("numeric", c, "mean")][0] == pytest.approx(_numpy_round(v.mean(), 2))
            assert got[("numeric", c, "median")][0] == pytest.approx(_numpy_round(v.median(), 2))
        if s.dtype == object and s.dropna().map(lambda v: isinstance(v, str)).all():
            p = s.dropna()
            counts = p.value_counts()
            top = sorted(counts[counts == counts.max()].index, key=lambda t: t.encode())[0]
            assert got[("categorical", c, "n_unique")][0] == p.nunique()
            assert got[("categorical", c, "top")][1] == top


def test_profile_report(spark, sf001, tables):
    df = tables["responses"]
    rows = survey.analysis_report(spark, sf001).collect()
    got = {(r["section"], r["column_name"], r["metric"]): (r["value_num"], r["value_text"]) for r in rows}
    for c in ("age", "income", "satisfaction"):
        v = df[c].dropna().astype(float)
        assert got[("numeric", c, "q1")][0] == pytest.approx(_numpy_round(np.quantile(v, 0.25), 2))
        assert got[("numeric", c, "q3")][0] == pytest.approx(_numpy_round(np.quantile(v, 0.75), 2))
        assert got[("numeric", c, "n")][0] == len(v)
    for c in ("country", "would_recommend"):
        p = df[c].dropna()
        p = p.map(lambda b: "true" if b is True else ("false" if b is False else b))
        counts = p.value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
        for i, (value, n) in enumerate(ranked, start=1):
            assert got[("top_values", c, f"top_{i}")] == (n, value)


def test_scaling_comparison_bins(spark, sf001, tables):
    df = tables["readings"]
    got = readings.minmax_before_after(spark, sf001).toPandas()
    for c in ("temperature", "humidity"):
        v = df[c].dropna().to_numpy()
        scaled = (v - v.min()) / (v.max() - v.min())
        for stage, vals in (("before", v), ("after", scaled)):
            part = got[(got.column_name == c) & (got.stage == stage)].sort_values("bin")
            counts, edges = np.histogram(vals, bins=len(part), range=(vals.min(), vals.max()))
            assert list(part["n"]) == list(counts)
            q1, q3 = np.quantile(vals, [0.25, 0.75])
            n = len(vals)
            r = vals.max() - vals.min()
            target = min(max(2 * (q3 - q1) * n ** (-1 / 3), r / (2 * np.sqrt(n))), r / (np.log2(n) + 1))
            assert len(part) == int(np.ceil(r / target))
