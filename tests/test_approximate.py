"""Approximate and resampled results stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from framewise.plans import readings, rides


@pytest.fixture(scope="module")
def rides_pd(sf001):
    df = pd.read_parquet(f"{sf001}/rides.parquet")
    return df


def _bounds(values, p, e):
    v = np.sort(values)
    return np.quantile(v, max(0.0, p - e)), np.quantile(v, min(1.0, p + e))


def test_describe_approx(spark, sf001, rides_pd):
    got = {r["column_name"]: r for r in rides.describe_measures_approx(spark, sf001).collect()}
    for c in ["distance_km", "fare", "tip"]:
        v = rides_pd[c].dropna().to_numpy()
        r = got[c]
        assert r["n"] == len(v) and r["min"] == v.min() and r["max"] == v.max()
        assert r["mean"] == pytest.approx(v.mean()) and r["std"] == pytest.approx(v.std(ddof=1))
        for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            lo, hi = _bounds(v, p, 0.01)
            assert lo <= r[name] <= hi


def test_distinct_estimates(spark, sf001, rides_pd):
    for r in rides.distinct_count_estimates(spark, sf001).collect():
        exact = rides_pd[r["column_name"]].dropna().nunique()
        tol = 1 if exact < 20 else 0.05 * exact
        assert abs(r["n_unique_approx"] - exact) <= tol
        assert r["n"] == rides_pd[r["column_name"]].notna().sum()


def test_top_zones(spark, sf001, rides_pd):
    counts = rides_pd["pickup_zone"].dropna().value_counts()
    total = counts.sum()
    got = rides.busiest_pickup_zones_approx(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert len({r["value"] for r in got}) == 5
    for r in got:
        assert abs(r["n_approx"] - counts[r["value"]]) <= 0.001 * total
    fifth = counts.iloc[4]
    must = set(counts[counts > fifth + 0.002 * total].index)
    assert must <= {r["value"] for r in got}


def test_fare_outliers_approx(spark, sf001, rides_pd):
    v = rides_pd["fare"].dropna().to_numpy()
    got = {r["row_no"] for r in rides.fare_outliers_approx(spark, sf001).collect()}
    q1lo, q1hi = _bounds(v, 0.25, 0.005)
    q3lo, q3hi = _bounds(v, 0.75, 0.005)
    fares = rides_pd.dropna(subset=["fare"]).set_index("row_no")["fare"]
    widest = set(fares[(fares < q1lo - 1.5 * (q3hi - q1lo)) | (fares > q3hi + 1.5 * (q3hi - q1lo))].index)
    narrowest = set(fares[(fares < q1hi - 1.5 * (q3lo - q1hi)) | (fares > q3lo + 1.5 * (q3lo - q1hi))].index)
    assert widest <= got <= narrowest


def test_approx_histogram_counts(spark, sf001):
    rd = pd.read_parquet(f"{sf001}/readings.parquet")
    v = rd["temperature"].dropna().to_numpy()
    bins = readings.temperature_histogram_approx(spark, sf001).orderBy("bin").collect()
    exact = readings.temperature_histogram(spark, sf001).count()
    assert abs(len(bins) - exact) <= 0.05 * exact
    assert sum(b["n"] for b in bins) == len(v)
    edges = [b["bin_lo"] for b in bins] + [bins[-1]["bin_hi"]]
    counts, _ = np.histogram(v, bins=np.array(edges))
    assert [b["n"] for b in bins] == list(counts)


def test_bootstrap_intervals(spark, sf001, rides_pd):
    kept = rides_pd.dropna(subset=["vehicle_type", "fare"])
    for r in rides.fare_by_vehicle_bootstrap(spark, sf001).collect():
        y = kept.loc[kept["vehicle_type"] == r["x"], "fare"].to_numpy()
        assert r["n"] == len(y) and r["mean"] == pytest.approx(y.mean())
        if len(y) < 2:
            assert r["ci_lo"] is None
            continue
        assert y.min() <= r["ci_lo"] <= r["mean"] <= r["ci_hi"] <= y.max()
        if len(y) >= 30:
            se = y.std(ddof=1) / math.sqrt(len(y))
            assert abs(r["ci_lo"] - (r["mean"] - 1.959964 * se)) <= 1.5 * se
            assert abs(r["ci_hi"] - (r["mean"] + 1.959964 * se)) <= 1.5 * se
