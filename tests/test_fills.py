import math

import numpy as np
import pandas as pd
import pytest

from framewise.operators.impute import (
    impute_bfill,
    impute_constant,
    impute_ffill,
    impute_mean,
    impute_median,
    impute_mode,
)

GAPS = [
    (0, None, 3, "b"),
    (1, 1.0, 3, None),
    (2, 2.0, 1, "a"),
    (3, None, 1, "b"),
    (4, 3.0, None, "a"),
    (5, 10.0, 4, None),
    (6, None, None, "c"),
]
SCHEMA = "row_id bigint, x double, k bigint, cat string"


@pytest.fixture(params=["null", "nan"])
def gaps(spark, request):
    rows = GAPS if request.param == "null" else [(r, float("nan") if x is None else x, k, c) for r, x, k, c in GAPS]
    return spark.createDataFrame(rows, SCHEMA)


def _col(df, name):
    return [r[name] for r in df.orderBy("row_id").collect()]


def test_value_fills(gaps):
    assert _col(impute_mean(gaps), "x") == [4.0, 1.0, 2.0, 4.0, 3.0, 10.0, 4.0]
    assert _col(impute_mean(gaps), "k") == [3.0, 3.0, 1.0, 1.0, 2.4, 4.0, 2.4]
    assert _col(impute_median(gaps), "x") == [2.5, 1.0, 2.0, 2.5, 3.0, 10.0, 2.5]
    assert _col(impute_median(gaps), "k") == [3.0, 3.0, 1.0, 1.0, 3.0, 4.0, 3.0]
    mode = impute_mode(gaps)
    assert _col(mode, "x") == [1.0, 1.0, 2.0, 1.0, 3.0, 10.0, 1.0]
    assert _col(mode, "k") == [3, 3, 1, 1, 1, 4, 1]
    assert _col(mode, "cat") == ["b", "a", "a", "b", "a", "a", "c"]
    const = impute_constant(gaps)
    assert _col(const, "x") == [0.0, 1.0, 2.0, 0.0, 3.0, 10.0, 0.0]
    assert _col(const, "cat") == ["b", "MISSING", "a", "b", "a", "MISSING", "c"]
    assert dict(const.dtypes)["k"] == "bigint"


def test_order_fills_on_fixture(gaps):
    assert _col(impute_ffill(gaps, "row_id"), "x") == [None, 1.0, 2.0, 2.0, 3.0, 10.0, 10.0]
    assert _col(impute_bfill(gaps, "row_id"), "x") == [1.0, 1.0, 2.0, 3.0, 3.0, 10.0, None]


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 50, 10_000])
def test_order_fills_match_pandas_across_buckets(spark, rows_per_bucket):
    rng = np.random.default_rng(11)
    n = 400
    ids = np.sort(rng.choice(np.arange(5000), n, replace=False))
    x = rng.normal(0, 1, n)
    x[rng.random(n) < 0.4] = np.nan
    x[100:230] = np.nan  # a gap spanning many buckets
    x[:5] = np.nan  # leading gap
    x[-7:] = np.nan  # trailing gap
    s = np.where(rng.random(n) < 0.5, None, rng.choice(["p", "q", "r"], n)).astype(object)
    pdf = pd.DataFrame({"row_id": ids, "x": x, "s": s})
    rows = [(int(a), None if math.isnan(b) else float(b), c) for a, b, c in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "row_id bigint, x double, s string").repartition(7)
    for fill, method in ((impute_ffill, "ffill"), (impute_bfill, "bfill")):
        got = fill(df, "row_id", rows_per_bucket=rows_per_bucket).orderBy("row_id").toPandas()
        exp = getattr(pdf, method)()
        assert got["x"].isna().equals(exp["x"].isna())
        assert np.allclose(got["x"].fillna(-99), exp["x"].fillna(-99))
        assert list(got["s"].fillna("~")) == list(exp["s"].fillna("~"))


def test_all_missing_and_empty_columns(spark):
    df = spark.createDataFrame([(0, 5.0, None, 1.0, None), (1, 5.0, None, None, None), (2, 5.0, None, None, None)],
                               "row_id bigint, constant double, all_null double, single double, no_text string")
    for fill in (impute_mean, impute_median, impute_mode):
        out = fill(df).orderBy("row_id").collect()
        assert [r["all_null"] for r in out] == [None, None, None]
    const = impute_constant(df).orderBy("row_id").collect()
    assert [r["all_null"] for r in const] == [0.0, 0.0, 0.0]
    assert [r["no_text"] for r in const] == ["MISSING"] * 3
    assert impute_mean(df.limit(0)).count() == 0


def test_order_fill_by_local_timestamps(spark):
    import datetime

    base = datetime.datetime(2026, 3, 29, 1, 0)
    rows = [(base + datetime.timedelta(minutes=20 * i), None if i % 3 else float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, x double").repartition(3)
    got = [r["x"] for r in impute_ffill(df, "at", rows_per_bucket=2).orderBy("at").collect()]
    assert got == [0.0, 0.0, 0.0, 3.0, 3.0, 3.0, 6.0, 6.0, 6.0, 9.0, 9.0, 9.0]
