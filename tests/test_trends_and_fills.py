"""Daily trends and fill comparisons against numpy and pandas, on made-up readings and the sensor export."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from framewise.operators.fill_comparison import METHODS, compare_fills
from framewise.operators.trends import daily_trend
from framewise.plans import readings

START = dt.datetime(2026, 3, 28, 23, 59, 59, 999_999)


def made_up_readings(spark, n=400):
    rng = np.random.default_rng(2)
    rows = []
    for i in rng.permutation(n).tolist():
        gap = i < 7 or 100 <= i < 160 or i > n - 4
        a = None if gap else float("nan") if i % 50 == 0 else round(float(rng.normal(10 + i / 50, 2)), 1)
        at = None if i % 31 == 0 else START + dt.timedelta(hours=i * 1.37, microseconds=i)
        rows.append((i * 3, at, a, int(rng.integers(0, 4)), None))
    return spark.createDataFrame(rows, "row_no long, read_at timestamp_ntz, a double, b int, c double")


def test_trend_equals_numpy(spark):
    df = made_up_readings(spark)
    table = df.toPandas()
    got = daily_trend(df, "read_at", ["a", "b", "c"]).toPandas()
    assert set(got.column_name) == {"a", "b"}
    for column, part in got.groupby("column_name"):
        kept = table.dropna(subset=[column, "read_at"])
        x = (kept.read_at - kept.read_at.min()).dt.total_seconds() / 86400
        assert part.slope.nunique() == 1
        assert part.slope.iloc[0] == pytest.approx(np.polyfit(x, kept[column], 1)[0], rel=1e-9)
        daily = kept.groupby(kept.read_at.dt.date)[column].agg(["size", "mean"])
        assert list(part.day) == list(daily.index) and list(part.n) == list(daily["size"])
        assert np.allclose(part["mean"], daily["mean"])


def test_values_of_one_time_have_no_trend(spark):
    df = spark.createDataFrame([(START, 1.0), (START, 2.0), (None, 3.0)], "t timestamp_ntz, v double")
    assert [(r.n, r["mean"], r.slope) for r in daily_trend(df, "t", ["v"]).collect()] == [(2, 1.5, None)]
    assert daily_trend(df.limit(0), "t", ["v"]).count() == 0


def filled(values, method):
    present = values.dropna()
    if method in ("ffill", "bfill"):
        return getattr(values, method)()
    if method == "none":
        return values
    fill = {"mean": present.mean, "median": present.median, "mode": lambda: present.mode().min(), "constant": lambda: 0.0}[method]()
    return values.fillna(fill)


def check_against_pandas(got, table, columns):
    assert [(r.column_name, r.method) for r in got] == [(c, m) for c in columns for m in METHODS]
    for r in got:
        values = filled(table[r.column_name].astype(float), r.method)
        expected = [values.isna().sum(), values.mean(), values.std(), values.median()]
        assert np.allclose([np.nan if x is None else x for x in r[2:]], expected, rtol=1e-9, atol=1e-9, equal_nan=True), r


@pytest.mark.parametrize("rows_per_bucket", [10, 1000])
def test_fills_compare_as_after_filling(spark, rows_per_bucket):
    df = made_up_readings(spark)
    got = compare_fills(df, "row_no", ["a", "b", "c"], rows_per_bucket=rows_per_bucket).collect()
    check_against_pandas(got, df.toPandas().sort_values("row_no"), ["a", "b", "c"])


def test_fill_comparison_of_the_sensor_export(spark, small_dir):
    table = pd.read_parquet(f"{small_dir}/readings.parquet").sort_values("row_no")
    check_against_pandas(readings.fill_methods_compared(spark, small_dir).collect(), table, readings.MEASURES)
