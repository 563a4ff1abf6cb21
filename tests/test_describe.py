"""Descriptions of columns of any type, and tables that lack a kind of column."""

import pandas as pd
import pytest

from framewise.operators import profile
from framewise.plans import survey


def test_survey_columns_equal_pandas(spark, small_dir):
    table = pd.read_parquet(f"{small_dir}/responses.parquet")
    rows = survey.every_column_described(spark, small_dir).collect()
    assert [r.column_name for r in rows] == list(table.columns)
    for r in rows:
        values = table[r.column_name].dropna()
        counts = values.value_counts()
        mode = min(counts[counts == counts.max()].index)
        assert (r.n, r.n_unique, r.freq) == (len(values), len(counts), counts.max())
        if r.mean is None:
            text = mode.isoformat(" ", "microseconds") if hasattr(mode, "isoformat") else str(mode).lower() if isinstance(mode, bool) else mode
            assert (r.mode_text, r.mode_number) == (text, None)
        else:
            figures = [mode, values.mean(), values.std(), values.min(), *values.quantile([0.25, 0.5, 0.75]), values.max()]
            # row_no is so large that a double leaves its deviation about eight digits.
            assert [r.mode_number, r["mean"], r["std"], r["min"], r.q1, r.median, r.q3, r["max"]] == pytest.approx(figures, rel=1e-8)


def test_tables_without_a_kind_of_column(spark):
    text = spark.createDataFrame([("a", None), ("b", None), ("b", None)], "t string, empty string")
    assert profile.describe_numeric(text).count() == profile.numeric_profile(text).count() == 0
    rows = {r.column_name: r for r in profile.describe_columns(text).collect()}
    assert (rows["t"].n, rows["t"].mode_text, rows["t"].freq, rows["t"]["mean"]) == (3, "b", 2, None)
    assert (rows["empty"].n, rows["empty"].n_unique, rows["empty"].mode_text, rows["empty"].freq) == (0, 0, None, None)
    numbers = spark.createDataFrame([(1, 2.0)], "i int, d double")
    assert profile.categorical_profile(numbers).count() == profile.describe_categorical(numbers).count() == 0


def test_error_band_by_hue(spark, small_dir):
    table = pd.read_parquet(f"{small_dir}/responses.parquet").dropna(subset=["household_size", "income", "plan"])
    groups = table.groupby(["plan", "household_size"]).income
    rows = survey.income_band_by_household_per_plan(spark, small_dir).collect()
    assert len(rows) == groups.ngroups
    for r in rows:
        y = groups.get_group((r.hue, r.x))
        assert (r.n, r["mean"]) == (len(y), pytest.approx(y.mean()))
        if len(y) == 1:
            assert r.ci_lo is None and r.ci_hi is None
        else:
            assert y.min() - 1e-6 <= r.ci_lo <= r["mean"] + 1e-6 and r["mean"] - 1e-6 <= r.ci_hi <= y.max() + 1e-6
        if len(y) >= 30:
            se = y.std() / len(y) ** 0.5
            assert abs(r.ci_lo - (y.mean() - 1.96 * se)) < 1.5 * se and abs(r.ci_hi - (y.mean() + 1.96 * se)) < 1.5 * se
