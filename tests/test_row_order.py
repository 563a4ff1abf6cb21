"""Runs of gaps, versions of records and hourly series, also across the edges of stretches."""

import datetime as dt
import math
import random

import pytest

from framewise.operators.gaps import missing_runs
from framewise.operators.series import hourly_series
from framewise.operators.versions import version_changes

NAN = float("nan")


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1_000])
def test_runs_equal_a_walk_over_the_rows(spark, rows_per_bucket):
    rng = random.Random(4)
    rows = [(3 * i, rng.choice([None, NAN, 1.0]), None if 5 < i < 25 else 2.0) for i in range(40)]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "row_no long, a double, b double")
    expected = []
    for at, name in ((1, "a"), (2, "b")):
        run = []
        for row in [*rows, (None, 0.0, 0.0)]:
            if row[at] is None or math.isnan(row[at]):
                run.append(row[0])
            elif run:
                expected.append((name, run[0], run[-1], len(run)))
                run = []
    got = missing_runs(df, "row_no", ["a", "b"], rows_per_bucket)
    assert got.columns == ["column_name", "first_row_no", "last_row_no", "n"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_gaps_and_no_rows_give_no_runs(spark):
    assert missing_runs(spark.createDataFrame([(1, 2.0)], "row_no long, a double"), "row_no", ["a"]).count() == 0
    assert missing_runs(spark.createDataFrame([], "row_no long, a double"), "row_no", ["a"]).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 1_000])
def test_changes_between_versions(spark, rows_per_bucket):
    rows = [
        (1, 7, "é", NAN, None), (2, 8, "x", 1.0, 1), (3, 7, "é", NAN, None), (4, 7, "é", None, 5),
        (5, None, "x", 1.0, 1), (6, None, "x", 1.0, 1), (7, 7, "é", None, 5),
    ]
    df = spark.createDataFrame(rows[::-1], "row_no long, id long, `a.b` string, c double, n int")
    got = version_changes(df, ["id"], "row_no", rows_per_bucket)
    assert got.columns == ["row_no", "id", "previous_row_no", "changed_columns"]
    assert sorted(map(tuple, got.collect())) == [(3, 7, 1, ["a.b"]), (4, 7, 3, ["c", "n"]), (6, None, 5, []), (7, 7, 4, [])]


def test_hours_without_readings_take_the_last_mean(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 29, hour, minute, 1, 5)
    rows = [(1, at(4, 59), 3.0), (1, at(1), None), (1, at(1, 30), NAN), (1, at(2), 1.0), (1, at(2, 59), 2.0), (2, at(3), None), (2, None, 9.0)]
    got = hourly_series(spark.createDataFrame(rows, "device long, t timestamp_ntz, v double"), "device", "t", ["v"])
    hour = lambda h: dt.datetime(2026, 3, 29, h)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, hour(1), 2, None), (1, hour(2), 2, 1.5), (1, hour(3), 0, 1.5), (1, hour(4), 1, 3.0), (2, hour(3), 1, None),
    ]


def test_hours_do_not_depend_on_the_time_zone(spark):
    rows = [(1, dt.datetime(2026, 3, 29, h, 30), float(h)) for h in (1, 2, 3)]
    df = spark.createDataFrame(rows, "device long, t timestamp_ntz, v double")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = hourly_series(df, "device", "t", ["v"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((r["hour"].hour, r.n, r.v) for r in got) == [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0)]
