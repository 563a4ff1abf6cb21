"""Estimates learned from other columns: error on given trips, and small or odd tables."""

import glob

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from framewise.operators.learned_fill import fill_learned
from framewise.plans import rides

SCHEMA = "id long, y double, x double, kind string"


def test_fares_are_close_to_those_known(spark, small_dir, scratch):
    got = rides.fares_estimated(spark, small_dir, scratch)
    assert got.columns == ["row_no", "fare", "estimate", "filled"]
    rows = got.toPandas()
    given = pd.read_parquet(f"{small_dir}/rides.parquet").set_index("row_no").fare
    assert sorted(rows.row_no) == sorted(given.index)
    assert rows.set_index("row_no").filled.to_dict() == given.isna().to_dict()
    assert rows.estimate.notna().all()
    assert (rows.fare == rows.estimate)[rows.filled].all()
    known = rows[~rows.filled]
    assert (known.fare == known.row_no.map(given)).all()
    assert (known.estimate - known.fare).abs().median() <= (known.fare - known.fare.median()).abs().median() / 4
    (report,) = (pd.read_csv(f) for f in glob.glob(f"{scratch}/error/*.csv"))
    assert report.n_held_out[0] > 0 and report.median_error[0] < report.median_error_of_median[0] / 4


def test_gaps_in_other_columns_and_extreme_values(spark):
    rows = [(i, 2.0 * i + (5 if i % 2 else 0), float(i), "odd" if i % 2 else "even") for i in range(400)]
    rows[7] = (7, 1e6, 7.0, "odd")
    rows += [(400, None, 100.0, "odd"), (401, float("nan"), 100.0, "odd"), (402, None, None, None)]
    got = {r.id: r for r in fill_learned(spark.createDataFrame(rows, SCHEMA), "y", ["x", "kind"]).rows.collect()}
    assert abs(got[400].y - 205) < 1 and got[400].estimate == got[401].estimate == got[401].y
    assert got[402].filled and got[402].y is not None
    assert got[7].y == 1e6 and abs(got[7].estimate - 19) < 1


def test_few_or_no_values(spark):
    few = fill_learned(spark.createDataFrame([(1, 3.0, 1.0, "a"), (2, None, None, None)], SCHEMA), "y", ["x", "kind"])
    assert [tuple(r)[-2:] for r in few.rows.orderBy("id").collect()] == [(3.0, False), (3.0, True)]
    none = fill_learned(spark.createDataFrame([(1, None, 1.0, "a")], SCHEMA), "y", ["x", "kind"])
    assert none.rows.collect()[0].estimate is None
    assert fill_learned(spark.createDataFrame([], SCHEMA), "y", ["x"]).rows.count() == 0


def test_learning_takes_few_passes(spark, small_dir, scratch):
    context = spark.sparkContext
    context.setJobGroup("few-passes", "fares estimated")
    try:
        rides.fares_estimated(spark, small_dir, scratch)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("few-passes")) < 80


def test_estimates_have_the_least_huber_loss(spark):
    draw = np.random.default_rng(5)
    x, z = draw.normal(50, 9, 1_500), draw.exponential(3, 1_500)
    y = 4 + 0.7 * x - 2 * z + draw.standard_t(2, 1_500)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "x": x, "z": z}))
    vectors = VectorAssembler(inputCols=["x", "z"], outputCol="v").transform(df)
    model = LinearRegression(featuresCol="v", labelCol="y", loss="huber", tol=1e-9).fit(vectors)
    got = fill_learned(df, "y", ["x", "z"]).rows.toPandas()
    expected = model.intercept + got[["x", "z"]].to_numpy() @ model.coefficients.toArray()
    assert np.abs(got.estimate - expected).max() < 0.05


def test_rows_alike_labels_only_and_infinite_numbers(spark):
    alike = fill_learned(spark.createDataFrame([(i, 3.0, 0.1, "a") for i in range(150)] + [(150, None, 0.2, "a")], SCHEMA), "y", ["x", "kind"])
    assert {round(r.estimate, 6) for r in alike.rows.collect()} == {3.0}
    rows = [(i, float(i % 2), float("inf") if i % 5 == 0 else 1e300 if i == 7 else 1.0, "ab"[i % 2]) for i in range(200)] + [(200, None, None, "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    for columns in (["kind"], ["x", "kind"]):
        got = {r.id: r.estimate for r in fill_learned(df, "y", columns).rows.collect()}
        assert abs(got[200] - 1) < 0.01 and abs(got[4]) < 0.01
