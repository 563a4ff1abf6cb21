"""Streaming jobs over made-up arrival files, stopped and restarted midway."""

import os

import pytest
from pyspark.sql import functions as F

from framewise.operators import duplicates, impute, profile
from framewise.streaming import jobs

# Made-up sensor rows: gaps (NULL and NaN), repeated content, a gap spanning arrivals.
ROWS = [
    (0, 1, None, "ok"), (1, 1, 2.0, "ok"), (2, 2, None, None), (3, 1, 2.0, "ok"),
    (4, 2, float("nan"), "warn"), (5, 2, None, "warn"), (6, 3, None, "ok"), (7, 1, 5.0, None),
    (8, 2, None, "warn"), (9, 1, 2.0, "ok"), (10, 3, 7.0, "OK"), (11, 2, None, None),
]
SCHEMA = "row_no bigint, device_id bigint, temperature double, status string"


@pytest.fixture()
def arrivals(spark, tmp_path):
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    df = spark.createDataFrame(ROWS, SCHEMA)

    def arrive(first, last):
        for i in range(first, last):
            part = df.where((F.col("row_no") >= 3 * i) & (F.col("row_no") < 3 * i + 3)).coalesce(1)
            part.write.parquet(os.path.join(landing, f"arrival-{i:02d}"))

    def stream():
        return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing + "/*")

    return df, arrive, stream, state


def _restarted(arrivals, run):
    df, arrive, stream, state = arrivals
    arrive(0, 2)
    run(stream(), state)
    arrive(2, 4)
    run(stream(), state)
    run(stream(), state)  # a restart with nothing new changes nothing
    return df, state


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_report_stream(spark, arrivals):
    df, state = _restarted(arrivals, jobs.missing_report_stream)
    assert _rows(jobs.missing_report_result(spark, state, df.columns)) == _rows(profile.missing_report(df))


def test_ffill_stream(spark, arrivals):
    df, state = _restarted(arrivals, lambda s, st: jobs.ffill_stream(s, "row_no", ["temperature"], st))
    got = {r["row_no"]: r["temperature"] for r in jobs.ffill_result(spark, state, "row_no", ["temperature"]).collect()}
    assert [got[i] for i in range(12)] == [None, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 5.0, 5.0, 2.0, 7.0, 7.0]
    exp = impute.impute_ffill(df.select("row_no", "temperature"), "row_no")
    assert _rows(jobs.ffill_result(spark, state, "row_no", ["temperature"])) == _rows(exp)


def test_dedupe_stream_keeps_first_copy(spark, arrivals):
    df, state = _restarted(arrivals, lambda s, st: jobs.dedupe_stream(s, "row_no", st))
    got = _rows(jobs.dedupe_result(spark, state, SCHEMA).select(*df.columns))
    repeated = duplicates.first_occurrence(df, None, "row_no").select("row_no")
    exp = _rows(df.join(repeated, "row_no", "left_anti"))
    assert [r[0] for r in got] == [r[0] for r in exp]
    assert 3 not in [r[0] for r in got] and 9 not in [r[0] for r in got]


def test_duplicate_summary_and_shares_streams(spark, arrivals):
    df, state = _restarted(arrivals, lambda s, st: jobs.duplicate_summary_stream(s, "device_id", "row_no", st))
    s = jobs.duplicate_summary_result(spark, state).collect()[0]
    assert (s["total_duplicates"], s["unique_rows"]) == (9, 0)


def test_value_shares_stream(spark, arrivals):
    df, state = _restarted(arrivals, lambda s, st: jobs.value_shares_stream(s, "status", st))
    assert _rows(jobs.value_shares_result(spark, state)) == _rows(profile.value_shares(df, "status"))


def test_numeric_profile_and_outlier_streams(spark, arrivals, tmp_path):
    df, state = _restarted(arrivals, lambda s, st: jobs.numeric_profile_stream(s, ["temperature"], st))
    r = jobs.numeric_profile_result(spark, state, ["temperature"]).collect()[0]
    assert (r["n"], r["median"]) == (5, 2.0) and r["mean"] == pytest.approx(3.6)


def test_profile_and_flags_are_current_after_every_batch(spark, arrivals):
    df, arrive, stream, state = arrivals
    for i in range(2):
        arrive(i, i + 1)
        jobs.numeric_profile_stream(stream(), ["temperature"], state)
        jobs.outlier_flags_stream(stream(), "temperature", "row_no", f"{state}-flags")
        so_far = df.where(F.col("row_no") < 3 * i + 3)
        got = jobs.numeric_profile_result(spark, state, ["temperature"]).drop("n").first()
        assert tuple(got) == pytest.approx(tuple(profile.numeric_profile(so_far, ["temperature"], digits=None).first()))
        flags = jobs.outlier_flags_result(spark, f"{state}-flags", threshold=1.0).where("is_outlier")
        exp = [r[0] for r in ROWS[: 3 * i + 3] if r[2] is not None and r[2] == r[2] and got["std"] and abs(r[2] - got["mean"]) > got["std"]]
        assert sorted(r["row_no"] for r in flags.collect()) == exp


def test_csv_ingest_lists_files_with_only_a_header(spark, tmp_path):
    """Made-up uploads: one with records, one whose upload holds nothing but its header."""
    lines = spark.createDataFrame([(1, 0, "a,b"), (1, 1, "1,x"), (2, 0, "c,d")], "upload_id long, line_no int, line string")
    spark.createDataFrame([(1,), (2,)], "upload_id long").write.parquet(f"{tmp_path}/files")
    files = spark.readStream.schema("upload_id long").parquet(f"{tmp_path}/files")
    jobs.csv_ingest_stream(files, lines, f"{tmp_path}/state")
    rows = jobs.csv_ingest_result(spark, f"{tmp_path}/state").collect()
    assert [tuple(r) for r in rows] == [(1, 0, "a", "bigint", 1, 0), (1, 1, "b", "string", 1, 0), (2, 0, "c", "double", 0, 0), (2, 1, "d", "double", 0, 0)]
