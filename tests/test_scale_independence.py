"""Results that must not depend on a table's size, its key's spread or which columns have gaps."""

from pyspark.sql import functions as F

from framewise.operators.advice import imputation_advice, impute_by_advice
from framewise.operators.impute import impute_bfill, impute_ffill
from framewise.sources import uploads


def test_one_present_value_among_many_rows_is_not_all_missing(spark):
    df = spark.range(40_001).select("id", F.when(F.col("id") == 7, 5.0).alias("x"), F.lit(None).cast("double").alias("y"))
    methods = {r.column_name: r.method for r in imputation_advice(df).collect()}
    assert methods == {"x": "mean", "y": "constant"}
    assert impute_by_advice(df).agg(F.min("x")).first()[0] == 5.0


def test_named_columns_are_double_with_or_without_gaps(spark):
    df = spark.createDataFrame([(1, 2), (2, 3)], "id long, battery int")
    assert dict(impute_by_advice(df, as_double=["battery"]).dtypes) == {"id": "bigint", "battery": "double"}


def test_fills_follow_keys_beyond_double_precision_and_far_off_keys(spark):
    big = 2**53
    rows = [(big + i, i if i % 2 else None) for i in range(40)] + [(-(2**62), None), (2**62, None)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    forward = {r.k: r.v for r in impute_ffill(df, "k", rows_per_bucket=5).collect()}
    backward = {r.k: r.v for r in impute_bfill(df, "k", rows_per_bucket=5).collect()}
    for i in range(40):
        assert forward[big + i] == (i if i % 2 else (i - 1 if i else None))
        assert backward[big + i] == (i if i % 2 else i + 1)
    assert (forward[2**62], backward[2**62], forward[-(2**62)], backward[-(2**62)]) == (39, None, None, 1)


def test_header_only_files_and_numbers_before_a_line_break(spark):
    # Made-up uploads: file 1 has a header alone, file 2 a quoted number that ends with a line break.
    lines = spark.createDataFrame([(1, 0, "a,b"), (2, 0, "a"), (2, 1, '"5\n"'), (2, 2, "6")], "upload_id long, line_no int, line string")
    types = uploads.column_types(uploads.cells(lines), uploads.headers(lines))
    got = {(r.upload_id, r.column_name): (r.column_type, r.n_rows) for r in types.collect()}
    assert got == {(1, "a"): ("double", 0), (1, "b"): ("double", 0), (2, "a"): ("string", 2)}
