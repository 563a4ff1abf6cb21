"""Filling gaps of a number column with an estimate learned from the row's other columns.

The estimate is a linear regression with Huber's loss, so a few extreme values hardly
move it.  Values that aren't numbers are hashed into a fixed number of slots; a gap in a
column counts as a feature of its own, so every row gets an estimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions import regression
from framewise.functions.columns import NUMERIC, as_text, col, dtype_of, kind_of, present_double, require_columns, require_numeric
from framewise.sources.tables import staged

#: With fewer present values than this, the estimate is their median.
LEAST_ROWS = 100
HASHED_FEATURES = 4_096
#: One row in so many is kept out of a first fit, to measure the error.
HELD_OUT = 10


@dataclass
class LearnedFill:
    """``rows``: the table with ``estimate`` and ``filled`` added; ``error``: n_held_out, median_error, median_error_of_median."""

    rows: DataFrame
    error: DataFrame


def _finite(c: Column) -> Column:
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def _features(df: DataFrame, columns: Sequence[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """Numbers (NULL: a gap), and the slots of all other values, by new names."""
    numbers, labels = {}, {}
    for i, c in enumerate(columns):
        if kind_of(dtype_of(df, c)) == NUMERIC:
            numbers[f"_f{i}"] = _finite(present_double(df, c))
        else:
            labels[f"_f{i}"] = F.pmod(F.xxhash64(F.lit(i), F.coalesce(as_text(df, c), F.lit(""))), F.lit(HASHED_FEATURES)).cast("int")
    return numbers, labels


def fill_learned(df: DataFrame, target: str, columns: Sequence[str]) -> LearnedFill:
    """Fill the gaps of ``target`` with what ``columns`` let expect, learned from the rows that have it.

    Adds ``estimate`` for every row and ``filled`` (whether ``target`` was missing).  Rows
    equal in ``columns`` get the same estimate.  Without any value of ``target`` all estimates
    are NULL.  The reported error is that of a first fit on rows kept out of it, beside the
    error of filling with the median.
    """
    columns = list(columns)
    require_columns(df, columns)
    require_numeric(df, [target])
    if target in columns or not columns:
        raise ValueError("the estimate needs other columns than the one it fills")
    numbers, labels = _features(df, columns)
    made = [c.alias(name) for name, c in (numbers | labels).items()]
    value = present_double(df, target)
    known = staged(df.select(_finite(value).alias("_value"), *made).where("_value is not null"), "features")
    known = known.withColumn("_held_out", F.pmod(F.xxhash64(*known.columns), F.lit(HELD_OUT)) == 0)
    n, quartiles = known.agg(F.count("_value"), F.percentile_approx("_value", [0.25, 0.5, 0.75], 100_000)).first()
    median = quartiles[1] if n else None
    if n < LEAST_ROWS:
        tested = estimate = F.lit(median).cast("double")
    else:
        begun = regression.start(known, "_value", quartiles, list(numbers), list(labels))
        first = regression.improved(begun, known.where("not _held_out"), "_value")
        tested, estimate = first.estimate(), regression.improved(first, known, "_value").estimate()
    off = lambda guess: F.percentile_approx(F.abs(guess - F.col("_value")), 0.5, 10_000)
    error = known.where("_held_out").agg(
        F.count(F.lit(1)).alias("n_held_out"), off(tested).alias("median_error"), off(F.lit(median)).alias("median_error_of_median")
    )
    given = [col(c).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    rows = df.select(*given, value.alias("_value"), *made).withColumn("estimate", estimate)
    out = [(F.coalesce("_value", "estimate") if c == target else F.col(f"_c{i}")).alias(c) for i, c in enumerate(df.columns)]
    return LearnedFill(rows.select(*out, "estimate", F.col("_value").isNull().alias("filled")), error)
