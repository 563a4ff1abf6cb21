"""Outlier detection by the interquartile rule or by z-scores.

Both methods compute a small per-column statistics table in one aggregation,
broadcast it, and test each row with a built-in predicate.  Missing values are
never outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import col, present_double, require_columns, require_numeric
from framewise.functions.quantiles import approx_quantiles, exact_quantiles, unpivot_present
from framewise.operators.stats import column_moments

METHODS = ("iqr", "zscore")


def _check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown outlier method {method!r}; use one of {METHODS}")


def outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    k: float = 1.5,
    threshold: float = 3.0,
    exact: bool = True,
    accuracy: int | None = None,
) -> DataFrame:
    """(column_name, method, lower_bound, upper_bound, n) per numeric column.

    iqr: Q1 − k·IQR and Q3 + k·IQR.  zscore: mean ∓ threshold·std, with NULL
    bounds when std is 0 or undefined (no row can then be an outlier).
    """
    _check_method(method)
    columns = list(columns)
    require_numeric(df, columns)
    if method == "iqr":
        fn = exact_quantiles if exact else approx_quantiles
        qs = fn(unpivot_present(df, columns), ["column_name"], "v", [("q1", 0.25), ("q3", 0.75)], accuracy)
        iqr = F.col("q3") - F.col("q1")
        return qs.select(
            "column_name",
            F.lit("iqr").alias("method"),
            (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"),
            (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"),
            "n",
            F.lit(True).alias("_usable"),
        )
    m = column_moments(df, columns)
    return m.select(
        "column_name",
        F.lit("zscore").alias("method"),
        (F.col("mean") - F.lit(threshold) * F.col("std")).alias("lower_bound"),
        (F.col("mean") + F.lit(threshold) * F.col("std")).alias("upper_bound"),
        "n",
        (F.coalesce(F.col("std"), F.lit(0.0)) > 0).alias("_usable"),
    ).where(F.col("n") > 0)


def _wide(bounds: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        pick = F.col("column_name") == c
        aggs += [
            F.max(F.when(pick, F.col("lower_bound"))).alias(f"_lo{i}"),
            F.max(F.when(pick, F.col("upper_bound"))).alias(f"_hi{i}"),
            F.max(F.when(pick, F.col("_usable"))).alias(f"_ok{i}"),
        ]
    return bounds.agg(*aggs)


def outlier_flags(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    row_id: str = "row_id",
    y: str | None = None,
    k: float = 1.5,
    threshold: float = 3.0,
    exact: bool = True,
) -> DataFrame:
    """Every row as (row_id, value[, y], is_outlier); missing values are not outliers."""
    _check_method(method)
    require_numeric(df, [column])
    require_columns(df, [row_id] + ([y] if y else []))
    x = present_double(df, column)
    if method == "zscore":
        stats = df.agg(F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_std"))
        pred = F.abs(F.try_divide(F.col("value") - F.col("_mean"), F.col("_std"))) > F.lit(threshold)
    else:
        bounds = outlier_bounds(df, [column], "iqr", k=k, exact=exact)
        stats = _wide(bounds, [column])
        pred = (F.col("value") < F.col("_lo0")) | (F.col("value") > F.col("_hi0"))
    base = df.select(col(row_id).alias(row_id), x.alias("value"), *([present_double(df, y).alias("y")] if y else []))
    joined = base.crossJoin(F.broadcast(stats))
    return joined.select(row_id, "value", *(["y"] if y else []), F.coalesce(pred, F.lit(False)).alias("is_outlier"))


def detect_outliers(
    df: DataFrame,
    column: str,
    method: str = "iqr",
    row_id: str = "row_id",
    k: float = 1.5,
    threshold: float = 3.0,
    exact: bool = True,
) -> DataFrame:
    """Only the outlier rows: (row_id, value, method)."""
    flags = outlier_flags(df, column, method, row_id, k=k, threshold=threshold, exact=exact)
    return flags.where("is_outlier").select(row_id, "value", F.lit(method).alias("method"))


def outlier_summary(
    df: DataFrame,
    columns: Sequence[str],
    methods: Sequence[str] = METHODS,
    k: float = 1.5,
    threshold: float = 3.0,
) -> DataFrame:
    """(column_name, method, lower_bound, upper_bound, n_outliers) for many columns at once.

    The bounds of every column and method form one small table; one more pass
    counts the present values strictly outside them.
    """
    columns = list(columns)
    require_numeric(df, columns)
    parts = [outlier_bounds(df, columns, m, k=k, threshold=threshold) for m in methods]
    bounds = parts[0]
    for p in parts[1:]:
        bounds = bounds.unionByName(p)
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"),
    ).crossJoin(df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in methods])).alias("method")))
    bounds = names.join(bounds, ["column_name", "method"], "left")
    long = unpivot_present(df, columns)
    flagged = long.join(F.broadcast(bounds), "column_name").where(
        F.col("_usable") & ((F.col("v") < F.col("lower_bound")) | (F.col("v") > F.col("upper_bound")))
    )
    counts = flagged.groupBy("column_name", "method").agg(F.count(F.lit(1)).alias("n_outliers"))
    out = bounds.join(counts, ["column_name", "method"], "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.select(
        "column_name",
        "method",
        "lower_bound",
        "upper_bound",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
    ).orderBy(order, "method")
