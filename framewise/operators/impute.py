"""Filling missing values by a per-column value or by row order.

Value fills (mean, median, mode, constant) compute one statistics row for all
columns in a single aggregation, broadcast it and ``coalesce``: one scan for the
statistics, one streaming projection for the fill.

Order fills (forward and backward) never sort the whole table in one task.
Rows are cut into order-preserving buckets of the order key; each bucket is
filled with a window, then each bucket takes the last present value of all
earlier buckets from a small carry table (one row per bucket) joined back on
the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import (
    NUMERIC,
    TEXT,
    col,
    dtype_of,
    kind_of,
    numeric_columns,
    present,
    present_double,
    require_columns,
)
from framewise.functions.positions import with_positions
from framewise.functions.quantiles import approx_quantiles, exact_quantiles, unpivot_present
from framewise.operators.profile import frequencies


def _wide_stat(long: DataFrame, value: str, columns: Sequence[str]) -> DataFrame:
    """Turn (column_name, value) rows into one row with a column per name."""
    return long.agg(*[F.max(F.when(F.col("column_name") == c, F.col(value))).alias(f"_s{i}") for i, c in enumerate(columns)])


def _fill_with(df: DataFrame, columns: Sequence[str], stats: DataFrame, as_double: bool) -> DataFrame:
    joined = df.crossJoin(F.broadcast(stats))
    idx = {c: i for i, c in enumerate(columns)}
    out = []
    for c in df.columns:
        if c in idx:
            base = present_double(df, c) if as_double else present(df, c)
            fill = F.col(f"_s{idx[c]}")
            if not as_double:
                fill = fill.cast(dtype_of(df, c))
            out.append(F.coalesce(base, fill).alias(c))
        else:
            out.append(col(c))
    return joined.select(*out)


def impute_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill numeric gaps with the column mean; filled columns become double."""
    columns = numeric_columns(df, columns)
    if not columns:
        return df
    stats = df.agg(*[F.avg(present_double(df, c)).alias(f"_s{i}") for i, c in enumerate(columns)])
    return _fill_with(df, columns, stats, as_double=True)


def impute_median(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True, accuracy: int | None = None
) -> DataFrame:
    """Fill numeric gaps with the column median; filled columns become double.

    ``exact=False`` uses a one-pass approximate median (rank error 1/accuracy).
    """
    columns = numeric_columns(df, columns)
    if not columns:
        return df
    fn = exact_quantiles if exact else approx_quantiles
    med = fn(unpivot_present(df, columns), ["column_name"], "v", [("median", 0.5)], accuracy)
    return _fill_with(df, columns, _wide_stat(med, "median", columns), as_double=True)


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps with the most frequent present value (ties: the smallest); types kept."""
    if columns is None:
        columns = [c for c in df.columns if kind_of(dtype_of(df, c)) in (NUMERIC, TEXT)]
    columns = list(columns)
    require_columns(df, columns)
    if not columns:
        return df
    freq = frequencies(df, columns)
    key = F.struct((-F.col("n")).alias("a"), F.col("value_num").alias("b"), F.col("value").alias("c"))
    modes = freq.groupBy("column_name").agg(F.min_by("value", key).alias("mode"))
    stats = _wide_stat(modes, "mode", columns)
    # Text modes are cast back to each column's type by _fill_with.
    return _fill_with(df, columns, stats, as_double=False)


def impute_constant(
    df: DataFrame, columns: Sequence[str] | None = None, number: float = 0, text: str = "MISSING"
) -> DataFrame:
    """Fill numeric gaps with ``number`` and text gaps with ``text``; others unchanged.

    ``columns=None`` means every column; an empty list fills nothing.
    """
    chosen = set(df.columns if columns is None else columns)
    require_columns(df, chosen)
    out = []
    for c in df.columns:
        kind = kind_of(dtype_of(df, c))
        if c in chosen and kind == NUMERIC:
            out.append(F.coalesce(present(df, c), F.lit(number).cast(dtype_of(df, c))).alias(c))
        elif c in chosen and kind == TEXT:
            out.append(F.coalesce(col(c), F.lit(text)).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def _order_fill(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str] | None,
    rows_per_bucket: int,
    forward: bool,
) -> DataFrame:
    require_columns(df, [order_by])
    columns = [c for c in (df.columns if columns is None else columns) if c != order_by]
    require_columns(df, columns)
    if not columns:
        return df
    # Buckets are cut by position, so each holds as many rows, however uneven the keys.
    placed = with_positions(df, [order_by], "_key")
    chosen = set(columns)
    base = placed.select(
        *[present(df, c).alias(c) if c in chosen else col(c) for c in df.columns],
        F.call_function("div", F.col("_key"), F.lit(rows_per_bucket)).alias("_bucket"),
        "_key",
    )

    # Both directions use a running frame (unbounded preceding to current row),
    # which Spark evaluates in one pass; a backward fill runs it over the
    # descending order.  A frame reaching to "unbounded following" would be
    # re-evaluated for every row.
    order = F.col("_key").asc() if forward else F.col("_key").desc()
    frame = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = {c: F.last(col(c), ignorenulls=True).over(frame) for c in columns}
    pick = F.max_by if forward else F.min_by
    edge = {c: pick(col(c), F.when(col(c).isNotNull(), F.col("_key"))) for c in columns}
    bucket_order = F.col("_bucket").asc() if forward else F.col("_bucket").desc()
    carry_frame = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry_of = lambda c: F.last(F.col(c), ignorenulls=True).over(carry_frame)

    # One row per bucket: its last (first) present value of each column, then
    # the nearest present value from strictly earlier (later) buckets.
    edges = base.groupBy("_bucket").agg(*[edge[c].alias(f"_e{i}") for i, c in enumerate(columns)])
    carry = edges.select("_bucket", *[carry_of(f"_e{i}").alias(f"_c{i}") for i, c in enumerate(columns)])

    filled = base.select(
        *[within[c].alias(c) if c in chosen else col(c) for c in df.columns], "_bucket"
    )
    # The carry table has one row per bucket (rows / rows_per_bucket); the
    # planner broadcasts it when its measured size allows, and otherwise joins
    # on the bucket partitioning the window already produced.
    joined = filled.join(carry, "_bucket", "left")
    return joined.select(
        *[F.coalesce(col(c), F.col(f"_c{columns.index(c)}")).alias(c) if c in chosen else col(c) for c in df.columns]
    )


def impute_ffill(
    df: DataFrame, order_by: str, columns: Sequence[str] | None = None, rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Each gap takes the nearest earlier present value in ``order_by`` order.

    ``order_by`` must be unique.  Leading gaps stay NULL; types are unchanged.
    """
    return _order_fill(df, order_by, columns, rows_per_bucket, forward=True)


def impute_bfill(
    df: DataFrame, order_by: str, columns: Sequence[str] | None = None, rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Each gap takes the nearest later present value; trailing gaps stay NULL."""
    return _order_fill(df, order_by, columns, rows_per_bucket, forward=False)
