"""Duplicate rows by a key of one or more columns.

Keys match when every key column is equal, with NULL equal to NULL and NaN
equal to NaN (Spark's grouping semantics).  Every operator aggregates by key
with map-side partial aggregation, so a key holding a large share of the rows
collapses before the shuffle; none of them collects a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import col, dtype_of, is_float, require_columns
from framewise.functions.quantiles import null_safe_join


def _keys(df: DataFrame, keys: Sequence[str] | None, exclude: Sequence[str] = ()) -> list[str]:
    keys = [c for c in df.columns if c not in exclude] if keys is None else list(keys)
    require_columns(df, keys)
    if not keys:
        raise ValueError("no key columns")
    return keys


def first_occurrence(df: DataFrame, keys: Sequence[str] | None, order_by: str) -> DataFrame:
    """Rows that repeat an earlier row's key, with ``first_<order_by>`` of that key.

    ``order_by`` defines "earlier" and must be unique.  One aggregation finds the
    smallest ``order_by`` of each repeated key; the join back handles a hot key
    with Spark's adaptive skew-join split.
    """
    keys = _keys(df, keys, exclude=[order_by])
    first = (
        df.groupBy(*[col(k) for k in keys])
        .agg(F.min(col(order_by)).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    joined = null_safe_join(df, first, keys)
    return joined.where(col(order_by) != F.col("_first")).withColumnRenamed("_first", f"first_{order_by}")


def duplicate_rows(df: DataFrame, keys: Sequence[str] | None, order_by: str) -> DataFrame:
    """Every occurrence of a key after its first, all columns (pandas ``keep='first'``)."""
    dup = first_occurrence(df, keys, order_by)
    return dup.select(*[col(c) for c in df.columns])


def drop_duplicated(
    df: DataFrame, keys: Sequence[str] | None = None, keep: str = "none", order_by: str | None = None
) -> DataFrame:
    """Remove repeated keys.

    keep='none': only rows whose key occurs exactly once survive (the first copy
    goes too).  keep='first': one row per key, the one with the smallest
    ``order_by``.  ``keys=None`` means every column except ``order_by``.
    """
    keys = _keys(df, keys, exclude=[order_by] if order_by else [])
    # Grouping turns -0.0 into 0.0, so fractional keys are carried along as they are.
    rest = [c for c in df.columns if c not in keys or is_float(dtype_of(df, c))]
    payload = F.struct(*[col(c).alias(c) for c in rest]) if rest else F.lit(None)
    if keep == "none":
        grouped = df.groupBy(*[col(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("_n"), F.any_value(payload).alias("_row")
        )
        kept = grouped.where(F.col("_n") == 1)
    elif keep == "first":
        if order_by is None:
            raise ValueError("keep='first' needs order_by")
        kept = df.groupBy(*[col(k) for k in keys]).agg(F.min_by(payload, col(order_by)).alias("_row"))
    else:
        raise ValueError("keep must be 'none' or 'first'")
    return kept.select(*[F.col(f"_row.`{c}`").alias(c) if c in rest else col(c) for c in df.columns])


def duplicate_summary(df: DataFrame, keys: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """(columns_checked, total_duplicates, unique_rows, pct_duplicates).

    total_duplicates counts rows after the first of their key; unique_rows counts
    rows whose key occurs once; pct = 100·dups / (dups + unique), 1 decimal.
    """
    keys = _keys(df, keys, exclude=exclude)
    counts = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    s = counts.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("total_duplicates"),
        F.count_if(F.col("_n") == 1).cast("long").alias("unique_rows"),
    )
    pct = F.rint(F.try_divide(F.col("total_duplicates") * 1000.0, F.col("total_duplicates") + F.col("unique_rows"))) / 10.0
    return s.select(
        F.array(*[F.lit(k) for k in keys]).alias("columns_checked"),
        "total_duplicates",
        "unique_rows",
        pct.alias("pct_duplicates"),
    )


def key_text(df: DataFrame, name: str) -> Column:
    """A value as text with equality intact: NULL stays NULL, NaN stays 'NaN', -0.0 is 0.0."""
    c = col(name)
    if is_float(dtype_of(df, name)):
        c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return c.cast("string")


def duplicates_by_column(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_duplicated): per column alone, rows whose value another row shares.

    First copies count; NULL equals NULL.
    """
    columns = list(df.columns if columns is None else columns)
    require_columns(df, columns)
    pairs = [F.struct(F.lit(c).alias("column_name"), key_text(df, c).alias("value")) for c in columns]
    long = df.select(F.inline(F.array(*pairs)))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("n_duplicated")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return per.orderBy(order)
