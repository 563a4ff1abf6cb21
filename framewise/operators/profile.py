"""Table and column profiles: overview, missing values, numeric and text summaries.

All profiles work on any DataFrame.  Numeric columns are every NumericType,
text columns are strings; a value is missing when it is NULL or a float NaN.
Results are long tables with one row per column, in schema order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.columns import (
    NUMERIC,
    as_text,
    col,
    columns_of_kind,
    dtype_of,
    is_missing,
    kind_of,
    numeric_columns,
    present,
    require_columns,
    round_half_even,
    text_columns,
    type_name,
)
from framewise.functions.quantiles import column_order, exact_quantiles, unpivot_present
from framewise.operators.stats import column_moments

#: The figures that only numeric columns have.
NUMERIC_FIGURES = ["mean", "std", "min", "q1", "median", "q3", "max"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def select_by_kind(df: DataFrame, kind: str = NUMERIC, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the columns of one kind ('numeric', 'text' or 'non-numeric'), in schema order."""
    if kind == "non-numeric":
        keep = [c for c in df.columns if kind_of(dtype_of(df, c)) != NUMERIC and (columns is None or c in columns)]
    else:
        keep = columns_of_kind(df, kind, columns)
    return df.select(*[col(c) for c in keep])


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or NaN."""
    require_columns(df, columns)
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def table_overview(df: DataFrame) -> DataFrame:
    """(n_rows, n_columns, dtypes): distinct type names in order of first appearance."""
    names: list[str] = []
    for f in df.schema.fields:
        t = type_name(f.dataType)
        if t not in names:
            names.append(t)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(t) for t in names]).alias("dtypes"),
    )


def missing_report(
    df: DataFrame, columns: Sequence[str] | None = None, only_missing: bool = False, digits: int = 2
) -> DataFrame:
    """(column_name, n_missing, pct_missing) for every column, or only those with gaps."""
    columns = list(df.columns if columns is None else columns)
    require_columns(df, columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(is_missing(df, c).cast("long")).alias(f"m{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("n_missing"))
        for i, c in enumerate(columns)
    ]
    out = wide.select("_rows", F.inline(F.array(*rows)))
    pct = round_half_even(F.try_divide(F.col("n_missing") * 100.0, F.col("_rows")), digits)
    out = out.select("column_name", F.col("n_missing").cast("long"), pct.alias("pct_missing"))
    if only_missing:
        out = out.where(F.col("n_missing") > 0)
    return out


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency table of present values: (column_name, value, value_num, n).

    ``value`` is the text form; ``value_num`` is the numeric value for numeric
    columns (NULL otherwise) so that ties can be broken in numeric order.
    Partial aggregation collapses hot values before the shuffle.
    """
    columns = list(columns)
    if not columns:
        raise ValueError("no columns")
    pairs = []
    for c in columns:
        num = present(df, c).cast("double") if kind_of(dtype_of(df, c)) == NUMERIC else F.lit(None).cast("double")
        pairs.append(F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value"), num.alias("value_num")))
    long = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value", "value_num").agg(F.count(F.lit(1)).alias("n"))


def _mode_key() -> Column:
    # Most rows first, then the smallest value (numeric order, then code point).
    return F.struct((-F.col("n")).alias("a"), F.col("value_num").alias("b"), F.col("value").alias("c"))


def frequency_summary(freq: DataFrame) -> DataFrame:
    """(column_name, n, n_unique, top, top_num, freq) from a frequency table."""
    return freq.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", _mode_key()).alias("top"),
        F.min_by("value_num", _mode_key()).alias("top_num"),
        F.max("n").alias("freq"),
    )


def _keep_every_column(result: DataFrame, columns: Sequence[str], df: DataFrame) -> DataFrame:
    """Left-join a per-column result onto the full column list (all-missing columns keep a row)."""
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(result, "column_name", "left").orderBy(column_order(columns))


def _described(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    """The named columns, of any kind, or else every text column."""
    if columns is None:
        return text_columns(df, None)
    require_columns(df, columns)
    return list(columns)


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_unique, top) per text or named column; top ties go to the smallest value."""
    columns = _described(df, columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, n_unique bigint, top string")
    summary = frequency_summary(frequencies(df, columns))
    out = _keep_every_column(summary, columns, df)
    return out.select("column_name", F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"), "top")


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n, n_unique, top, freq) per text or named column."""
    columns = _described(df, columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, n bigint, n_unique bigint, top string, freq bigint")
    summary = frequency_summary(frequencies(df, columns))
    out = _keep_every_column(summary, columns, df)
    return out.select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        "top",
        F.col("freq").cast("long").alias("freq"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n, mean, std, min, q1, median, q3, max) per numeric column."""
    columns = numeric_columns(df, columns)
    if not columns:
        figures = ", ".join(f"{c} double" for c in NUMERIC_FIGURES)
        return df.sparkSession.createDataFrame([], f"column_name string, n bigint, {figures}")
    moments = column_moments(df, columns)
    qs = exact_quantiles(unpivot_present(df, columns), ["column_name"], "v", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    out = moments.join(qs.drop("n"), "column_name", "left").orderBy(column_order(columns))
    return out.select("column_name", F.col("n").cast("long"), "mean", "std", "min", "q1", "median", "q3", "max")


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None, digits: int | None = 2) -> DataFrame:
    """(column_name, mean, median, std) per numeric column, rounded to ``digits``."""
    columns = numeric_columns(df, columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, mean double, median double, std double")
    moments = column_moments(df, columns)
    qs = exact_quantiles(unpivot_present(df, columns), ["column_name"], "v", [("median", 0.5)])
    out = moments.join(qs.drop("n"), "column_name", "left").orderBy(column_order(columns))
    r = (lambda c: round_half_even(F.col(c), digits)) if digits is not None else F.col
    return out.select("column_name", r("mean").alias("mean"), r("median").alias("median"), r("std").alias("std"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column of any type: counts, most frequent value, and the figures of numeric columns.

    (column_name, n, n_unique, mode_number, mode_text, freq, mean, std, min, q1, median, q3, max).
    The mode of a numeric column is a number, any other is text, with times to the
    microsecond; ties go to the smallest value.  What a column's type or lack of values
    leaves undefined is NULL.
    """
    columns = df.columns if columns is None else list(columns)
    require_columns(df, columns)
    times = (T.TimestampType, T.TimestampNTZType)
    written = lambda c: F.date_format(col(c), TIME_FORMAT) if isinstance(dtype_of(df, c), times) else col(c)
    summary = frequency_summary(frequencies(df.select(*[written(c).alias(c) for c in columns]), columns))
    out = _keep_every_column(summary, columns, df)
    nums = numeric_columns(df, columns)
    out = out.join(describe_numeric(df, nums).drop("n"), "column_name", "left").orderBy(column_order(columns))
    numeric = F.col("column_name").isin(nums)
    return out.select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        F.when(numeric, F.col("top_num")).alias("mode_number"),
        F.when(~numeric, F.col("top")).alias("mode_text"),
        F.col("freq").cast("long").alias("freq"),
        *NUMERIC_FIGURES,
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, dtype, mean, median, std, n_unique, n_missing) for chosen columns of any kind.

    mean, median and std are NULL for non-numeric columns.
    """
    columns = list(columns)
    require_columns(df, columns)
    nums = numeric_columns(df, columns)
    counts = df.agg(
        *[F.sum(is_missing(df, c).cast("long")).alias(f"m{i}") for i, c in enumerate(columns)]
    )
    missing = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("n_missing"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    distinct = frequencies(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
    dtypes = df.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.lit(type_name(dtype_of(df, c))).alias("dtype")) for c in columns]
            )
        )
    )
    out = dtypes.join(missing, "column_name").join(distinct, "column_name", "left")
    if nums:
        moments = column_moments(df, nums).select("column_name", "mean", "std")
        med = exact_quantiles(unpivot_present(df, nums), ["column_name"], "v", [("median", 0.5)]).drop("n")
        out = out.join(moments, "column_name", "left").join(med, "column_name", "left")
    else:
        out = out.withColumn("mean", F.lit(None).cast("double")).withColumn("std", F.lit(None).cast("double"))
        out = out.withColumn("median", F.lit(None).cast("double"))
    return out.orderBy(column_order(columns)).select(
        "column_name",
        "dtype",
        "mean",
        "median",
        "std",
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
        F.col("n_missing").cast("long"),
    )


def value_shares(df: DataFrame, column: str, digits: int = 1) -> DataFrame:
    """(value, n, pct) per present value, most frequent first: the pie chart's data."""
    require_columns(df, [column])
    counts = df.where(~is_missing(df, column)).groupBy(present(df, column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n").alias("_total"))
    out = counts.crossJoin(F.broadcast(total))
    pct = round_half_even(F.col("n") * 100.0 / F.col("_total"), digits)
    return out.select("value", "n", pct.alias("pct")).orderBy(F.desc("n"), "value")


def top_categories(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """(column_name, rank, value, n): the ``k`` most frequent present values per column.

    By default every non-numeric column (text and boolean).  Ties go by value
    ascending.  The rank filter lets Spark keep only the top ``k`` per column in
    each partition before the shuffle.
    """
    if columns is None:
        columns = [c for c in df.columns if kind_of(dtype_of(df, c)) != NUMERIC
                   and isinstance(dtype_of(df, c), (T.StringType, T.BooleanType))]
    columns = list(columns)
    freq = frequencies(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.col("value_num").asc_nulls_first(), "value")
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n").orderBy(
        column_order(columns), "rank"
    )


def preview(df: DataFrame, order_by: Sequence[str] | str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of ``order_by`` (a distributed top-k)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[col(k) for k in keys]).limit(n)
