"""Fill diagnostics and fill advice, and filling each column by its advised method.

The advice rule, in order: a column that is entirely missing gets a constant;
a non-numeric column gets its mode; a numeric column with outliers (some
|x − mean| / std > 3) or a skew beyond ±0.5 gets its median; otherwise its
mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import NUMERIC, TEXT, col, dtype_of, kind_of, numeric_columns, present, present_double, type_name
from framewise.functions.quantiles import exact_quantiles, unpivot_present
from framewise.operators.profile import frequencies, missing_report
from framewise.operators.stats import column_moments

SKEW_LIMIT = 0.5
Z_LIMIT = 3.0


def _columns_with_gaps(df: DataFrame) -> list[str]:
    """Names of the columns holding at least one missing value (a one-row statistic)."""
    report = missing_report(df).where(F.col("n_missing") > 0).select("column_name")
    return [r[0] for r in report.collect()]


def imputation_diagnostics(df: DataFrame) -> DataFrame:
    """(column_name, dtype, n_missing, pct_missing, n_unique, skewness, has_outliers) for columns with gaps.

    skewness is bias-corrected (NULL for n < 3, 0 for a constant column);
    has_outliers is true when some present |x − mean| / std exceeds 3, false
    when std is 0 or there is one value, NULL with no value.  Both are NULL for
    non-numeric columns.
    """
    gaps = _columns_with_gaps(df)
    schema = "column_name string, dtype string, n_missing bigint, pct_missing double, n_unique bigint, skewness double, has_outliers boolean"
    if not gaps:
        return df.sparkSession.createDataFrame([], schema)
    miss = missing_report(df, gaps)
    uniq = frequencies(df, gaps).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))
    names = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(type_name(dtype_of(df, c))).alias("dtype")) for c in gaps]))
    )
    out = names.join(miss, "column_name").join(uniq, "column_name", "left")
    nums = numeric_columns(df, gaps)
    if nums:
        m = column_moments(df, nums, extra=True)
        spread = F.greatest(F.col("max") - F.col("mean"), F.col("mean") - F.col("min"))
        has = (
            F.when(F.col("n") == 0, F.lit(None).cast("boolean"))
            .when(F.coalesce(F.col("std"), F.lit(0.0)) == 0, F.lit(False))
            .otherwise(F.try_divide(spread, F.col("std")) > Z_LIMIT)
        )
        m = m.select("column_name", "skewness", has.alias("has_outliers"))
        out = out.join(m, "column_name", "left")
    else:
        out = out.withColumn("skewness", F.lit(None).cast("double")).withColumn("has_outliers", F.lit(None).cast("boolean"))
    order = F.array_position(F.array(*[F.lit(c) for c in gaps]), F.col("column_name"))
    return out.orderBy(order).select(
        "column_name", "dtype", "n_missing", "pct_missing",
        F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"), "skewness", "has_outliers",
    )


def imputation_advice(df: DataFrame, ordered: bool = False) -> DataFrame:
    """Diagnostics plus (method, reason) per column with gaps.

    ``ordered=True`` says the rows are a sequence, which advises a forward fill
    for columns that are not entirely missing.
    """
    diag = imputation_diagnostics(df)
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    is_num = F.col("dtype").isin(*numeric_types) | F.col("dtype").startswith("decimal")
    all_missing = F.col("n_unique") == 0
    skewed = F.abs(F.col("skewness")) > SKEW_LIMIT
    method = (
        F.when(all_missing, F.lit("constant"))
        .when(F.lit(ordered), F.lit("ffill"))
        .when(~is_num, F.lit("mode"))
        .when(F.coalesce(F.col("has_outliers"), F.lit(False)) | F.coalesce(skewed, F.lit(False)), F.lit("median"))
        .otherwise(F.lit("mean"))
    )
    reason = (
        F.when(all_missing, F.lit("every value is missing, so only a constant can fill it"))
        .when(F.lit(ordered), F.lit("rows form a sequence, so the previous value is the best guess"))
        .when(~is_num, F.lit("not numeric: the most frequent value keeps the category mix"))
        .when(F.coalesce(F.col("has_outliers"), F.lit(False)), F.lit("outliers beyond 3 standard deviations would pull a mean"))
        .when(F.coalesce(skewed, F.lit(False)), F.format_string("skewness %.2f exceeds 0.5, so the median is more typical", F.col("skewness")))
        .otherwise(F.lit("roughly symmetric without outliers, so the mean is representative"))
    )
    return diag.select("*", method.alias("method"), reason.alias("reason"))


def impute_by_advice(
    df: DataFrame, number: float = 0, text: str = "MISSING", as_double: Sequence[str] = ()
) -> DataFrame:
    """Fill every column with gaps by its advised method.

    Numeric columns with gaps become double, and so do those in ``as_double``
    whether or not they have gaps; other types are kept.  All
    statistics come from the present values of the whole table, in one
    statistics row that is broadcast.
    """
    advice = {r["column_name"]: r["method"] for r in imputation_advice(df).select("column_name", "method").collect()}
    nums = [c for c in advice if kind_of(dtype_of(df, c)) == NUMERIC]
    stats_cols = []
    if nums:
        means = df.agg(*[F.avg(present_double(df, c)).alias(f"_mean{i}") for i, c in enumerate(nums)])
        med = exact_quantiles(unpivot_present(df, nums), ["column_name"], "v", [("median", 0.5)])
        meds = med.agg(*[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"_med{i}") for i, c in enumerate(nums)])
        stats_cols += [means, meds]
    modes_needed = [c for c, m in advice.items() if m == "mode"]
    if modes_needed:
        freq = frequencies(df, modes_needed)
        key = F.struct((-F.col("n")).alias("a"), F.col("value_num").alias("b"), F.col("value").alias("c"))
        modes = freq.groupBy("column_name").agg(F.min_by("value", key).alias("mode"))
        stats_cols.append(modes.agg(*[F.max(F.when(F.col("column_name") == c, F.col("mode"))).alias(f"_mode{i}") for i, c in enumerate(modes_needed)]))
    joined = df
    for s in stats_cols:
        joined = joined.crossJoin(F.broadcast(s))
    out = []
    for c in df.columns:
        m = advice.get(c)
        if m is None:
            out.append(present_double(df, c).alias(c) if c in as_double else col(c))
            continue
        kind = kind_of(dtype_of(df, c))
        if kind == NUMERIC:
            i = nums.index(c)
            x = present_double(df, c)
            fill = {
                "mean": F.col(f"_mean{i}"),
                "median": F.col(f"_med{i}"),
                "constant": F.lit(float(number)),
                "mode": F.col(f"_mode{modes_needed.index(c)}").cast("double") if c in modes_needed else F.lit(None),
            }[m]
            out.append(F.coalesce(x, fill).alias(c))
        elif m == "mode":
            out.append(F.coalesce(present(df, c), F.col(f"_mode{modes_needed.index(c)}").cast(dtype_of(df, c))).alias(c))
        elif m == "constant" and kind == TEXT:
            out.append(F.coalesce(col(c), F.lit(text)).alias(c))
        else:
            out.append(col(c))
    return joined.select(*out)
