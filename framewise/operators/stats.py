"""Per-column statistics computed in one aggregation and returned in long form.

``column_moments`` reads every chosen column in a single pass (one partial and
one final aggregate), then turns the one-row result into one row per column.
The result is tiny, so later steps may broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import is_missing, present_double


def column_moments(df: DataFrame, columns: Sequence[str], extra: bool = False) -> DataFrame:
    """(column_name, n_rows, n, n_missing, mean, std, min, max[, skewness, m2]) per numeric column.

    ``std`` is the sample deviation; ``skewness`` is the bias-corrected sample
    skewness sqrt(n(n-1))/(n-2)·g1, NULL for n < 3 and 0 for a constant column.
    """
    columns = list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = present_double(df, c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.sum(is_missing(df, c).cast("long")).alias(f"miss{i}"),
        ]
        if extra:
            aggs += [F.skewness(x).alias(f"g1_{i}"), F.var_pop(x).alias(f"m2_{i}")]
    wide = df.agg(*aggs)
    fields = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}")
        parts = [
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            n.alias("n"),
            F.coalesce(F.col(f"miss{i}"), F.lit(0)).cast("long").alias("n_missing"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        ]
        if extra:
            nd = n.cast("double")
            corrected = F.sqrt(nd * (nd - 1)) / (nd - 2) * F.col(f"g1_{i}")
            skew = (
                F.when(n < 3, F.lit(None).cast("double"))
                .when(F.col(f"m2_{i}") == 0, F.lit(0.0))
                .otherwise(corrected)
            )
            parts += [skew.alias("skewness"), F.col(f"m2_{i}").alias("m2")]
        fields.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*fields)))
