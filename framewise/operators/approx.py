"""One-pass approximate profiles for very large tables.

Quartiles come from Greenwald-Khanna sketches (``percentile_approx``), distinct
counts from HyperLogLog++ (``approx_count_distinct``) and heavy hitters from a
frequent-items sketch (``approx_top_k``).  All sketches have bounded memory and
merge across partitions, so each profile is a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import as_text, present, present_double, require_columns


def describe_numeric_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """(column_name, n, mean, std, min, q1, median, q3, max): exact moments, approximate quartiles."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        x = present_double(df, c)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_estimates(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, n, n_unique_approx): exact present count, HyperLogLog++ distinct estimate.

    Values are unpivoted to (column_name, text) so that one grouped
    aggregation keeps a single sketch shape for all columns.
    """
    columns = list(columns)
    require_columns(df, columns)
    pairs = [F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("v")) for c in columns]
    long = df.select(F.inline(F.array(*pairs)))
    est = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.approx_count_distinct("v", rsd).cast("long").alias("n_unique_approx")
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    out = names.join(est, "column_name", "left").orderBy(order)
    return out.select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_unique_approx", F.lit(0)).cast("long").alias("n_unique_approx"),
    )


def busiest_values(df: DataFrame, column: str, k: int = 5, max_items_tracked: int = 10000) -> DataFrame:
    """(rank, value, n_approx): the ``k`` most frequent present values from a frequent-items sketch."""
    require_columns(df, [column])
    x = present(df, column).alias("_x")
    top = df.select(x).where(F.col("_x").isNotNull()).agg(
        F.expr(f"approx_top_k(_x, {int(k)}, {int(max_items_tracked)})").alias("_top")
    )
    items = top.select(F.posexplode("_top").alias("_pos", "_item"))
    return items.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_item.item").cast("string").alias("value"),
        F.col("_item.count").cast("long").alias("n_approx"),
    )
