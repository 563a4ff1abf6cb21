"""What each fill method would do to a column's centre and spread, worked out without filling it.

A forward fill repeats a value as often as gaps follow it, a backward fill as
often as gaps precede it.  So each present value is weighted with the rows it
would hold, and weighted values are counted once for all methods.  Fills with one
figure add that figure with the number of gaps.  Only statistics with one row per
column and method reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, present_double, require_columns, require_numeric
from framewise.functions.positions import with_positions
from framewise.functions.quantiles import values_at_ranks
from framewise.sources.tables import staged

METHODS = ["none", "mean", "median", "mode", "constant", "ffill", "bfill"]
RESULT = "column_name string, method string, n_missing bigint, mean double, std double, median double"


def gap_weights(df: DataFrame, order_by: str, columns: Sequence[str], rows_per_bucket: int) -> tuple[DataFrame, int]:
    """(column_name, v, none, ffill, bfill): rows that hold each value before and after a fill; and the number of rows."""
    numbers = df.select(col(order_by).alias("_order"), *[present_double(df, c).alias(f"_c{i}") for i, c in enumerate(columns)])
    placed = with_positions(numbers, ["_order"], "_key")
    rows = placed.count()
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("v")) for i, c in enumerate(columns)]
    bucket = F.call_function("div", F.col("_key"), F.lit(rows_per_bucket)).alias("_bucket")
    long = placed.select("_key", bucket, F.inline(F.array(*pairs))).where("v is not null")
    # The neighbours of a bucket's first and last values lie in the nearest buckets that have any.
    edges = long.groupBy("column_name", "_bucket").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    by_bucket = Window.partitionBy("column_name").orderBy("_bucket")
    edges = edges.select(
        "column_name", "_bucket", F.lag("_last", 1, -1).over(by_bucket).alias("_before"), F.lead("_first", 1, rows).over(by_bucket).alias("_after")
    )
    within = Window.partitionBy("column_name", "_bucket").orderBy("_key")
    near = long.select("*", F.lag("_key").over(within).alias("_p"), F.lead("_key").over(within).alias("_n")).join(edges, ["column_name", "_bucket"])
    weights = near.groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("none"),
        F.sum(F.coalesce("_n", "_after") - F.col("_key")).alias("ffill"),
        F.sum(F.col("_key") - F.coalesce("_p", "_before")).alias("bfill"),
    )
    return staged(weights, "gap-weights"), rows


def compare_fills(df: DataFrame, order_by: str, columns: Sequence[str], constant: float = 0.0, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(column_name, method, n_missing, mean, std, median) per numeric column and method of METHODS.

    ``n_missing`` counts the gaps that a method leaves: all for 'none', those without
    an earlier (later) value for 'ffill' ('bfill'), all in a column without values but
    for 'constant'.  The figures are those of present and filled values together,
    ``std`` the sample deviation; they are NULL where undefined.  ``order_by`` must be
    unique.
    """
    columns = list(columns)
    require_columns(df, [order_by])
    require_numeric(df, columns)
    spark = df.sparkSession
    weights, rows = gap_weights(df, order_by, columns, rows_per_bucket)
    kinds = ["none", "ffill", "bfill"]
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("method"), F.col(k).alias("_c")) for k in kinds]))
    counted = weights.select("column_name", F.col("v").alias("_v"), each)
    keys = ["column_name", "method"]

    def at_ranks(wanted: set[tuple[str, str, int]]) -> dict[tuple[str, str, int], float]:
        if not wanted:
            return {}
        ranks = spark.createDataFrame(sorted(wanted), "column_name string, method string, _rank long")
        return {(r.column_name, r.method, r["_rank"]): r["_v"] for r in values_at_ranks(counted, ranks, keys).collect()}

    mode = F.min_by("_v", F.struct(-F.col("_c"), F.col("_v")))
    found = counted.groupBy(*keys).agg(F.sum("_c").alias("n"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"), mode.alias("mode"))
    sums = {(r.column_name, r.method): r for r in found.collect()}
    middle = lambda n: ((n - 1) // 2, n // 2)
    ranked = at_ranks({(*key, k) for key, r in sums.items() for k in middle(r.n)})
    medians = {key: sum(ranked[*key, k] for k in middle(r.n)) / 2 for key, r in sums.items()}

    fills = {(c, "constant"): float(constant) for c in columns}
    for (c, kind), r in sums.items():
        if kind == "none":
            fills |= {(c, "mean"): r["mean"], (c, "median"): medians[c, kind], (c, "mode"): r.mode}
    centres = spark.createDataFrame([(*key, r["mean"]) for key, r in sums.items()], "column_name string, method string, _mean double")
    spread = counted.join(F.broadcast(centres), keys).groupBy(*keys).agg(F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_mean"), 2)).alias("squares"))
    squares = {(r.column_name, r.method): r.squares for r in spread.collect()}
    figures = spark.createDataFrame([(c, m, f) for (c, m), f in fills.items()], "column_name string, fill string, _fill double")
    lower = counted.where("method = 'none'").join(F.broadcast(figures), "column_name").groupBy("column_name", "fill")
    below = {(r.column_name, r.fill): r.n for r in lower.agg(F.sum(F.when(F.col("_v") < F.col("_fill"), F.col("_c")).otherwise(0)).alias("n")).collect()}

    def in_filled(c: str, method: str, k: int) -> int | None:
        """Rank among the present values of what stands at rank ``k`` after the fill; None for the fill itself."""
        gaps = rows - sums[c, "none"].n
        return k if k < below[c, method] else None if k < below[c, method] + gaps else k - gaps

    present = {c for c, kind in sums if kind == "none"}
    wanted = {(c, m): [in_filled(c, m, k) for k in middle(rows)] for c, m in fills if c in present}
    ranked = at_ranks({(c, "none", k) for (c, _), places in wanted.items() for k in places if k is not None})

    def figures_of(c: str, method: str) -> tuple:
        if c not in present:
            filled = method == "constant" and rows > 0
            return (0, float(constant), 0.0 if rows > 1 else None, float(constant)) if filled else (0 if method == "constant" else rows, None, None, None)
        if method in kinds:
            r = sums[c, method]
            return rows - r.n, r["mean"], math.sqrt(squares[c, method] / (r.n - 1)) if r.n > 1 else None, medians[c, method]
        r, fill = sums[c, "none"], fills[c, method]
        gaps = rows - r.n
        mean = r["mean"] + (fill - r["mean"]) * gaps / rows
        total = squares[c, "none"] + r.n * (r["mean"] - mean) ** 2 + gaps * (fill - mean) ** 2
        values = [fill if k is None else ranked[c, "none", k] for k in wanted[c, method]]
        return 0, mean, math.sqrt(total / (rows - 1)) if rows > 1 else None, sum(values) / 2

    return spark.createDataFrame([(c, m, *figures_of(c, m)) for c in columns for m in METHODS], RESULT)
