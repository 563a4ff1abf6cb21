"""Unbroken runs of missing values in row order.

Runs are found inside stretches of equally many rows, so no task holds the whole
file.  Only the runs that touch the edge of a stretch, at most two each, are then
joined to their neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, is_missing, require_columns
from framewise.functions.positions import with_positions


def missing_runs(df: DataFrame, order_by: str, columns: Sequence[str], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(column_name, first_<order_by>, last_<order_by>, n) for every longest run of missing values.

    ``order_by`` orders the rows and should be unique; its numbers may have holes.
    A single gap is a run of 1.  Columns without gaps, and empty tables, give no rows.
    """
    columns = list(columns)
    require_columns(df, [order_by, *columns])
    if not columns:
        raise ValueError("no columns")
    gaps = F.array_compact(F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in columns]))
    placed = with_positions(df.select(col(order_by).alias("_order"), gaps.alias("_gaps")), ["_order"], "_at")
    bucket = F.call_function("div", F.col("_at"), F.lit(rows_per_bucket))
    missing = placed.select("_order", "_at", bucket.alias("_bucket"), F.explode("_gaps").alias("column_name"))

    # Along a run, the position and the count of gaps so far grow alike.
    within = Window.partitionBy("column_name", "_bucket").orderBy("_at")
    runs = (
        missing.withColumn("_run", F.col("_at") - F.row_number().over(within))
        .groupBy("column_name", "_bucket", "_run")
        .agg(
            F.min("_order").alias("_first"), F.max("_order").alias("_last"),
            F.min("_at").alias("_start"), F.max("_at").alias("_end"), F.count(F.lit(1)).alias("n"),
        )
    )
    at_edge = (F.col("_start") % rows_per_bucket == 0) | (F.col("_end") % rows_per_bucket == rows_per_bucket - 1)
    along = Window.partitionBy("column_name").orderBy("_start")
    begins = F.coalesce(F.lag("_end").over(along) + 1 != F.col("_start"), F.lit(True))
    joined = (
        runs.where(at_edge)
        .withColumn("_begins", begins.cast("long"))
        .withColumn("_run", F.sum("_begins").over(along))
        .groupBy("column_name", "_run")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("n").alias("n"))
    )
    out = ["column_name", F.col("_first").alias(f"first_{order_by}"), F.col("_last").alias(f"last_{order_by}"), "n"]
    return runs.where(~at_edge).select(*out).unionByName(joined.select(*out))
