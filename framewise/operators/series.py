"""Irregular readings as a regular series: one row per device and hour, gaps carried forward."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, present_double, require_columns, require_numeric


def hourly_series(df: DataFrame, key: str, time: str, columns: Sequence[str]) -> DataFrame:
    """(key, hour, n, columns): the mean of each measure for every hour from a key's first to its last.

    ``n`` counts the readings of the hour.  An hour without a present value takes the
    measure's latest earlier mean of the same key, and is NULL before the first one.
    Rows without a time are left out.  Readings are averaged before the shuffle, so
    what a key's task sorts is its hours, however many readings it has.
    """
    columns = list(columns)
    require_columns(df, [key, time])
    require_numeric(df, columns)
    means = [F.avg(present_double(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    # Taking off the minutes needs no time zone, unlike date_trunc.
    hour = col(time) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col(time)), F.extract(F.lit("SECOND"), col(time)))
    hours = df.where(col(time).isNotNull()).groupBy(col(key).alias("_key"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), *means)

    # Each hour with readings also brings the empty hours up to the next one.
    along = Window.partitionBy("_key").orderBy("hour")
    earlier = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.last(f"_m{i}", ignorenulls=True).over(earlier).alias(f"_m{i}") for i in range(len(columns))]
    step = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("hour").over(along) - step, F.col("hour"))
    spans = hours.select("_key", F.col("hour").alias("_from"), until.alias("_until"), "n", *carried)
    each = spans.withColumn("hour", F.explode(F.sequence("_from", "_until", step)))
    return each.select(
        F.col("_key").alias(key), "hour", F.when(F.col("hour") == F.col("_from"), F.col("n")).otherwise(0).alias("n"),
        *[F.col(f"_m{i}").alias(c) for i, c in enumerate(columns)],
    )
