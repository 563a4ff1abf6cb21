"""How measures run over time: daily means, and the slope of a straight line through all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, present_double, require_columns, require_numeric


def daily_trend(df: DataFrame, time: str, columns: Sequence[str]) -> DataFrame:
    """(column_name, day, n, mean, slope) per numeric column and day with values.

    ``slope`` is the change per day of the least-squares line through all of a
    column's values, the same on all of its rows, and NULL if they share one time.
    Rows without a time or a value don't count.  The rows are read once: each day
    gets moments around its own centre, to the microsecond, and a table with one row
    per day moves them to the common centre, so long spans cost no precision.
    """
    columns = list(columns)
    require_columns(df, [time])
    require_numeric(df, columns)
    t = col(time)
    of_day = (F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)).cast("double") / 86400
    pairs = [F.struct(F.lit(c).alias("column_name"), present_double(df, c).alias("v")) for c in columns]
    long = df.where(t.isNotNull()).select(F.to_date(t).alias("day"), of_day.alias("x"), F.inline(F.array(*pairs)))
    days = long.where("v is not null").groupBy("column_name", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.avg("x").alias("_x"),
        F.regr_sxx("v", "x").alias("_sxx"), F.regr_sxy("v", "x").alias("_sxy"),
    )
    whole = Window.partitionBy("column_name")
    at = days.withColumn("_x", F.col("_x") + F.datediff("day", F.min("day").over(whole)))
    weighted = lambda c: F.sum(F.col("n") * F.col(c)).over(whole) / F.sum("n").over(whole)
    away = at.withColumns({"_dx": F.col("_x") - weighted("_x"), "_dy": F.col("mean") - weighted("mean")})
    sxx = F.sum(F.col("_sxx") + F.col("n") * F.col("_dx") * F.col("_dx")).over(whole)
    sxy = F.sum(F.col("_sxy") + F.col("n") * F.col("_dx") * F.col("_dy")).over(whole)
    return away.select("column_name", "day", "n", "mean", F.when(sxx > 0, sxy / sxx).alias("slope")).orderBy("column_name", "day")
