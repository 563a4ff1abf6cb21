"""Pearson correlation with pairwise deletion.

Each pair uses only the rows where both values are present.  The co-moments of
one pair, or of pairs by group, come from Spark's ``regr_*`` aggregates; those of a
whole matrix are added up per task.  A constant column gives NULL instead of the
error plain ``corr`` raises in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.accumulators import MOMENT_SCHEMA, merge_pair_moments, pair_moments
from framewise.functions.columns import present_double, require_numeric


def _r(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """(n, r) over rows where both ``x`` and ``y`` are present."""
    require_numeric(df, [x, y])
    a, b = present_double(df, x), present_double(df, y)
    s = df.agg(
        F.regr_count(b, a).alias("n"),
        F.regr_sxy(b, a).alias("sxy"),
        F.regr_sxx(b, a).alias("sxx"),
        F.regr_syy(b, a).alias("syy"),
    )
    return s.select(F.col("n").cast("long"), _r(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy")).alias("r"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_x, column_y, n, r) for every ordered pair, diagonal included.

    Each task keeps the co-moments of all pairs and returns one row per pair, so rows
    are neither multiplied nor shuffled.  The upper triangle is mirrored, so
    r(x, y) = r(y, x) exactly; the diagonal is 1 where defined.
    """
    columns = list(columns)
    require_numeric(df, columns)
    if len(columns) < 2:
        raise ValueError("correlation needs at least two numeric columns")
    values = df.select(*[present_double(df, c).alias(f"_c{i}") for i, c in enumerate(columns)])
    partial = values.mapInArrow(pair_moments(len(columns)), MOMENT_SCHEMA)
    m = partial.repartition("i", "j").mapInArrow(merge_pair_moments, MOMENT_SCHEMA)
    names = F.array(*[F.lit(c) for c in columns])
    named = m.select(
        names[F.col("i")].alias("column_x"), names[F.col("j")].alias("column_y"), "n", "sxy",
        F.when(F.col("least_x") < F.col("most_x"), F.col("sxx")).otherwise(0.0).alias("sxx"),
        F.when(F.col("least_y") < F.col("most_y"), F.col("syy")).otherwise(0.0).alias("syy"),
    )
    return _mirrored(named)


def mirrored_correlations(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, column_x, column_y, n, r) from the values x and y of every upper-triangle pair, mirrored."""
    m = pairs.groupBy(*keys, "column_x", "column_y").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    return _mirrored(m, keys)


def _mirrored(m: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both halves of the matrix from the co-moments of its upper one."""
    diagonal = F.col("column_x") == F.col("column_y")
    r = F.when(diagonal, F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.lit(1.0))).otherwise(
        _r(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    )
    upper = m.select(*keys, "column_x", "column_y", F.col("n").cast("long").alias("n"), r.alias("r"))
    sides = [F.struct(F.col(a).alias("column_x"), F.col(b).alias("column_y")) for a, b in (("column_x", "column_y"), ("column_y", "column_x"))]
    both = F.when(diagonal, F.array(sides[0])).otherwise(F.array(*sides))
    return upper.select(*keys, "n", "r", F.inline(both)).select(*keys, "column_x", "column_y", "n", "r")
