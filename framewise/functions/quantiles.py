"""Exact and approximate quantiles that scale to very large groups.

Quantiles interpolate linearly at rank p·(n − 1) of the sorted present values,
as numpy and pandas do by default.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a high-cardinality column (or a hot group holding a third
of the table) ends up in one task's memory.  ``exact_quantiles`` avoids that
with a two-step selection:

1. One aggregation per group computes n, min, max and a Greenwald-Khanna sketch
   (``percentile_approx``), whose memory is bounded by the accuracy, not by n.
   For each wanted p the sketch gives two data values bracketing rank p·(n − 1)
   with a margin larger than the sketch's rank error.
2. One pass over the rows keeps, per group and quantile, the count of values
   below the bracket and the frequency table of the values inside it (about
   10·n/accuracy rows).  A running count over that small band yields the exact
   order statistics.

Groups with at most ``accuracy`` rows use their whole range as the band, which
is exact for any input.  If a band ever misses its ranks the query raises an
error instead of returning a wrong number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, present_double
from framewise.sources.tables import is_small, staged

DEFAULT_ACCURACY = 10000
# Sketch accuracy when the groups are the columns of a table: few sketches, so
# each may be larger, which narrows the exact band of a very large column.
COLUMN_ACCURACY = 100000
# Parts of a range of values whose counts are compared with a wanted rank.
SUB_RANGES = 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key.

    With no keys the (small) right side is a one-row statistics table and is
    broadcast.  The right side's keys are renamed first, so the join is safe
    when both sides come from the same source.
    """
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(
        *[col(k).alias(f"__r{i}") for i, k in enumerate(keys)],
        *[col(c) for c in right.columns if c not in keys],
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [col(k).eqNullSafe(F.col(f"__r{i}")) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r{i}" for i in range(len(keys))])


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[tuple[str, float]],
    accuracy: int | None = None,
    few_groups: bool | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    ``long`` must hold no missing ``value`` (drop nulls and NaN first).
    Returns one row per group: the keys, ``n`` and one double column per
    ``(alias, p)`` in ``probs``.

    ``few_groups`` says the groups are bounded by the schema (one per column
    of a table), so the per-group band table is broadcast; by default it is
    assumed for no keys or the single key ``column_name``.  Otherwise that
    table is written first and broadcast if its measured size allows, so that
    the rows of a large group aren't sorted in one task.  ``accuracy`` defaults
    to 100,000 for few groups and 10,000 otherwise.
    """
    keys = list(keys)
    if few_groups is None:
        few_groups = keys in ([], ["column_name"])
    if accuracy is None:
        accuracy = COLUMN_ACCURACY if few_groups else DEFAULT_ACCURACY
    probs = list(probs)
    v = col(value).cast("double")
    margin = 5.0 / accuracy
    band_ps: list[float] = []
    for _, p in probs:
        band_ps += [max(0.0, p - margin), min(1.0, p + margin)]

    data = long.select(*[col(k) for k in keys], v.alias("_v"))
    stats = data.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", band_ps, accuracy).alias("_sk"),
    )
    if not few_groups:
        stats = staged(stats, "group-sketches")
        few_groups = is_small(stats)
    small = F.col("_n") <= F.lit(accuracy)
    cols = []
    targets = []
    for j, (_, p) in enumerate(probs):
        rank = F.lit(p) * (F.col("_n") - 1).cast("double")
        k = F.floor(rank)
        cols += [
            F.when(small, F.col("_min")).otherwise(F.col("_sk")[2 * j]).alias(f"_lo{j}"),
            F.when(small, F.col("_max")).otherwise(F.col("_sk")[2 * j + 1]).alias(f"_hi{j}"),
        ]
        targets.append(
            F.struct(
                F.lit(j).alias("_j"),
                k.alias("_k"),
                F.least(k + 1, F.col("_n") - 1).alias("_k2"),
                (rank - k).alias("_frac"),
            )
        )
    bounds = stats.select(*keys, *cols)
    ranks = stats.select(*keys, F.inline(F.array(*targets)))

    joined = null_safe_join(data, bounds, keys, broadcast_right=few_groups)
    # Each row feeds every quantile whose band does not lie below it: as a
    # "below" marker (NULL value) or as a band value.  Plain conditional
    # structs keep this inside whole-stage code generation.
    x = F.col("_v")
    tagged = joined.select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.when(x <= F.col(f"_hi{j}"), F.lit(j)).alias("_j"),
                        F.when(x >= F.col(f"_lo{j}"), x).alias("_bv"),
                    )
                    for j in range(len(probs))
                ]
            )
        ),
    ).where(F.col("_j").isNotNull())
    freq = tagged.groupBy(*keys, "_j", "_bv").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "_j").orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = null_safe_join(freq.withColumn("_cum", F.sum("_c").over(w)), ranks, keys + ["_j"], broadcast_right=few_groups)
    in_band = F.col("_bv").isNotNull()
    picked = cum.groupBy(*keys, "_j", "_k", "_k2", "_frac").agg(
        F.min(F.when(in_band & (F.col("_cum") > F.col("_k")), F.col("_bv"))).alias("_lo_v"),
        F.min(F.when(in_band & (F.col("_cum") > F.col("_k2")), F.col("_bv"))).alias("_hi_v"),
        F.min(F.when(in_band, F.col("_cum") - F.col("_c"))).alias("_start"),
        F.max("_cum").alias("_end"),
    )
    ok = (F.col("_start") <= F.col("_k")) & (F.col("_end") > F.col("_k2"))
    q = F.when(F.col("_frac") == 0, F.col("_lo_v")).otherwise(
        F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    )
    checked = picked.select(
        *keys,
        "_j",
        F.when(ok, q).otherwise(F.raise_error(F.lit("quantile band missed its rank")).cast("double")).alias("_q"),
    )
    wide = checked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_j") == j, F.col("_q"))).alias(alias) for j, (alias, _) in enumerate(probs)]
    )
    counts = stats.select(*keys, "_n")
    out = null_safe_join(counts, wide, keys, "left") if keys else counts.crossJoin(wide)
    return out.select(*keys, F.col("_n").alias("n"), *[alias for alias, _ in probs])


def quantile_within(values: Column, p: float) -> Column:
    """The same quantile of a sorted array without missing values."""
    last = F.size(values) - 1
    rank = F.lit(p) * last.cast("double")
    k = F.floor(rank).cast("int")
    low, high = F.get(values, k), F.get(values, F.least(k + 1, last))
    return F.when(rank == k, low).otherwise(low + (high - low) * (rank - k))


def values_at_ranks(freq: DataFrame, ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, _rank, _v): the value at each 0-based ``_rank`` among the sorted values of its group.

    ``freq`` (keys, _v, _c) holds each value with its count, once or in parts; it is
    read more than once, so it should be a written table.  A group's range is cut
    into equal sub-ranges.  Their counts tell which one holds a rank, and only
    that one is sorted.  Ranks outside a group give no row.
    """
    keys = list(keys)
    limits = freq.groupBy(*keys).agg(F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    span = F.col("_most") - F.col("_least")
    place = F.try_divide(F.col("_v") - F.col("_least"), span) * SUB_RANGES
    plain = (span > 0) & (span < float("inf"))
    part = F.when(plain, F.least(F.floor(F.when(plain, place)), F.lit(SUB_RANGES - 1))).otherwise(F.lit(0)).cast("int")
    parted = null_safe_join(freq, limits, keys).select(*keys, "_v", "_c", part.alias("_part"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = parted.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in"))
    counts = counts.withColumn("_before", F.sum("_in").over(earlier) - F.col("_in"))
    held = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_in"))
    wanted = null_safe_join(ranks, counts, keys).where(held).drop("_in")
    within = Window.partitionBy(*keys, "_part", "_rank").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = null_safe_join(parted, wanted, [*keys, "_part"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(within))
    return rows.where(F.col("_upto") > F.col("_rank")).groupBy(*keys, "_rank").agg(F.min("_v").alias("_v"))


def approx_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[tuple[str, float]],
    accuracy: int | None = None,
) -> DataFrame:
    """``percentile_approx`` per group: one bounded-memory pass, rank error n/accuracy."""
    probs = list(probs)
    accuracy = accuracy or DEFAULT_ACCURACY
    sk = F.percentile_approx(col(value).cast("double"), [p for _, p in probs], accuracy)
    agg = long.groupBy(*keys).agg(F.count(col(value)).alias("n"), sk.alias("_sk"))
    return agg.select(*keys, "n", *[F.col("_sk")[i].alias(a) for i, (a, _) in enumerate(probs)])


def unpivot_present(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "v") -> DataFrame:
    """Long (column_name, v) rows of the present values of numeric ``columns``, as double."""
    if not columns:
        raise ValueError("no columns to unpivot")
    pairs = [F.struct(F.lit(c).alias(name), present_double(df, c).alias(value)) for c in columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col(value).isNotNull())


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[tuple[str, float]],
    exact: bool = True,
    accuracy: int | None = None,
) -> DataFrame:
    """Quantiles of several numeric columns at once, one row per column with values."""
    long = unpivot_present(df, columns)
    fn = exact_quantiles if exact else approx_quantiles
    return fn(long, ["column_name"], "v", probs, accuracy)


def quartile_probs() -> list[tuple[str, float]]:
    return [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]


def column_order(columns: Sequence[str]) -> Column:
    """Position of column_name in ``columns``, for sorting long results."""
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
