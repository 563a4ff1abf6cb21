"""The statistics behind charts: histogram, box, scatter, line, bar, error bars, violin.

Each function returns a bounded table (bins, boxes, groups or grid points), not
a picture.  Rows missing a used column are dropped first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.accumulators import grid_densities
from framewise.functions.columns import NUMERIC, col, dtype_of, is_missing, kind_of, present, present_double, require_columns, require_numeric
from framewise.functions.quantiles import approx_quantiles, exact_quantiles, null_safe_join, quantile_within, unpivot_present
from framewise.functions.resampling import bootstrap_partials
from framewise.sources.tables import broadcast_if_small, is_small, staged

Z95 = 1.959963984540054


def _drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


# ---------------------------------------------------------------- histogram

def bin_layout(stats: DataFrame) -> DataFrame:
    """Add the bin count ``_k``, low edge ``_lo`` and width ``_w`` to per-group stats.

    Expects columns n, min, max, q1, q3.  The target width is numpy's 'auto'
    rule, min(max(FD, r / (2·sqrt(n))), Sturges), with FD = 2·IQR·n^(−1/3) and
    Sturges = r / (log2(n) + 1); k = ceil(r / target).  A constant column gets
    one bin [v − 0.5, v + 0.5].
    """
    n = F.col("n").cast("double")
    r = F.col("max") - F.col("min")
    fd = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    target = F.least(F.greatest(fd, r / (2.0 * F.sqrt(n))), r / (F.log2(n) + 1.0))
    const = r == 0
    k = F.when(const, F.lit(1)).otherwise(F.greatest(F.ceil(F.try_divide(r, target)), F.lit(1))).cast("long")
    lo = F.when(const, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(const, F.col("max") + 0.5).otherwise(F.col("max"))
    return stats.withColumn("_k", k).withColumn("_lo", lo).withColumn("_hi", hi)


def _edge(i: Column) -> Column:
    # numpy's linspace: lo + i * (hi - lo) / k, with the last edge exactly hi.
    return F.when(i >= F.col("_k"), F.col("_hi")).otherwise(F.col("_lo") + i * ((F.col("_hi") - F.col("_lo")) / F.col("_k")))


def _bin_index(x: Column) -> Column:
    """numpy's bin search: scaled guess, then one step of edge correction."""
    guess = F.floor((x - F.col("_lo")) * (F.col("_k") / (F.col("_hi") - F.col("_lo")))).cast("long")
    guess = F.least(F.greatest(guess, F.lit(0)), F.col("_k") - 1)
    down = F.when(x < _edge(guess), guess - 1).otherwise(guess)
    up = F.when((x >= _edge(down + 1)) & (down != F.col("_k") - 1), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.col("_k") - 1)


def histogram_by(
    long: DataFrame,
    keys: Sequence[str],
    value: str = "v",
    exact: bool = True,
    accuracy: int | None = None,
    few_groups: bool | None = None,
) -> DataFrame:
    """Histogram per group of a long table of present values: keys + (bin, bin_lo, bin_hi, n).

    Empty bins are kept: the bin list comes from ``sequence(0, k − 1)`` per
    group, left-joined with the counts.  ``few_groups`` says that the schema
    bounds the number of groups, so their bin layouts are broadcast; otherwise
    their measured size decides.
    """
    keys = list(keys)
    quartiles = [("q1", 0.25), ("q3", 0.75)]
    if exact:
        qs = exact_quantiles(long, keys, value, quartiles, accuracy, few_groups)
    else:
        qs = approx_quantiles(long, keys, value, quartiles, accuracy)
    mm = long.groupBy(*keys).agg(F.min(col(value)).alias("min"), F.max(col(value)).alias("max"))
    stats = bin_layout(null_safe_join(qs, mm, keys) if keys else qs.crossJoin(mm))
    layout = stats.where(F.col("n") > 0).select(*keys, "_k", "_lo", "_hi")
    if keys and not few_groups:
        layout = staged(layout, "bin-layouts")
        few_groups = is_small(layout)
    joined = null_safe_join(long.select(*keys, col(value).alias("_x")), layout, keys, broadcast_right=bool(few_groups))
    counts = joined.groupBy(*keys, _bin_index(F.col("_x")).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = layout.select(*keys, "_k", "_lo", "_hi", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)).alias("bin"))
    bins = bins.select(*keys, "bin", _edge(F.col("bin")).alias("bin_lo"), _edge(F.col("bin") + 1).alias("bin_hi"))
    out = null_safe_join(bins, counts, keys + ["bin"], "left") if keys else bins.join(counts, "bin", "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        "bin_lo",
        "bin_hi",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    ).orderBy(*keys, "bin")


def _sorted_values(long: DataFrame, keys: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """keys + (_values, n and the quantiles ``probs``), the values ``v`` of a group as a sorted array."""
    lists = long.groupBy(*keys).agg(F.sort_array(F.collect_list("v")).alias("_values"))
    return lists.select("*", F.size("_values").cast("long").alias("n"), *[quantile_within(F.col("_values"), p).alias(a) for a, p in probs.items()])


def histogram_within(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``histogram_by`` for groups that each fit into memory: one grouping, without any join."""
    lists = _sorted_values(long, keys, {"q1": 0.25, "q3": 0.75})
    ends = lists.withColumns({"min": F.get("_values", F.lit(0)), "max": F.element_at("_values", -1)})
    found = bin_layout(ends).withColumn("_found", F.transform("_values", _bin_index))
    bins = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_k") - 1),
        lambda i: F.struct(
            i.cast("int").alias("bin"), _edge(i).alias("bin_lo"), _edge(i + 1).alias("bin_hi"),
            F.size(F.filter("_found", lambda b: b == i)).cast("long").alias("n"),
        ),
    )
    return found.select(*keys, F.inline(bins))


def histogram(df: DataFrame, column: str, exact: bool = True, accuracy: int | None = None) -> DataFrame:
    """(bin, bin_lo, bin_hi, n) of one numeric column; half-open bins, the last closed."""
    require_numeric(df, [column])
    long = df.select(present_double(df, column).alias("v")).where(F.col("v").isNotNull())
    return histogram_by(long, [], "v", exact=exact, accuracy=accuracy)


# ---------------------------------------------------------------- box plot

def box_stats(df: DataFrame, columns: Sequence[str], group: str | None = None) -> DataFrame:
    """Box figures per column (and group): ([group,] column_name, n, whisker_lo, q1, median, q3, whisker_hi, n_fliers).

    Whiskers reach the furthest data within 1.5·IQR of the box but never
    inside it; fliers are the values beyond the whiskers (which are exactly
    the values beyond the fences).
    """
    columns = list(columns)
    require_numeric(df, columns)
    keys = ["column_name"]
    if group is not None:
        require_columns(df, [group])
        df = df.where(~is_missing(df, group))
        pairs = [F.struct(present(df, group).alias(group), F.lit(c).alias("column_name"), present_double(df, c).alias("v")) for c in columns]
        long = df.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull())
        keys = [group, "column_name"]
    else:
        long = unpivot_present(df, columns)
    # Without a group there is one row of fences per column.
    return box_by(long, keys, few_groups=group is None)


def box_by(long: DataFrame, keys: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Box figures per group of a long table of present values ``v``, as ``box_stats`` gives them.

    ``few_groups`` says that the schema bounds the number of groups.
    """
    keys = list(keys)
    qs = exact_quantiles(long, keys, "v", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)], few_groups=few_groups)
    if not few_groups:
        qs = staged(qs, "group-quartiles")
        few_groups = is_small(qs)
    fences = qs.select(
        *keys, "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"),
    )
    joined = null_safe_join(long, fences, keys, broadcast_right=few_groups)
    v = F.col("v")
    ext = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("_whi"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("n_fliers"),
    )
    out = null_safe_join(qs, ext, keys)
    return out.select(
        *keys,
        F.col("n").cast("long"),
        F.least(F.col("q1"), F.col("_wlo")).alias("whisker_lo"),
        "q1",
        "median",
        "q3",
        F.greatest(F.col("q3"), F.col("_whi")).alias("whisker_hi"),
        F.col("n_fliers").cast("long"),
    )


def box_within(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``box_by`` for groups that each fit into memory: one grouping, without any join."""
    lists = _sorted_values(long, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fenced = lists.withColumns({"_lf": F.col("q1") - reach, "_uf": F.col("q3") + reach})
    return fenced.select(
        *keys, "n",
        F.least("q1", F.array_min(F.filter("_values", lambda v: v >= F.col("_lf")))).alias("whisker_lo"),
        "q1", "median", "q3",
        F.greatest("q3", F.array_max(F.filter("_values", lambda v: v <= F.col("_uf")))).alias("whisker_hi"),
        F.size(F.filter("_values", lambda v: (v < F.col("_lf")) | (v > F.col("_uf")))).cast("long").alias("n_fliers"),
    )


# ---------------------------------------------------------------- scatter, line, bar

def scatter_points(df: DataFrame, x: str, y: str, hue: str | None = None, row_id: str = "row_id") -> DataFrame:
    """Every complete (row_id, x, y[, hue]) point; no sampling."""
    used = [x, y] + ([hue] if hue else [])
    require_columns(df, used + [row_id])
    kept = _drop_missing(df, used)
    return kept.select(
        col(row_id),
        present(kept, x).alias("x"),
        present(kept, y).alias("y"),
        *([present(kept, hue).alias("hue")] if hue else []),
    )


def line_series(df: DataFrame, x: str, y: str, hue: str | None = None) -> DataFrame:
    """([hue,] x, n, mean): mean of y per distinct x (and hue), sorted by hue then x."""
    used = [x, y] + ([hue] if hue else [])
    require_columns(df, used)
    require_numeric(df, [y])
    kept = _drop_missing(df, used)
    keys = ([present(kept, hue).alias("hue")] if hue else []) + [present(kept, x).alias("x")]
    out = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(present_double(kept, y)).alias("mean"))
    return out.orderBy(*(["hue"] if hue else []), "x")


def bar_stats(df: DataFrame, x: str, y: str, hue: str | None = None, order_by: str = "row_id") -> DataFrame:
    """(position, x, [hue,] n, mean): the mean (not the sum) of y per bar.

    Text categories are placed in first-seen order (smallest ``order_by``),
    numbers ascending.  The ranking window runs over one row per category.
    """
    used = [x, y] + ([hue] if hue else [])
    require_columns(df, used + [order_by])
    require_numeric(df, [y])
    kept = _drop_missing(df, used)
    keys = [present(kept, x).alias("x")] + ([present(kept, hue).alias("hue")] if hue else [])
    groups = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(present_double(kept, y)).alias("mean"),
        F.min(col(order_by)).alias("_first"),
    )
    cats = groups.groupBy("x").agg(F.min("_first").alias("_seen"))
    numeric_x = kind_of(dtype_of(df, x)) == NUMERIC
    w = Window.orderBy("x") if numeric_x else Window.orderBy("_seen", "x")
    cats = cats.select("x", (F.row_number().over(w) - 1).cast("int").alias("position"))
    out = groups.join(cats, "x")
    return out.select("position", "x", *(["hue"] if hue else []), "n", "mean").orderBy("position", *(["hue"] if hue else []))


# ---------------------------------------------------------------- error bars

def mean_normal_ci(df: DataFrame, x: str, y: str, z: float = Z95) -> DataFrame:
    """(x, n, mean, ci_lo, ci_hi): mean ∓ z·s/√n per category in one pass; NULL bounds if n < 2."""
    require_columns(df, [x, y])
    kept = _drop_missing(df, [x, y])
    g = kept.groupBy(present(kept, x).alias("x")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(present_double(kept, y)).alias("mean"),
        F.stddev_samp(present_double(kept, y)).alias("_s"),
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return g.select(
        "x", "n", "mean",
        F.when(ok, F.col("mean") - half).alias("ci_lo"),
        F.when(ok, F.col("mean") + half).alias("ci_hi"),
    ).orderBy("x")


def mean_bootstrap_ci(
    df: DataFrame,
    x: str,
    y: str,
    hue: str | None = None,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """(x, [hue,] n, mean, ci_lo, ci_hi): percentile bootstrap of the mean per category (and hue).

    A Poisson bootstrap: every row gets an independent Poisson(1) weight per
    replicate.  Spark first reduces the rows to (category, value, count) with
    map-side aggregation; each task then draws Poisson(count) weights for its
    distinct values with numpy and emits per-(category, replicate) sums, which
    Spark adds up.  Rows are never multiplied by the replicate count inside
    Spark, and the work grows with the number of distinct values rather than
    rows.  Categories with one row get NULL bounds.
    """
    used = [x, y] + ([hue] if hue else [])
    require_columns(df, used)
    kept = _drop_missing(df, used)
    keys = ["x"] + (["hue"] if hue else [])
    named = [present(kept, c).alias(k) for c, k in zip([x, hue], keys)]
    base = kept.select(*named, present_double(kept, y).alias("y"))
    # The group as text, so that x and hue keep their types.
    freq = base.groupBy(*keys, "y").agg(F.count(F.lit(1)).alias("c")).withColumn("_group", F.to_json(F.struct(*keys)))
    # Spread the distinct values over every core: the adaptive planner would
    # otherwise pack a small frequency table into one Python task.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    keyed = freq.select(F.col("_group").alias("x"), "y", "c", F.xxhash64("_group", "y").alias("key")).repartition(parallelism)
    schema = T.StructType(
        [
            T.StructField("x", T.StringType()),
            T.StructField("b", T.IntegerType()),
            T.StructField("sw", T.DoubleType()),
            T.StructField("sy", T.DoubleType()),
        ]
    )
    partial = keyed.mapInPandas(bootstrap_partials(replicates, seed), schema)
    reps = partial.groupBy("x", "b").agg(F.sum("sw").alias("sw"), F.sum("sy").alias("sy")).where(F.col("sw") > 0)
    alpha = (1.0 - level) / 2.0
    ci = reps.groupBy(F.col("x").alias("_group")).agg(F.percentile(F.col("sy") / F.col("sw"), [alpha, 1.0 - alpha]).alias("_ci"))
    stats = freq.groupBy(*keys, "_group").agg(F.sum("c").alias("n"), (F.sum(F.col("y") * F.col("c")) / F.sum("c")).alias("mean"))
    out = stats.join(ci, "_group", "left")
    ok = F.col("n") >= 2
    return out.select(
        *keys, F.col("n").cast("long"), "mean",
        F.when(ok, F.col("_ci")[0]).alias("ci_lo"),
        F.when(ok, F.col("_ci")[1]).alias("ci_hi"),
    ).orderBy(*reversed(keys))


# ---------------------------------------------------------------- violin

def violin_density(df: DataFrame, x: str, y: str, grid: int = 100, cut: float = 2.0) -> DataFrame:
    """(x, grid_index, y, density): Gaussian kernel density of y per category.

    Bandwidth h = s·n^(−1/5) (Scott's rule, sample s); ``grid`` points from
    min − cut·h to max + cut·h.  The grids, one row per category, are sent to the
    rows where their measured size allows, and each task adds up the grid's sums, so
    rows aren't multiplied or moved.  Categories with s = 0 or n < 2 give no rows.
    """
    require_columns(df, [x, y])
    kept = _drop_missing(df, [x, y])
    base = kept.select(present(kept, x).alias("x"), present_double(kept, y).alias("v"))
    stats = base.groupBy("x").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_min"), F.max("v").alias("_max")
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)
    ).withColumn("_g0", F.col("_min") - cut * F.col("_h")).withColumn(
        "_step", ((F.col("_max") + cut * F.col("_h")) - (F.col("_min") - cut * F.col("_h"))) / float(grid - 1)
    )
    stats = staged(stats, "grids")
    grids = broadcast_if_small(stats.select(F.col("x").alias("_x"), F.col("_g0").alias("g0"), F.col("_step").alias("step"), F.col("_h").alias("h")))
    values = base.join(grids, F.col("x") == F.col("_x")).select("x", "v", "g0", "step", "h")
    sums = T.StructType([base.schema["x"], T.StructField("sums", T.ArrayType(T.DoubleType()))])
    partial = values.mapInArrow(grid_densities(grid), sums).select("x", F.posexplode("sums").alias("grid_index", "sum"))
    scale = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    dens = partial.groupBy("x", "grid_index").agg(F.sum("sum").alias("sum"))
    out = dens.join(stats.withColumnRenamed("x", "_x"), F.col("x") == F.col("_x"))
    return out.select(
        "x",
        F.col("grid_index").cast("int"),
        (F.col("_g0") + F.col("grid_index") * F.col("_step")).alias("y"),
        (F.col("sum") / scale).alias("density"),
    ).orderBy("x", "grid_index")
