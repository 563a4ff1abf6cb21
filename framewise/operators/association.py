"""How strongly columns of any kind are related, from 0 to 1.

Rows are first reduced to one per combination of categories, with sums of each
number's distances from its mean.  Every pair with a category is worked out from
that table; pairs of numbers come from the correlation matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import NUMERIC, as_text, dtype_of, kind_of, present_double, require_columns
from framewise.operators.correlation import correlation_matrix
from framewise.sources.tables import staged

PAIR = ["column_x", "column_y"]


def _share(part: Column, whole: Column) -> Column:
    """The root of ``part`` / ``whole``, kept within 0 and 1."""
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(part, whole))))


def _combinations(df: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    means = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(present_double(df, c)).alias(f"_mean{i}") for i, c in enumerate(numbers)])
    sums = []
    for i, c in enumerate(numbers):
        value = present_double(df, c)
        away = value - F.col(f"_mean{i}")
        sums.append(
            F.struct(
                F.count(value).alias("n"), F.sum(away).alias("s"), F.sum(away * away).alias("q"),
                F.min(value).alias("least"), F.max(value).alias("most"),
            ).alias(f"_number{i}")
        )
    keys = [as_text(df, c).alias(f"_category{i}") for i, c in enumerate(categories)]
    return df.crossJoin(F.broadcast(means)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *sums)


def _number_by_category(combined: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """Correlation ratio: the share of a number's spread that lies between the categories' means."""
    each = [
        F.struct(
            F.lit(c).alias("column_x"), F.lit(n).alias("column_y"), F.col(f"_category{i}").alias("category"), F.col(f"_number{j}").alias("sums")
        )
        for i, c in enumerate(categories)
        for j, n in enumerate(numbers)
    ]
    cells = combined.select(F.inline(F.array(*each))).where("category is not null and sums.n > 0")
    groups = cells.groupBy(*PAIR, "category").agg(
        F.sum("sums.n").alias("n"), F.sum("sums.s").alias("s"), F.sum("sums.q").alias("q"),
        F.min("sums.least").alias("least"), F.max("sums.most").alias("most"),
    )
    pairs = groups.groupBy(*PAIR).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum("s").alias("s"), F.sum("q").alias("q"),
        F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between"), F.min("least").alias("least"), F.max("most").alias("most"),
    )
    centre = F.col("s") * F.col("s") / F.col("n")
    strength = _share(F.col("between") - centre, F.col("q") - centre)
    return pairs.select(*PAIR, "n", F.when((F.col("k") > 1) & (F.col("least") < F.col("most")), strength).alias("strength"))


def _category_by_category(combined: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Cramér's V, from the contingency table of each pair."""
    each = [
        F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"), F.col(f"_category{i}").alias("x"), F.col(f"_category{j}").alias("y"), "n")
        for (i, a), (j, b) in combinations(enumerate(categories), 2)
    ]
    cells = combined.select(F.inline(F.array(*each))).where("x is not null and y is not null")
    table = cells.groupBy(*PAIR, "x", "y").agg(F.sum("n").alias("n"))
    across = table.groupBy(*PAIR, "x").agg(F.sum("n").alias("n_x"))
    down = table.groupBy(*PAIR, "y").agg(F.sum("n").alias("n_y"))
    share = F.col("n") / F.col("n_x") * F.col("n") / F.col("n_y")
    met = table.join(across, [*PAIR, "x"]).join(down, [*PAIR, "y"]).groupBy(*PAIR).agg(F.sum("n").alias("n"), F.sum(share).alias("shares"))
    kinds = across.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("k_x")).join(down.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("k_y")), PAIR)
    k = F.least("k_x", "k_y")
    return met.join(kinds, PAIR).select(*PAIR, "n", F.when(k > 1, _share(F.col("shares") - 1, k - 1)).alias("strength"))


def relationship_strength(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_x, column_y, n, strength) for every pair of ``columns``, in their order.

    ``n`` counts the rows with both values.  Two numbers: the size of their Pearson
    correlation.  A number and a category: the correlation ratio.  Two categories:
    Cramér's V.  NULL where a column has fewer than two distinct values in those rows.
    Columns that aren't numeric are categories; repeated rows count.
    """
    columns = list(columns)
    require_columns(df, columns)
    if len(set(columns)) < max(2, len(columns)):
        raise ValueError("relationships need at least two different columns")
    numbers = [c for c in columns if kind_of(dtype_of(df, c)) == NUMERIC]
    categories = [c for c in columns if c not in numbers]
    found = []
    if len(numbers) > 1:
        found.append(correlation_matrix(df, numbers).select(*PAIR, "n", F.abs("r").alias("strength")))
    if categories:
        combined = staged(_combinations(df, numbers, categories), "category-combinations")
        if numbers:
            found.append(_number_by_category(combined, numbers, categories))
        if len(categories) > 1:
            found.append(_category_by_category(combined, categories))
    place = {c: i for i, c in enumerate(columns)}
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = F.create_map(*[F.lit(v) for item in place.items() for v in item])
    swapped = order[F.col("column_x")] > order[F.col("column_y")]
    rows = rows.select(
        F.when(swapped, F.col("column_y")).otherwise(F.col("column_x")).alias("column_x"),
        F.when(swapped, F.col("column_x")).otherwise(F.col("column_y")).alias("column_y"),
        "n", "strength",
    )
    # Both halves of the correlation matrix are there, with equal figures.
    rows = rows.where("column_x != column_y").groupBy(*PAIR).agg(F.max("n").alias("n"), F.max("strength").alias("strength"))
    # Pairs that no row has both values of are listed too.
    pairs = df.sparkSession.createDataFrame(list(combinations(columns, 2)), "column_x string, column_y string")
    return pairs.join(rows, PAIR, "left").select(*PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "strength")
