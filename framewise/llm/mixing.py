"""Mixing sources to target weights by budgets on a domain-language-source tree.

A token budget flows from the root to the leaves.  At each node it is shared
among the children by weight; a child that holds less than its share takes all
it has and its siblings share the rest.  A node never gets more than the leaves
below it can give, so a shortage is made up by siblings first and reaches other
branches only when those are used up.

Each leaf fills its budget from epochs: passes over its documents, each in its
own seeded order.  Whole passes come first, then a prefix of the next, which a
single cut in the order describes: documents are neither sorted nor moved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.tables import staged
from framewise.llm.words import WORD

#: Documents per step of a leaf's order: running sums are taken over steps, then within one step.
STEP_ROWS = 10_000


def token_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_domain(text: Column) -> Column:
    """Domain by size: snippet (under 500 characters), article, or longread (over 10,000)."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(size < 500, "snippet").when(size <= 10_000, "article").otherwise("longread")


def share_out(nodes: DataFrame, parents: Sequence[str], child: str) -> DataFrame:
    """Give each node its part of its parent's ``budget`` by ``weight``, up to its ``capacity``, as ``granted``.

    Children are taken in the order in which they fill up.  From the first one
    that holds more than its share of what is left, all get that share.
    """
    order = Window.partitionBy(*(parents or [F.lit(0)])).orderBy(F.col("capacity") / F.col("weight"), child)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    return (
        nodes.withColumn("rate", left / F.sum("weight").over(onwards))
        .withColumn("rate", F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.col("rate")))
        .withColumn("rate", F.first("rate", ignorenulls=True).over(so_far))
        .withColumn("granted", F.round(F.col("rate") * F.col("weight")).cast("long"))
        .withColumn("granted", F.coalesce(F.least("granted", "capacity"), "capacity"))
        .drop("rate")
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: int) -> DataFrame:
    """``leaves`` (one row per path of ``levels``, with ``capacity``) with the tokens ``granted`` to each.

    ``weights`` has a mapping for each level; values it doesn't list weigh 1.
    A weight of 0 leaves out everything below.
    """
    out = leaves.withColumn("granted", F.lit(budget).cast("long"))
    for depth, (level, listed) in enumerate(zip(levels, weights, strict=True)):
        path = list(levels[: depth + 1])
        weight = F.lit(1.0)
        for value, w in listed.items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        out = out.where(weight > 0)
        nodes = out.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.max("granted").alias("budget"))
        shares = share_out(nodes.withColumn("weight", weight), path[:-1], level).select(*path, "granted")
        out = out.drop("granted").join(shares, path)
    return out


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    budget_share: float,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that a mix takes, with their levels and ``epoch``.

    ``levels`` names the tree's levels from the root down with the expression
    that places a document; ``weights`` gives target weights for each.  The mix
    holds ``budget_share`` of the corpus's tokens (words), if leaves can give as
    much in ``max_epochs`` passes; a document taken in several passes appears once
    for each, numbered from 0.  A null level value counts as the empty string.
    Texts without words cost nothing.  Rows that repeat a doc_id are taken or
    left together; a null doc_id is an id like any other.  An empty table gives
    an empty mix.  Existing columns named like a level or ``epoch`` are replaced.
    """
    names = list(levels)
    placed = {name: F.coalesce(place.cast("string"), F.lit("")) for name, place in levels.items()}
    slim = staged(docs.select("doc_id", *[c.alias(n) for n, c in placed.items()], token_count(F.col("text")).alias("tokens")), "mix")
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    leaves = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    budgets = staged(leaf_budgets(leaves, names, weights, round(budget_share * total)), "budgets")

    # Whole epochs, and the tokens still due from the next.
    tokens = F.greatest("tokens", F.lit(1))
    budgets = budgets.select(
        *names,
        F.call_function("div", F.col("granted"), tokens).alias("epochs"),
        F.pmod("granted", tokens).alias("due"),
        (F.lit(1) + F.call_function("div", F.col("rows"), F.lit(STEP_ROWS))).alias("steps"),
    )
    key = F.xxhash64("doc_id", "epochs", F.lit(seed))
    step = F.pmod(key, F.col("steps"))
    partial = slim.join(budgets, names).where(F.col("epochs") < max_epochs).withColumn("key", key).withColumn("step", step)
    earlier = Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sums = partial.groupBy(*names, "step").agg(F.sum("tokens").alias("held"), F.first("due").alias("due"))
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    # The last step that begins within the budget holds the cut.
    last = sums.where("before <= due").groupBy(*names).agg(F.max("step").alias("step"), F.max("before").alias("before"))
    in_step = Window.partitionBy(*names, "step").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        partial.join(last, [*names, "step"])
        .withColumn("held", F.col("before") + F.sum("tokens").over(in_step))
        .groupBy(*names, F.col("step").alias("cut_step"))
        .agg(F.max(F.when(F.col("held") <= F.col("due"), F.col("key"))).alias("cut_key"))
    )
    plan = staged(budgets.join(cuts, names, "left"), "mix-plan")

    taken = (F.col("epochs") < max_epochs) & (
        (step < F.col("cut_step")) | ((step == F.col("cut_step")) & (key <= F.col("cut_key")))
    )
    copies = F.col("epochs") + F.when(taken, 1).otherwise(0)
    kept = [c for c in docs.columns if c not in (*names, "epoch")]
    chosen = docs.withColumns(placed).join(plan, names)
    return chosen.withColumn("copies", copies).where("copies > 0").select(
        *kept, *names, F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("epoch")
    )
