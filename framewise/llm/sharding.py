"""Reproducible shuffling into shards by a keyed permutation of row numbers.

Rows are numbered in a fixed order and a Feistel network permutes the numbers
0..n-1.  A row's shard and slot follow from its permuted number alone, so any
row's place can be computed without moving data, and the same table, seed and
shard count always give the same shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.positions import with_positions

ROUNDS = 4


def feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """Permutation of 0..left*right-1: each half is shifted in turn by a hash of the other."""
    state = F.struct(F.call_function("div", number, F.lit(right)).alias("l"), F.pmod(number, F.lit(right)).alias("r"))
    rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def turn(s: Column, i: Column) -> Column:
        moved = F.pmod(s["l"] + F.pmod(F.xxhash64(s["r"], i, F.lit(seed)), F.lit(left)), F.lit(left))
        other = F.pmod(s["r"] + F.pmod(F.xxhash64(moved, i, F.lit(~seed)), F.lit(right)), F.lit(right))
        return F.struct(moved.alias("l"), other.alias("r"))

    return F.aggregate(rounds, state, turn, lambda s: s["l"] * F.lit(right) + s["r"])


def permuted(number: Column, total: int, seed: int) -> Column:
    """Keyed permutation of 0..total-1.

    The network permutes a slightly larger range; a number that lands outside
    0..total-1 is permuted again until it falls inside.  That walk visits every
    outside number at most once, and there are fewer than the square root of
    ``total`` plus one of them, so its length has a known bound.
    """
    left = max(1, math.isqrt(max(total, 1) - 1) + 1)
    right = max(1, -(-total // left))
    once = feistel(number, left, right, seed)
    outside = left * right - total
    if not outside:
        return once
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        once,
        lambda at, _: F.when(at < total, at).otherwise(feistel(at, left, right, seed)),
    )
    return F.when(once < total, once).otherwise(walk)


def shuffled_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards-1) and ``slot`` (from 0, without gaps, within the shard).

    Shard sizes differ by at most one row.  ``order_by`` fixes the row numbers:
    rows equal in all these columns may swap places; nulls count as smallest.
    Existing columns called shard or slot are replaced.  An empty table stays empty.
    """
    kept = df.drop("shard", "slot")
    numbered = with_positions(kept, order_by, "row_number_")
    total = numbered.agg(F.coalesce(F.max("row_number_") + 1, F.lit(0))).first()[0]
    place = numbered.withColumn("row_number_", permuted(F.col("row_number_"), total, seed))
    return place.select(
        *kept.columns,
        F.pmod("row_number_", F.lit(shards)).cast("int").alias("shard"),
        F.call_function("div", F.col("row_number_"), F.lit(shards)).alias("slot"),
    )
