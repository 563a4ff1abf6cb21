"""0-based positions of rows in a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are sorted into ranges, as many as Spark finds fit, and
written with their place in their range (``monotonically_increasing_id``
counts up within a partition in sorted order).  A table with one row per range
then says how many rows come before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col
from framewise.sources.tables import staged

# monotonically_increasing_id() keeps the partition number above this bit.
PARTITION_BIT = 33


def with_positions(df: DataFrame, order_by: Sequence[str], name: str = "row_id") -> DataFrame:
    """Add ``name``: the number of rows before each row in ``order_by`` order.

    ``order_by`` should be unique; ties get distinct, arbitrary positions.
    """
    keys = [col(k) for k in order_by]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = staged(ranged.withColumn("_place", F.monotonically_increasing_id()), "positions")
    placed = placed.withColumn("_range", F.shiftright("_place", PARTITION_BIT))
    counts = placed.groupBy("_range").count()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    # One row per range: as many as the sort had tasks.
    out = placed.join(F.broadcast(before), "_range")
    return out.select(*[col(c) for c in df.columns], (within + F.col("_before")).alias(name))
