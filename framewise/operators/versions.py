"""What changed between successive versions of a record.

Rows are sorted by key and version over all tasks, so that a key with very many
versions is spread like any other rows.  Each row is then compared with the one
before it; the first row of a stretch gets the last row of the stretch before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.columns import col, require_columns
from framewise.functions.positions import with_positions


def version_changes(df: DataFrame, keys: Sequence[str], order_by: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(order_by, keys, previous_<order_by>, changed_columns) for every row after its key's first.

    ``changed_columns`` names the other columns whose values differ from the version
    just before, in table order; a plain copy has none.  NULL equals NULL and NaN
    equals NaN, also in keys, but NULL and NaN differ.  ``order_by`` should be unique.
    """
    keys = list(keys)
    require_columns(df, [*keys, order_by])
    if not keys:
        raise ValueError("no key columns")
    compared = [c for c in df.columns if c not in keys and c != order_by]
    values = df.select(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)], col(order_by).alias("_order"),
                       *[col(c).alias(f"_v{i}") for i, c in enumerate(compared)])
    names = values.columns
    placed = with_positions(values, [*names[: len(keys)], "_order"], "_at")
    bucketed = placed.select(
        "_at", F.call_function("div", F.col("_at"), F.lit(rows_per_bucket)).alias("_bucket"), F.struct(*names).alias("_row")
    )
    last = bucketed.where(F.col("_at") % rows_per_bucket == rows_per_bucket - 1)
    carried = last.select((F.col("_bucket") + 1).alias("_bucket"), F.col("_row").alias("_carried"))
    within = Window.partitionBy("_bucket").orderBy("_at")
    before = bucketed.withColumn("_before", F.lag("_row").over(within)).join(carried, "_bucket", "left")
    # Only the first row of a stretch lacks a row before it there.
    pairs = before.select("_row", F.coalesce("_before", "_carried").alias("_before")).where(F.col("_before").isNotNull())

    def same(name: str):
        return F.col(f"_row.{name}").eqNullSafe(F.col(f"_before.{name}"))

    for i in range(len(keys)):
        pairs = pairs.where(same(f"_k{i}"))
    changed = [F.when(~same(f"_v{i}"), F.lit(c)) for i, c in enumerate(compared)]
    return pairs.select(
        F.col("_row._order").alias(order_by),
        *[F.col(f"_row._k{i}").alias(k) for i, k in enumerate(keys)],
        F.col("_before._order").alias(f"previous_{order_by}"),
        F.array_compact(F.array(*changed) if changed else F.array().cast("array<string>")).alias("changed_columns"),
    )
