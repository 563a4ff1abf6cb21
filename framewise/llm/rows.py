"""Telling rows apart where ids may be missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.positions import with_positions

LAST = (1 << 63) - 1


def with_own_ids(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a number for each row, in the order of doc_id and, behind all others, rows without one.

    That number is the doc_id itself where every row has its own.
    """
    counts = docs.agg(F.count(F.lit(1)), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if len(set(counts)) == 1:
        return docs.withColumn(name, F.col("doc_id"))
    given = docs.withColumn("_id", F.coalesce("doc_id", F.lit(LAST)))
    return with_positions(given, ["_id", "text"], name).drop("_id")
