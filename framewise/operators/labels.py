"""One spelling for every label of a text column."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import TEXT, col, dtype_of, kind_of, require_columns
from framewise.sources.tables import BROADCAST_CHARACTERS, broadcast_if_small, staged

EDGE_SPACE = " \t\r\n"


def _same_label(spellings: pd.Series) -> pd.Series:
    return spellings.map(lambda s: unicodedata.normalize("NFC", s).strip(EDGE_SPACE).lower())


def harmonized(df: DataFrame, columns: Sequence[str], broadcast_limit: int = BROADCAST_CHARACTERS) -> DataFrame:
    """``df`` with each text of ``columns`` in its label's most frequent spelling.

    Texts are one label if they are equal with accents composed, edge spaces, tabs and
    line breaks removed, and in lower case.  Ties go to the smallest spelling by code
    point.  NULL stays NULL; each column is treated alone.

    Only distinct spellings are compared, and only those that change are joined to the rows.
    """
    columns = list(columns)
    require_columns(df, columns)
    bad = [c for c in columns if kind_of(dtype_of(df, c)) != TEXT]
    if bad:
        raise ValueError(f"columns {bad} are not text")
    if not columns:
        return df
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("spelling")) for c in columns])))
    counts = cells.where("spelling is not null").groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("n"))
    label = F.pandas_udf(_same_label, "string")
    spellings = staged(counts.withColumn("label", label("spelling")), "spellings")
    usual = spellings.groupBy("column_name", "label").agg(F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("usual"))
    changes = staged(spellings.join(usual, ["column_name", "label"]).where("spelling != usual"), "respelled")

    out = df
    for i, c in enumerate(columns):
        mine = changes.where(F.col("column_name") == c).select(F.col("spelling").alias(f"_from{i}"), F.col("usual").alias(f"_to{i}"))
        out = out.join(broadcast_if_small(mine, broadcast_limit), col(c) == F.col(f"_from{i}"), "left")
    return out.select(*[F.coalesce(f"_to{columns.index(c)}", col(c)).alias(c) if c in columns else col(c) for c in df.columns])
