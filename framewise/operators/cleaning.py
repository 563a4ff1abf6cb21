"""Cleaning uploaded CSV files: repeated records go, gaps are filled, and each file is written back.

One fill plan, with a fill for each column of each file, is worked out for all
files at once.  Records stay whole: each is filled from its file's plan, which is
as short as the file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.quantiles import exact_quantiles
from framewise.operators.advice import SKEW_LIMIT, Z_LIMIT
from framewise.sources import uploads as U
from framewise.sources.tables import staged


@dataclass
class CleanedFiles:
    """``records``: upload_id, record_no, fields, gaps, numeric, names; ``dropped``: upload_id, n_records, n_dropped."""

    records: DataFrame
    dropped: DataFrame
    headers: DataFrame


def fill_plan(kept: DataFrame, types: DataFrame) -> DataFrame:
    """(upload_id, numeric, fills) with one entry per column, from the records that stay.

    Numbers get the median if some value lies over three deviations from the mean or
    the skewness passes 0.5 either way, else the mean; texts get their most frequent
    value, ties to the smallest.  Without values that is 0 or 'MISSING'.
    """
    keys = ["upload_id", "column_position"]
    kinds = types.select(*keys, F.col("column_type").isin(U.BIGINT, U.DOUBLE).alias("numeric"))
    present = kept.select("upload_id", F.posexplode("fields").alias("column_position", "field")).where("field is not null")
    present = staged(present.join(kinds, keys), "present-fields")

    values = present.where("numeric").select(*keys, F.col("field").cast("double").alias("v"))
    moments = values.groupBy(*keys).agg(
        F.count("v").cast("double").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("least"), F.max("v").alias("most"), F.skewness("v").alias("skew"),
    )
    n, spread = F.col("n"), F.greatest(F.col("most") - F.col("mean"), F.col("mean") - F.col("least"))
    skewed = F.abs(F.try_divide(F.sqrt(n * (n - 1)), n - 2) * F.col("skew")) > SKEW_LIMIT
    odd = (F.col("std") > 0) & (F.coalesce(F.try_divide(spread, F.col("std")) > Z_LIMIT, F.lit(False)) | F.coalesce((n > 2) & skewed, F.lit(False)))
    medians = exact_quantiles(values, keys, "v", [("median", 0.5)]).drop("n")
    number = F.when(F.coalesce(odd, F.lit(False)), F.col("median")).otherwise(F.col("mean"))
    numbers = moments.join(medians, keys).select(*keys, number.cast("string").alias("fill"))

    counts = present.where("not numeric").groupBy(*keys, "field").agg(F.count(F.lit(1)).alias("n"))
    texts = counts.groupBy(*keys).agg(F.min_by("field", F.struct(-F.col("n"), F.col("field"))).alias("fill"))
    fill = F.coalesce("fill", F.when(F.col("numeric"), F.lit("0")).otherwise(F.lit("MISSING")))
    plan = kinds.join(numbers.unionByName(texts), keys, "left").select("upload_id", F.struct("column_position", "numeric", fill.alias("fill")).alias("column"))
    lists = plan.groupBy("upload_id").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    return lists.select("upload_id", F.col("columns.numeric").alias("numeric"), F.col("columns.fill").alias("fills"))


def clean_files(lines: DataFrame) -> CleanedFiles:
    """Clean all files of ``lines`` (upload_id, line_no, line) at once.

    Records that equal another of their file are all dropped, missing fields being
    equal.  Column kinds come from the whole file, fills from the records that stay.
    """
    heads = staged(U.headers(lines), "headers")
    records = U.numbered_records(lines)
    types = U.column_types(U.cells_of(records), heads)
    whole = records.select("upload_id", "record_no", U.normalized_fields(F.col("fields")).alias("fields"))
    copies = whole.groupBy("upload_id", "fields").agg(F.count(F.lit(1)).alias("n"), F.min("record_no").alias("record_no"))
    copies = staged(copies, "distinct-records")
    counts = copies.groupBy("upload_id").agg(F.sum("n").alias("n_records"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_dropped"))
    dropped = heads.select("upload_id").join(counts, "upload_id", "left").fillna(0, ["n_records", "n_dropped"])

    kept = copies.where("n = 1").drop("n")
    planned = kept.join(fill_plan(kept, types), "upload_id").join(heads.select("upload_id", "names"), "upload_id")
    filled = planned.select(
        "upload_id", "record_no", "names", "numeric",
        F.zip_with("fields", "fills", lambda field, fill: F.coalesce(field, fill)).alias("fields"),
        F.transform("fields", lambda field: field.isNull()).alias("gaps"),
    )
    return CleanedFiles(staged(filled, "cleaned-records"), dropped, heads)


def cells(cleaned: CleanedFiles) -> DataFrame:
    """(upload_id, record_no, column_name, number, text, filled): one row per cell that stays."""
    each = F.inline(F.arrays_zip("names", "numeric", "fields", "gaps")).alias("column_name", "numeric", "field", "filled")
    number, text = F.when(F.col("numeric"), F.col("field")).cast("double"), F.when(~F.col("numeric"), F.col("field"))
    return cleaned.records.select("upload_id", "record_no", each).select(
        "upload_id", "record_no", "column_name", number.alias("number"), text.alias("text"), "filled"
    )


def write_files(cleaned: CleanedFiles, path: str) -> None:
    """Write one CSV file per upload, with its own header, to ``path``/upload_id=<id>.

    A file is written by one task, record by record, as it was uploaded as one file.
    """
    record = lambda fields: F.array_join(F.transform(fields, U.csv_field), ",").alias("value")
    heads = cleaned.headers.select("upload_id", F.lit(-1).cast("long").alias("record_no"), record("names"))
    rows = heads.unionByName(cleaned.records.select("upload_id", "record_no", record("fields")))
    ordered = rows.repartition("upload_id").sortWithinPartitions("upload_id", "record_no")
    ordered.select("upload_id", "value").write.partitionBy("upload_id").text(path)
