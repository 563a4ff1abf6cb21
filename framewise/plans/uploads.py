"""Jobs over every uploaded CSV file at once (tables ``upload_files`` and ``upload_lines``).

All files are handled in the same Spark jobs: per-file results are grouped by
(upload_id, column), never computed in a driver loop over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.columns import round_half_even
from framewise.functions.positions import with_positions
from framewise.functions.quantiles import exact_quantiles, null_safe_join
from framewise.operators import cleaning, dashboards, file_tables
from framewise.operators.correlation import mirrored_correlations
from framewise.sources import uploads as U
from framewise.sources.sinks import write_csv
from framewise.sources.tables import read_table, staged, work_dir


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def _numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(upload_id, column_name, v) for present fields of numeric columns (bigint or double with a value)."""
    cells = U.cells(lines(spark, data_dir))
    types = U.column_types(cells).where(F.col("column_type").isin(U.BIGINT, U.DOUBLE) & (F.col("n_present") > 0))
    present = cells.where(~F.col("missing")).join(types.select("upload_id", "column_position"), ["upload_id", "column_position"])
    return present.select("upload_id", "column_name", F.col("field").cast("double").alias("v"))


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types, record counts and missing counts of every uploaded file."""
    records = lines(spark, data_dir)
    types = U.column_types(U.cells(records), U.headers(records))
    return types.select("upload_id", "column_position", "column_name", "column_type", "n_rows", "n_missing").orderBy(
        "upload_id", "column_position"
    )


def missing_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps in every file: missing count and share of the file's records."""
    types = U.column_types(U.cells(lines(spark, data_dir))).where(F.col("n_missing") > 0)
    pct = round_half_even(F.col("n_missing") * 100.0 / F.col("n_rows"), 2)
    return types.select("upload_id", "column_name", "n_missing", pct.alias("pct_missing")).orderBy("upload_id", "column_name")


def numeric_description_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of every numeric column of every file."""
    values = _numeric_values(spark, data_dir)
    keys = ["upload_id", "column_name"]
    moments = values.groupBy(*keys).agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    qs = exact_quantiles(values, keys, "v", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    out = qs.join(moments, keys)
    return out.select(*keys, F.col("n").cast("long"), "mean", "std", "min", "q1", "median", "q3", "max").orderBy(*keys)


def text_profile_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and most common value of every text column of every file."""
    cells = U.cells(lines(spark, data_dir))
    text = U.column_types(cells).where(F.col("column_type") == U.STRING).select("upload_id", "column_position")
    present = cells.where(~F.col("missing")).join(text, ["upload_id", "column_position"])
    freq = present.groupBy("upload_id", "column_position", "column_name", "field").agg(F.count(F.lit(1)).alias("n"))
    key = F.struct((-F.col("n")).alias("a"), F.col("field").alias("b"))
    out = freq.groupBy("upload_id", "column_position", "column_name").agg(
        F.count(F.lit(1)).alias("n_unique"), F.min_by("field", key).alias("top")
    )
    return out.orderBy("upload_id", "column_position").select("upload_id", "column_name", "n_unique", "top")


def duplicate_records_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: records repeating an earlier record (parsed fields, missing equal to missing) and their share."""
    uploaded = lines(spark, data_dir)
    recs = U.records(uploaded)
    keyed = recs.select("upload_id", U.normalized_fields(F.col("fields")).alias("_key"))
    counts = keyed.groupBy("upload_id", "_key").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("upload_id").agg(
        F.sum(F.col("_n") - 1).cast("long").alias("total_duplicates"),
        F.count_if(F.col("_n") == 1).cast("long").alias("unique_rows"),
    )
    files = U.headers(uploaded).select("upload_id")
    per = files.join(per, "upload_id", "left").fillna(0, ["total_duplicates", "unique_rows"])
    pct = F.rint(F.try_divide(F.col("total_duplicates") * 1000.0, F.col("total_duplicates") + F.col("unique_rows"))) / 10.0
    return per.select("upload_id", "total_duplicates", "unique_rows", pct.alias("pct_duplicates")).orderBy("upload_id")


def outlier_fences_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts of every numeric column of every file."""
    values = _numeric_values(spark, data_dir)
    keys = ["upload_id", "column_name"]
    qs = exact_quantiles(values, keys, "v", [("q1", 0.25), ("q3", 0.75)])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, (F.col("q1") - 1.5 * iqr).alias("lower_bound"), (F.col("q3") + 1.5 * iqr).alias("upper_bound"))
    joined = null_safe_join(values, fences, keys)
    counts = joined.groupBy(*keys).agg(
        F.count_if((F.col("v") < F.col("lower_bound")) | (F.col("v") > F.col("upper_bound"))).cast("long").alias("n_outliers")
    )
    return fences.join(counts, keys).orderBy(*keys)


def chart_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart kinds suited to each file, from the kinds of its columns."""
    records = lines(spark, data_dir)
    types = U.column_types(U.cells(records), U.headers(records))
    return dashboards.suggested_charts(types).orderBy("upload_id", "suggestion")


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of every suggested chart of every file."""
    return dashboards.chart_data(lines(spark, data_dir))


def cleaned_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of the cleaned files.

    The cleaned files are written below ``out_dir``/files, one CSV for each upload, and
    ``out_dir``/dropped says how many repeated records each one lost.
    """
    out_dir = out_dir or work_dir(spark, "cleaned-uploads")
    cleaned = cleaning.clean_files(lines(spark, data_dir))
    cleaning.write_files(cleaned, f"{out_dir}/files")
    write_csv(cleaned.dropped.orderBy("upload_id"), f"{out_dir}/dropped")
    return cleaning.cells(cleaned)


def combined_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of the tables that files with the same header form together.

    ``out_dir``/tables holds one table per header as JSON Lines; ``out_dir``/copies lists
    the files left out with the earlier file that each one repeats.
    """
    out_dir = out_dir or work_dir(spark, "combined-uploads")
    copies = staged(repeated_uploads(spark, data_dir), "copies")
    records = file_tables.combined_records(lines(spark, data_dir), copies)
    file_tables.write_tables(records, "table_id", ["upload_id", "record_no"], f"{out_dir}/tables")
    write_csv(copies, f"{out_dir}/copies")
    return file_tables.combined_values(records)


def quarantined_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every defect of every uploaded file's records.

    ``out_dir``/quarantine holds the records with defects and their reasons, ``out_dir``/kept
    all others as JSON Lines for each upload, and ``out_dir``/counts how many there are of both.
    """
    out_dir = out_dir or work_dir(spark, "checked-uploads")
    checked = file_tables.check_files(lines(spark, data_dir))
    checked.quarantined.drop("numeric").write.parquet(f"{out_dir}/quarantine")
    file_tables.write_tables(checked.kept, "upload_id", ["record_no"], f"{out_dir}/kept")
    write_csv(checked.counts.orderBy("upload_id"), f"{out_dir}/counts")
    return file_tables.defects_of(checked)


def record_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0-based row_id for every data record in (upload_id, line_no) order."""
    return record_positions_of(lines(spark, data_dir))


def typed_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of every registered upload, typed by its column's inferred type.

    The typed cells are written partitioned by upload_id (one typed table per
    upload) and the written table is returned.  record_no numbers a file's data
    records from 0 in line order.
    """
    out_dir = out_dir or work_dir(spark, "typed-uploads")
    files = read_table(spark, data_dir, "upload_files").select("upload_id")
    registered = lines(spark, data_dir).join(files, "upload_id", "left_semi")
    cells = U.cells(registered)
    typed = U.typed_cells(cells, U.column_types(cells))
    pos = record_positions_of(registered)
    start = pos.groupBy("upload_id").agg(F.min("row_id").alias("_start"))
    numbered = pos.join(start, "upload_id").select("upload_id", "line_no", (F.col("row_id") - F.col("_start")).alias("record_no"))
    out = typed.join(numbered, ["upload_id", "line_no"]).select(
        "upload_id", "record_no", "column_name", "column_type", "long_value", "double_value", "bool_value", "text_value"
    )
    # Range partitioning keeps each upload's cells in few tasks (few files per
    # upload folder) while still splitting a very large upload across tasks.
    out.repartitionByRange("upload_id", "record_no").write.partitionBy("upload_id").parquet(f"{out_dir}/cells")
    back = spark.read.parquet(f"{out_dir}/cells")
    return back.select(
        F.col("upload_id").cast("long"), "record_no", "column_name", "column_type", "long_value", "double_value", "bool_value", "text_value"
    )


def record_positions_of(lines_df: DataFrame) -> DataFrame:
    """Positions of the data records (header and empty records skipped) of an upload_lines table."""
    data = lines_df.where((F.col("line_no") > 0) & (F.col("line") != "")).select("upload_id", "line_no")
    return with_positions(data, ["upload_id", "line_no"], "row_id")


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content equals an earlier file's: (upload_id, first_upload_id).

    Files are ordered by uploaded_at, then upload_id.  A file's content is its
    records in line order.  Each file gets an order-sensitive fingerprint (two
    independent 64-bit sums of per-record hashes, plus the record count), built
    by plain aggregation so no file is ever gathered in one place.  Files
    sharing a fingerprint are then compared record by record with the
    earliest of them, so a hash collision cannot report a false copy.
    """
    files = read_table(spark, data_dir, "upload_files").select("upload_id", "uploaded_at")
    recs = lines(spark, data_dir).select("upload_id", "line_no", "line")
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no"))
    prints = recs.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    ordered = prints.join(files, "upload_id")
    firsts = ordered.groupBy("_cnt", "_h1", "_h2").agg(
        F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("first_upload_id"),
        F.count(F.lit(1)).alias("_copies"),
    ).where(F.col("_copies") > 1)
    candidates = ordered.join(firsts, ["_cnt", "_h1", "_h2"]).where(F.col("upload_id") != F.col("first_upload_id"))
    pairs = candidates.select("upload_id", "first_upload_id", "_cnt")
    mine = recs.join(pairs, "upload_id")
    theirs = recs.select(F.col("upload_id").alias("first_upload_id"), "line_no", F.col("line").alias("_other"))
    matched = mine.join(theirs, ["first_upload_id", "line_no"]).where(F.col("line") == F.col("_other"))
    verified = matched.groupBy("upload_id", "first_upload_id", "_cnt").agg(F.count(F.lit(1)).alias("_same")).where(
        F.col("_same") == F.col("_cnt")
    )
    return verified.select("upload_id", "first_upload_id").orderBy("upload_id")


def text_shares_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of every present value of every text column of every file (pie-chart data per upload)."""
    cells = U.cells(lines(spark, data_dir))
    text = U.column_types(cells).where(F.col("column_type") == U.STRING).select("upload_id", "column_position")
    present = cells.where(~F.col("missing")).join(text, ["upload_id", "column_position"])
    freq = present.groupBy("upload_id", "column_position", "column_name", F.col("field").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = freq.groupBy("upload_id", "column_position").agg(F.sum("n").alias("_total"))
    out = freq.join(totals, ["upload_id", "column_position"])
    pct = round_half_even(F.col("n") * 100.0 / F.col("_total"), 1)
    return out.select("upload_id", "column_name", "value", "n", pct.alias("pct")).orderBy(
        "upload_id", "column_name", F.desc("n"), "value"
    )


def correlations_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of the numeric columns inside every file that has two or more (heatmap data per upload)."""
    cells = U.cells(lines(spark, data_dir))
    numeric = U.column_types(cells).where(F.col("column_type").isin(U.BIGINT, U.DOUBLE) & (F.col("n_present") > 0))
    fields = cells.join(numeric.select("upload_id", "column_position"), ["upload_id", "column_position"])
    value = F.when(~F.col("missing"), F.col("field").try_cast("double"))
    cell = F.struct("column_position", "column_name", value.alias("v"))
    # A record has one cell per column of its file, so these lists are short.
    records = fields.groupBy("upload_id", "line_no").agg(F.collect_list(cell).alias("cells")).where(F.size("cells") > 1)
    pairs = records.select("upload_id", "cells", F.explode("cells").alias("a")).select("upload_id", "a", F.explode("cells").alias("b"))
    pairs = pairs.where("a.column_position <= b.column_position").select(
        "upload_id", F.col("a.column_name").alias("column_x"), F.col("b.column_name").alias("column_y"), F.col("a.v").alias("x"), F.col("b.v").alias("y")
    )
    return mirrored_correlations(pairs, ["upload_id"])
