"""Tables made from uploaded CSV files: files with one header combined, bad records set aside.

All files are handled together.  What is known of a file's or table's columns is one
list as long as its header, joined to whole records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.sources import uploads as U
from framewise.sources.tables import staged


def _numeric_columns(records: DataFrame, key: str, meant: Column) -> DataFrame:
    """(key, numeric): for each column in header order, whether ``meant`` holds of its n values and n_numbers."""
    cells = records.select(key, F.posexplode("fields").alias("place", "field"))
    counts = cells.groupBy(key, "place").agg(F.count("field").alias("n"), F.count_if(F.col("field").rlike(U.NUMBER_PATTERN)).alias("n_numbers"))
    columns = counts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", meant.alias("numeric")))).alias("columns"))
    return columns.select(key, F.col("columns.numeric").alias("numeric"))


def _values(records: DataFrame, *keys: str) -> DataFrame:
    """(keys, column_name, number, text): one row per cell, both NULL where it is missing."""
    each = F.inline(F.arrays_zip("names", "numeric", "fields")).alias("column_name", "numeric", "field")
    number, text = F.when(F.col("numeric"), F.col("field").try_cast("double")), F.when(~F.col("numeric"), F.col("field"))
    return records.select(*keys, each).select(*keys, "column_name", number.alias("number"), text.alias("text"))


def write_tables(records: DataFrame, key: str, order_by: list[str], path: str) -> None:
    """Write the records as JSON Lines, one folder ``<key>=<id>`` for each table, with numbers as numbers.

    Tables have different columns, so each record names its own.  Large tables are split into several files.
    """
    record = U.json_record(F.col("names"), F.col("numeric"), F.col("fields")).alias("value")
    records.repartitionByRange(key, *order_by).sortWithinPartitions(key, *order_by).select(key, record).write.partitionBy(key).text(path)


# ---------------------------------------------------------------- one table per header

def combined_records(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """(table_id, upload_id, record_no, names, numeric, fields): the records of all files, by header.

    ``copies`` (upload_id) lists the files to leave out.  Files whose headers hold the same
    names in the same order form one table, named by its smallest upload_id.  A column is
    numeric if every value in all its files is a number; repeated records stay.
    """
    taken = lines.join(copies.select("upload_id"), "upload_id", "left_anti")
    heads = U.headers(taken)
    tables = heads.groupBy("names").agg(F.min("upload_id").alias("table_id"))
    of_file = heads.join(tables, "names").select("upload_id", "table_id")
    fields = U.normalized_fields(F.col("fields")).alias("fields")
    records = U.numbered_records(taken).join(of_file, "upload_id").select("table_id", "upload_id", "record_no", "names", fields)
    records = staged(records, "combined-records")
    return records.join(_numeric_columns(records, "table_id", F.col("n") == F.col("n_numbers")), "table_id")


def combined_values(records: DataFrame) -> DataFrame:
    """(table_id, upload_id, record_no, column_name, number, text): every cell of ``combined_records``."""
    return _values(records, "table_id", "upload_id", "record_no")


# ---------------------------------------------------------------- bad records

@dataclass
class CheckedFiles:
    """``records``: upload_id, record_no, names, numeric, fields, defects; ``counts``: upload_id, n_kept, n_quarantined."""

    records: DataFrame
    counts: DataFrame

    @property
    def kept(self) -> DataFrame:
        return self.records.where(F.size("defects") == 0)

    @property
    def quarantined(self) -> DataFrame:
        return self.records.where(F.size("defects") > 0)


def check_files(lines: DataFrame) -> CheckedFiles:
    """Find the records of every uploaded file that break its layout.

    A record has the defect ``field_count`` if it has fewer or more fields than the header,
    and ``not_numeric`` for each value that is no number in a column meant to be numeric:
    one where more than half of the values are numbers.  Missing fields are no defects.
    """
    numbered = U.numbered_records(lines)
    records = numbered.select("upload_id", "record_no", "names", "n_fields", U.normalized_fields(F.col("fields")).alias("fields"))
    columns = _numeric_columns(records, "upload_id", 2 * F.col("n_numbers") > F.col("n"))

    def defect(reason: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), name.cast("string").alias("column_name"), value.cast("string").alias("value"))

    cells = F.arrays_zip("names", "numeric", "fields")
    wrong = F.filter(cells, lambda c: c.numeric & ~F.coalesce(c.fields.rlike(U.NUMBER_PATTERN), F.lit(True)))
    length = F.when(F.col("n_fields") != F.size("names"), F.array(defect("field_count", F.lit(None), F.lit(None))))
    defects = F.concat(
        F.coalesce(length, F.array().cast("array<struct<reason:string,column_name:string,value:string>>")),
        F.transform(wrong, lambda c: defect("not_numeric", c.names, c.fields)),
    )
    checked = staged(records.join(columns, "upload_id").select("upload_id", "record_no", "names", "numeric", "fields", defects.alias("defects")), "checked-records")
    bad = F.size("defects") > 0
    counts = checked.groupBy("upload_id").agg(F.count_if(~bad).alias("n_kept"), F.count_if(bad).alias("n_quarantined"))
    every = U.headers(lines).select("upload_id").join(counts, "upload_id", "left").fillna(0, ["n_kept", "n_quarantined"])
    return CheckedFiles(checked, every)


def defects_of(checked: CheckedFiles) -> DataFrame:
    """(upload_id, record_no, reason, column_name, value): one row per defect."""
    return checked.quarantined.select("upload_id", "record_no", F.inline("defects"))
