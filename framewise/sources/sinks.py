"""CSV and JSON Lines exports that read back to the same rows.

CSV: one header per file, no index column, quotes doubled inside quoted fields,
no trimming, line breaks kept, timestamps to the microsecond.  A NULL is
written as an empty unquoted field and an empty string as ``""``; reading back
uses a NULL token that never occurs in data, so the two stay distinct.

JSON Lines: one object per row with every field, NULLs written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file with quoted line breaks is read by one task, so files hold so many records at most.
RECORDS_PER_FILE = 250_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# Unquoted empty fields are NULL; this token stands for "no other NULL text".
_NO_NULL_TEXT = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a folder of CSV files with a header; returns ``path``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a ``write_csv`` folder back with the table's schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_WRITE_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON Lines keeping NULL fields; returns ``path``."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
