"""Uploaded CSV files stored as text records, parsed and typed with Spark expressions.

Input: a table of (upload_id, line_no, line) with one CSV record per row
(line_no 0 is the header; a quoted field may hold a line break).  Records are
split into fields with one regular expression, unquoted, padded to the
header's width, and exploded into one row per (record, column) cell.  Types
are inferred per file and column by one aggregation over the cells.

Rules, as in pandas' default CSV reader:

* a field is missing when absent, empty, or exactly one of ``MISSING_TOKENS``
  (case-sensitive, untrimmed);
* a column is bigint if every present field is an optionally signed digit
  string, else double if every present field is a decimal or exponent
  number, else boolean if every present field is a True/False spelling, else
  string; a column with no present field is double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.positions import with_positions

# The texts pandas reads as missing by default (the empty string first).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]
# Spellings read as booleans.
TRUE_TEXTS = ["True", "TRUE", "true"]
FALSE_TEXTS = ["False", "FALSE", "false"]

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# One field and its trailing comma: a quoted field (doubled quotes inside) or
# an unquoted run without commas.  Possessive quantifiers keep long fields cheap.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

BIGINT, DOUBLE, BOOLEAN, STRING = "bigint", "double", "boolean", "string"


def split_fields(line: Column) -> Column:
    """array<string> of the unquoted fields of one CSV record."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def is_missing_field(field: Column) -> Column:
    return field.isNull() | field.isin(*MISSING_TOKENS)


def headers(lines: DataFrame) -> DataFrame:
    """(upload_id, names, width): the header of each file."""
    head = lines.where(F.col("line_no") == 0).select("upload_id", split_fields(F.col("line")).alias("names"))
    return head.select("upload_id", "names", F.size("names").alias("width"))


def records(lines: DataFrame) -> DataFrame:
    """(upload_id, line_no, fields, names, n_fields): data records, empty ones skipped.

    ``fields`` are padded or cut to the header's width; ``n_fields`` says how many the record has.
    """
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != "")).select(
        "upload_id", "line_no", split_fields(F.col("line")).alias("_raw")
    )
    joined = data.join(headers(lines), "upload_id")
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get(F.col("_raw"), i))
    return joined.select("upload_id", "line_no", padded.alias("fields"), "names", F.size("_raw").alias("n_fields"))


def normalized_fields(fields: Column) -> Column:
    """Fields with every missing spelling turned into NULL."""
    return F.transform(fields, lambda f: F.when(is_missing_field(f), F.lit(None).cast("string")).otherwise(f))


def numbered_records(lines: DataFrame) -> DataFrame:
    """``records`` with ``record_no``, their place in their file from 0; parsed once and written."""
    placed = with_positions(records(lines), ["upload_id", "line_no"], "_place")
    starts = placed.groupBy("upload_id").agg(F.min("_place").alias("_start"))
    return placed.join(starts, "upload_id").withColumn("record_no", F.col("_place") - F.col("_start")).drop("_place", "_start")


def csv_field(field: Column) -> Column:
    """A field as it stands in a CSV record: quoted where it has commas, quotes, line breaks or edge spaces."""
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(field)


def json_record(names: Column, numeric: Column, fields: Column) -> Column:
    """A record as one JSON object, numbers as numbers and missing fields as null."""

    def value(of: Column) -> Column:
        # Without the brackets of the array around it.
        listed = F.to_json(F.array(of), {"ignoreNullFields": "false"})
        return F.substring(listed, F.lit(2), F.length(listed) - 2)

    pairs = F.transform(
        F.arrays_zip(names.alias("label"), numeric.alias("numeric"), fields.alias("field")),
        lambda c: F.concat(value(c.label), F.lit(":"), F.when(c.numeric, value(c.field.try_cast("double"))).otherwise(value(c.field))),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def cells(lines: DataFrame) -> DataFrame:
    """(upload_id, line_no, column_position, column_name, field, missing): one row per cell."""
    return cells_of(records(lines))


def cells_of(recs: DataFrame) -> DataFrame:
    """The cells of ``records``."""
    exploded = recs.select("upload_id", "line_no", "names", F.posexplode("fields").alias("column_position", "field"))
    return exploded.select(
        "upload_id",
        "line_no",
        F.col("column_position").cast("int").alias("column_position"),
        F.col("names")[F.col("column_position")].alias("column_name"),
        "field",
        is_missing_field(F.col("field")).alias("missing"),
    )


def column_types(cell_rows: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """(upload_id, column_position, column_name, column_type, n_rows, n_missing, n_present) per file and column.

    With ``heads`` (from ``headers``), files without any data record are listed too.
    """
    if heads is not None:
        blank = heads.select("upload_id", F.lit(None).cast("int").alias("line_no"), F.posexplode("names").alias("column_position", "column_name"))
        cell_rows = cell_rows.unionByName(blank.withColumns({"field": F.lit(None).cast("string"), "missing": F.lit(None).cast("boolean")}))
    f = F.col("field")
    present = ~F.col("missing")
    is_int = f.rlike(INTEGER_PATTERN) & F.expr("try_cast(field AS BIGINT)").isNotNull()
    agg = cell_rows.groupBy("upload_id", "column_position", "column_name").agg(
        F.count("line_no").alias("n_rows"),
        F.count_if(F.col("missing")).alias("n_missing"),
        F.count_if(present).alias("n_present"),
        F.count_if(present & is_int).alias("_n_int"),
        F.count_if(present & f.rlike(NUMBER_PATTERN)).alias("_n_num"),
        F.count_if(present & f.isin(*(TRUE_TEXTS + FALSE_TEXTS))).alias("_n_bool"),
    )
    p = F.col("n_present")
    kind = (
        F.when(p == 0, F.lit(DOUBLE))
        .when(F.col("_n_int") == p, F.lit(BIGINT))
        .when(F.col("_n_num") == p, F.lit(DOUBLE))
        .when(F.col("_n_bool") == p, F.lit(BOOLEAN))
        .otherwise(F.lit(STRING))
    )
    return agg.select(
        "upload_id", "column_position", "column_name", kind.alias("column_type"),
        F.col("n_rows").cast("long"), F.col("n_missing").cast("long"), F.col("n_present").cast("long"),
    )


def typed_cells(cell_rows: DataFrame, types: DataFrame) -> DataFrame:
    """Cells with their column's type and the value in exactly one typed column (all NULL if missing)."""
    joined = cell_rows.join(types.select("upload_id", "column_position", "column_type"), ["upload_id", "column_position"])
    f = F.when(~F.col("missing"), F.col("field"))
    t = F.col("column_type")
    return joined.select(
        "upload_id",
        "line_no",
        "column_position",
        "column_name",
        "column_type",
        F.when(t == BIGINT, f.cast("bigint")).alias("long_value"),
        F.when(t == DOUBLE, f.cast("double")).alias("double_value"),
        F.when(t == BOOLEAN, f.isin(*TRUE_TEXTS)).alias("bool_value"),
        F.when(t == STRING, f).alias("text_value"),
    )
