"""Reading CSV files with a header and inferring column types like pandas does.

The files are read by Spark's CSV source with every column as text (so
nothing is trimmed, parsed as a date or guessed), the missing-value spellings
become NULL, one aggregation checks every column against the type patterns,
and the columns are cast.  Two passes over the data, both fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.columns import col
from framewise.sources.uploads import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FALSE_TEXTS,
    INTEGER_PATTERN,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    STRING,
    TRUE_TEXTS,
)

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def infer_types(text: DataFrame) -> dict[str, str]:
    """Type of every string column of ``text`` (NULL = missing) under the pandas rules."""
    aggs = []
    for i, c in enumerate(text.columns):
        f = col(c)
        aggs += [
            F.count(f).alias(f"p{i}"),
            F.count_if(f.rlike(INTEGER_PATTERN) & F.expr(f"try_cast(`{c.replace('`', '``')}` AS BIGINT)").isNotNull()).alias(f"i{i}"),
            F.count_if(f.rlike(NUMBER_PATTERN)).alias(f"n{i}"),
            F.count_if(f.isin(*(TRUE_TEXTS + FALSE_TEXTS))).alias(f"b{i}"),
        ]
    row = text.agg(*aggs).collect()[0]
    kinds = {}
    for i, c in enumerate(text.columns):
        p = row[f"p{i}"]
        if p == 0:
            kinds[c] = DOUBLE
        elif row[f"i{i}"] == p:
            kinds[c] = BIGINT
        elif row[f"n{i}"] == p:
            kinds[c] = DOUBLE
        elif row[f"b{i}"] == p:
            kinds[c] = BOOLEAN
        else:
            kinds[c] = STRING
    return kinds


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header into typed columns (bigint, double, boolean or string).

    ``multi_line=True`` allows quoted line breaks, at the price of reading each
    file in one task.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    text = raw.select(*[F.when(col(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(col(c)).alias(c) for c in raw.columns])
    kinds = infer_types(text)
    out = []
    for c in text.columns:
        k = kinds[c]
        if k == BOOLEAN:
            out.append(F.when(col(c).isNull(), F.lit(None).cast("boolean")).otherwise(col(c).isin(*TRUE_TEXTS)).alias(c))
        elif k == STRING:
            out.append(col(c))
        else:
            out.append(col(c).cast(k).alias(c))
    return text.select(*out)
