"""Column kinds, name quoting, missing-value folding and rounding.

A value is *missing* when it is SQL NULL or, in a floating-point column, NaN.
Statistics skip missing values, so float columns are read through ``present``,
which folds NaN into NULL (Spark otherwise counts NaN, spreads it through
``avg`` and treats ``NaN > 3`` as true).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = "numeric"
TEXT = "text"
OTHER = "other"


def col(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def kind_of(dtype: T.DataType) -> str:
    """numeric for any NumericType, text for strings, other for the rest."""
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return TEXT
    return OTHER


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def type_name(dtype: T.DataType) -> str:
    """Spark's SQL name of a type: bigint, int, double, string, timestamp_ntz ..."""
    return dtype.simpleString()


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def columns_of_kind(df: DataFrame, kind: str, columns: Sequence[str] | None = None) -> list[str]:
    """Columns of ``kind`` in schema order; ``columns`` restricts the choice.

    Named columns of another kind are skipped, as the profiling operators do.
    """
    chosen = None if columns is None else set(columns)
    for name in chosen or ():
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
    return [
        f.name
        for f in df.schema.fields
        if kind_of(f.dataType) == kind and (chosen is None or f.name in chosen)
    ]


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    return columns_of_kind(df, NUMERIC, columns)


def text_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    return columns_of_kind(df, TEXT, columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    require_columns(df, columns)
    bad = [c for c in columns if kind_of(dtype_of(df, c)) != NUMERIC]
    if bad:
        raise ValueError(f"columns {bad} are not numeric")


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN folded into NULL (unchanged for non-float types)."""
    c = col(name)
    if is_float(dtype_of(df, name)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype_of(df, name))).otherwise(c)
    return c


def present_double(df: DataFrame, name: str) -> Column:
    """``present`` cast to double, the common type of numeric statistics."""
    return present(df, name).cast("double")


def is_missing(df: DataFrame, name: str) -> Column:
    c = col(name)
    if is_float(dtype_of(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_even(c: Column, digits: int) -> Column:
    """Round the way numpy does: rint(x * 10^d) / 10^d (halves go to even)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def as_text(df: DataFrame, name: str) -> Column:
    """A value as text for frequency tables: booleans as 'true'/'false'.

    Float columns add 0.0 first so that -0.0 and 0.0, which compare equal, also
    print the same.
    """
    dtype = dtype_of(df, name)
    c = present(df, name)
    if is_float(dtype):
        c = c + F.lit(0.0)
    return c.cast("string")


def fold_nan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the float columns (all columns by default)."""
    names = df.columns if columns is None else list(columns)
    targets = {n for n in names if is_float(dtype_of(df, n))}
    return df.select(*[present(df, n).alias(n) if n in targets else col(n) for n in df.columns])
