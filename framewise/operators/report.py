"""The data sections of the analysis report and of the automatic insights, as long tables.

Every section becomes rows of (section, column_name, metric, value_num,
value_text), so the whole report is one union of small aggregates and can be
written as a single table for a document renderer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.columns import numeric_columns, round_half_even, text_columns
from framewise.operators.profile import frequencies, frequency_summary, missing_report, top_categories
from framewise.functions.quantiles import exact_quantiles, unpivot_present
from framewise.operators.stats import column_moments

REPORT_SCHEMA = "section string, column_name string, metric string, value_num double, value_text string"


def _long(df: DataFrame, section: str, metrics: list[str], text_metrics: tuple[str, ...] = ()) -> DataFrame:
    rows = []
    for m in metrics:
        if m in text_metrics:
            rows.append(F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value_num"), F.col(m).cast("string").alias("value_text")))
        else:
            rows.append(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value_num"), F.lit(None).cast("string").alias("value_text")))
    return df.select(F.lit(section).alias("section"), F.col("column_name"), F.inline(F.array(*rows)))


def _overview(df: DataFrame) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))
    return _long(agg.withColumn("column_name", F.lit(None).cast("string")), "overview", ["n_rows", "n_columns"])


def _rounded(out: DataFrame, digits: int) -> DataFrame:
    return out.withColumn("value_num", round_half_even(F.col("value_num"), digits))


def _categorical(df: DataFrame) -> DataFrame | None:
    texts = text_columns(df)
    if not texts:
        return None
    summary = frequency_summary(frequencies(df, texts))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in texts])).alias("column_name"))
    s = names.join(summary, "column_name", "left").select(
        "column_name", F.coalesce("n_unique", F.lit(0)).alias("n_unique"), "top"
    )
    return _long(s, "categorical", ["n_unique", "top"], text_metrics=("top",))


def insight_statistics(df: DataFrame, digits: int = 2) -> DataFrame:
    """Shape, gaps, numeric centre and spread, categorical variety and mode."""
    parts = [_overview(df)]
    miss = missing_report(df, only_missing=True, digits=12)
    parts.append(_long(miss, "missing", ["n_missing", "pct_missing"]))
    nums = numeric_columns(df)
    if nums:
        m = column_moments(df, nums).select("column_name", "mean", "std")
        med = exact_quantiles(unpivot_present(df, nums), ["column_name"], "v", [("median", 0.5)]).drop("n")
        names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in nums])).alias("column_name"))
        stats = names.join(m, "column_name", "left").join(med, "column_name", "left")
        parts.append(_long(stats, "numeric", ["mean", "median", "std"]))
    cat = _categorical(df)
    if cat is not None:
        parts.append(cat)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _rounded(out, digits)


def profile_report(df: DataFrame, digits: int = 2, top_k: int = 5) -> DataFrame:
    """Overview, gaps, numeric summary, categorical summary and top values."""
    parts = [_overview(df)]
    miss = missing_report(df, only_missing=True, digits=12)
    parts.append(_long(miss, "missing", ["n_missing", "pct_missing"]))
    nums = numeric_columns(df)
    if nums:
        m = column_moments(df, nums)
        qs = exact_quantiles(unpivot_present(df, nums), ["column_name"], "v", [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]).drop("n")
        stats = m.join(qs, "column_name", "left")
        parts.append(_long(stats, "numeric", ["n", "mean", "std", "min", "q1", "median", "q3", "max"]))
    cat = _categorical(df)
    if cat is not None:
        parts.append(cat)
    tops = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    if tops:
        t = top_categories(df, tops, k=top_k)
        parts.append(
            t.select(
                F.lit("top_values").alias("section"),
                "column_name",
                F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("metric"),
                F.col("n").cast("double").alias("value_num"),
                F.col("value").alias("value_text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _rounded(out, digits)
