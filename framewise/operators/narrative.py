"""Written insights from the statistics tables: overview, gaps, centre and spread,
variety, notable correlations and fill advice, one sentence per row.

The sentences are assembled with ``format_string`` from the small statistics
tables the other operators produce, so the text is deterministic and costs no
more than the statistics themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.columns import numeric_columns, text_columns
from framewise.operators import advice, correlation, profile

NARRATIVE_SCHEMA = "table_name string, section string, column_name string, text string"
STRONG_CORRELATION = 0.5


def _rows(df: DataFrame, table: str, section: str, column: str | F.Column | None, text: F.Column) -> DataFrame:
    name = F.col(column) if isinstance(column, str) else (column if column is not None else F.lit(None).cast("string"))
    return df.select(F.lit(table).alias("table_name"), F.lit(section).alias("section"), name.alias("column_name"), text.alias("text"))


def narrate(df: DataFrame, table: str, id_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sentences about one table; ``id_columns`` (keys, positions) are left out of the prose."""
    parts = []
    overview = profile.table_overview(df)
    parts.append(_rows(overview, table, "overview", None,
                       F.format_string("The %s table holds %d rows in %d columns.", F.lit(table), F.col("n_rows"), F.col("n_columns"))))
    gaps = profile.missing_report(df, only_missing=True)
    parts.append(_rows(gaps, table, "missing", "column_name",
                       F.format_string("%s is missing in %.2f%% of the rows (%d values).", F.col("column_name"), F.col("pct_missing"), F.col("n_missing"))))
    nums = [c for c in numeric_columns(df) if c not in id_columns]
    if nums:
        stats = profile.numeric_profile(df, nums, digits=None)
        skew = (
            F.when(F.col("mean") > F.col("median") + 0.05 * F.coalesce(F.col("std"), F.lit(0.0)), F.lit("the mean above the median points to a long right tail"))
            .when(F.col("mean") < F.col("median") - 0.05 * F.coalesce(F.col("std"), F.lit(0.0)), F.lit("the mean below the median points to a long left tail"))
            .otherwise(F.lit("mean and median agree, so the values are roughly symmetric"))
        )
        text = F.when(
            F.col("mean").isNull(), F.format_string("%s has no values.", F.col("column_name"))
        ).otherwise(
            F.format_string("%s averages %.2f (median %.2f, standard deviation %.2f); %s.", F.col("column_name"),
                            F.col("mean"), F.col("median"), F.coalesce(F.col("std"), F.lit(0.0)), skew)
        )
        parts.append(_rows(stats, table, "numeric", "column_name", text))
        if len(nums) >= 2:
            corr = correlation.correlation_matrix(df, nums).where(
                (F.col("column_x") < F.col("column_y")) & (F.abs(F.col("r")) >= STRONG_CORRELATION)
            )
            direction = F.when(F.col("r") > 0, F.lit("rise together")).otherwise(F.lit("move in opposite directions"))
            parts.append(_rows(corr, table, "chart", F.concat_ws(" vs ", "column_x", "column_y"),
                               F.format_string("%s and %s %s (r = %.2f over %d rows); a scatter chart shows the relation.",
                                               F.col("column_x"), F.col("column_y"), direction, F.col("r"), F.col("n"))))
    texts = [c for c in text_columns(df) if c not in id_columns]
    if texts:
        cats = profile.categorical_profile(df, texts)
        parts.append(_rows(cats, table, "categorical", "column_name",
                           F.when(F.col("top").isNull(), F.format_string("%s has no values.", F.col("column_name"))).otherwise(
                               F.format_string("%s takes %d distinct values; the most common is '%s'.", F.col("column_name"), F.col("n_unique"), F.col("top")))))
    adv = advice.imputation_advice(df).where(~F.col("column_name").isin(*id_columns)) if id_columns else advice.imputation_advice(df)
    parts.append(_rows(adv, table, "advice", "column_name",
                       F.format_string("Fill the gaps in %s with the %s: %s.", F.col("column_name"), F.col("method"), F.col("reason"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
