"""Jobs on the customer survey export (table ``responses``, file order = row_no)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from framewise.operators import association, charts, correlation, duplicates, impute, outliers, profile, report, scale
from framewise.plans.readings import scaling_comparison
from framewise.sources.sinks import read_csv_export, write_csv
from framewise.sources.tables import read_table, work_dir

ANSWERS = ["age", "income", "household_size", "satisfaction"]
RELATED = ["country", "age", "income", "household_size", "satisfaction", "channel", "plan", "would_recommend"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def related_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly any two answers are related, text and yes/no answers included."""
    return association.relationship_strength(responses(spark, data_dir), RELATED)


def satisfaction_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction at each age (line chart points)."""
    return charts.line_series(responses(spark, data_dir), "age", "satisfaction")


def income_by_household_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income per household size, one line per plan."""
    return charts.line_series(responses(spark, data_dir), "household_size", "income", hue="plan")


def income_band_by_household_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap band of mean income per household size for each plan."""
    band = charts.mean_bootstrap_ci(responses(spark, data_dir), "household_size", "income", "plan")
    return band.select("hue", "x", "n", "mean", "ci_lo", "ci_hi")


def every_column_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, most common value and, for numbers, spread of every survey column."""
    return profile.describe_columns(responses(spark, data_dir))


def satisfaction_bars_by_channel_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per channel and plan, channels in first-seen order."""
    return charts.bar_stats(responses(spark, data_dir), "channel", "satisfaction", hue="plan", order_by="row_no")


def satisfaction_normal_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass 95% normal interval of mean satisfaction per channel."""
    return charts.mean_normal_ci(responses(spark, data_dir), "channel", "satisfaction")


def income_density_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of income per plan on a 100-point grid (violin outline)."""
    return charts.violin_density(responses(spark, data_dir), "plan", "income")


def single_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of respondents who answered exactly once."""
    return duplicates.drop_duplicated(responses(spark, data_dir), ["respondent_id"], keep="none")


def first_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's first submission in file order."""
    return duplicates.drop_duplicated(responses(spark, data_dir), ["respondent_id"], keep="first", order_by="row_no")


def with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions whose income is present."""
    return profile.drop_missing(responses(spark, data_dir), ["income"])


def mean_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the numeric answers filled with each column's mean."""
    return impute.impute_mean(responses(spark, data_dir), ANSWERS)


def mode_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in country, channel, age and satisfaction filled with each column's mode."""
    return impute.impute_mode(responses(spark, data_dir), ["country", "channel", "age", "satisfaction"])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent values of every non-numeric column."""
    return profile.top_categories(responses(spark, data_dir), ["country", "channel", "plan", "would_recommend", "comment"])


def zscores_with_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The numeric answers as z-scores; before/after histograms are written beside them."""
    out_dir = out_dir or work_dir(spark, "survey-zscores")
    df = responses(spark, data_dir)
    scaling_comparison(df, ANSWERS, "zscore").write.parquet(f"{out_dir}/histograms")
    return scale.scale_zscore(df.select("row_no", *ANSWERS), ANSWERS)


def income_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission flagged as an income outlier by the interquartile rule or not."""
    return outliers.outlier_flags(responses(spark, data_dir), "income", "iqr", row_id="row_no")


def robust_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of age and income before and after robust scaling."""
    return scaling_comparison(responses(spark, data_dir), ["age", "income"], "robust")


def robust_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and income scaled by median and IQR, keyed by row_no."""
    return scale.scale_robust(responses(spark, data_dir).select("row_no", "age", "income"), ["age", "income"])


def text_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, mode and its frequency of every text column."""
    return profile.describe_categorical(responses(spark, data_dir))


def chosen_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, centre, spread, variety and gaps of columns of every kind."""
    return profile.column_profile(responses(spark, data_dir), ["country", "age", "income", "would_recommend", "submitted_at"])


def age_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of age and income over rows with both."""
    return correlation.pair_correlation(responses(spark, data_dir), "age", "income")


def analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report's data sections, written as one CSV table for the document export."""
    out_dir = out_dir or work_dir(spark, "survey-report")
    rep = report.profile_report(responses(spark, data_dir))
    path = write_csv(rep.coalesce(1), f"{out_dir}/report")
    return read_csv_export(spark, path, rep.schema)


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The survey exported as CSV with a header, returned as read back."""
    out_dir = out_dir or work_dir(spark, "survey-csv")
    df = responses(spark, data_dir)
    path = write_csv(df, f"{out_dir}/responses")
    return read_csv_export(spark, path, df.schema)


# Reference SQL (DuckDB, view ``responses``), used by the tests.  NaN is folded into NULL.

SATISFACTION_BY_AGE_SQL = """
SELECT age AS x, count(*)::BIGINT AS n, avg(satisfaction) AS mean FROM responses
WHERE age IS NOT NULL AND satisfaction IS NOT NULL GROUP BY age
"""

INCOME_BY_HOUSEHOLD_PER_PLAN_SQL = """
SELECT plan AS hue, household_size AS x, count(*)::BIGINT AS n, avg(income) AS mean FROM responses
WHERE plan IS NOT NULL AND household_size IS NOT NULL AND income IS NOT NULL AND NOT isnan(income)
GROUP BY ALL
"""

SATISFACTION_BARS_SQL = """
WITH k AS (SELECT channel AS x, plan AS hue, satisfaction AS y, row_no FROM responses
           WHERE channel IS NOT NULL AND plan IS NOT NULL AND satisfaction IS NOT NULL),
pos AS (SELECT x, (row_number() OVER (ORDER BY min(row_no)) - 1)::INTEGER AS position FROM k GROUP BY x)
SELECT position, x, hue, count(*)::BIGINT AS n, avg(y) AS mean FROM k JOIN pos USING (x) GROUP BY ALL
"""

SATISFACTION_NORMAL_CI_SQL = """
SELECT channel AS x, count(*)::BIGINT AS n, avg(satisfaction) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(satisfaction) - 1.959963984540054 * stddev_samp(satisfaction) / sqrt(count(*)) END AS ci_lo,
  CASE WHEN count(*) >= 2 THEN avg(satisfaction) + 1.959963984540054 * stddev_samp(satisfaction) / sqrt(count(*)) END AS ci_hi
FROM responses WHERE channel IS NOT NULL AND satisfaction IS NOT NULL GROUP BY channel
"""

INCOME_DENSITY_SQL = """
WITH k AS (SELECT plan AS x, income AS y FROM responses WHERE plan IS NOT NULL AND income IS NOT NULL AND NOT isnan(income)),
s AS (SELECT x, count(*) AS n, stddev_samp(y) AS sd, min(y) AS lo, max(y) AS hi FROM k GROUP BY x
      HAVING count(*) >= 2 AND stddev_samp(y) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT x, n, h, unnest(range(0, 100)) AS grid_index, lo - 2 * h AS g0, ((hi + 2 * h) - (lo - 2 * h)) / 99 AS step FROM h)
SELECT g.x, g.grid_index::INTEGER AS grid_index, g.g0 + g.grid_index * g.step AS y,
  sum(exp(-0.5 * pow((g.g0 + g.grid_index * g.step - k.y) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN k USING (x) GROUP BY g.x, g.grid_index, g.g0, g.step, g.n, g.h
"""

SINGLE_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) OVER (PARTITION BY respondent_id) AS copies FROM responses)
WHERE copies = 1
"""

FIRST_SUBMISSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY row_no) AS rn FROM responses)
WHERE rn = 1
"""

WITH_INCOME_SQL = "SELECT * FROM responses WHERE income IS NOT NULL AND NOT isnan(income)"

MEAN_FILLED_SQL = """
WITH p AS (
  SELECT * REPLACE (age::DOUBLE AS age, CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    household_size::DOUBLE AS household_size, satisfaction::DOUBLE AS satisfaction)
  FROM responses),
s AS (SELECT avg(age) AS a, avg(income) AS i, avg(household_size) AS h, avg(satisfaction) AS sa FROM p)
SELECT row_no, respondent_id, submitted_at, country, coalesce(age, a) AS age, coalesce(income, i) AS income,
  coalesce(household_size, h) AS household_size, coalesce(satisfaction, sa) AS satisfaction, channel, plan,
  would_recommend, comment
FROM p, s
"""

MODE_FILLED_SQL = """
WITH m AS (
  SELECT
    (SELECT country FROM responses WHERE country IS NOT NULL GROUP BY country ORDER BY count(*) DESC, country LIMIT 1) AS mc,
    (SELECT channel FROM responses WHERE channel IS NOT NULL GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS mch,
    (SELECT age FROM responses WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1) AS ma,
    (SELECT satisfaction FROM responses WHERE satisfaction IS NOT NULL GROUP BY satisfaction
       ORDER BY count(*) DESC, satisfaction LIMIT 1) AS ms)
SELECT row_no, respondent_id, submitted_at, coalesce(country, mc) AS country, coalesce(age, ma) AS age, income,
  household_size, coalesce(satisfaction, ms) AS satisfaction, coalesce(channel, mch) AS channel, plan,
  would_recommend, comment
FROM responses, m
"""

TOP_VALUES_SQL = """
WITH v AS (
  SELECT 'country' AS column_name, country AS value FROM responses UNION ALL
  SELECT 'channel', channel FROM responses UNION ALL
  SELECT 'plan', plan FROM responses UNION ALL
  SELECT 'would_recommend', CAST(would_recommend AS VARCHAR) FROM responses UNION ALL
  SELECT 'comment', comment FROM responses),
f AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM f)
SELECT column_name, rank::INTEGER AS rank, value, n::BIGINT AS n FROM r WHERE rank <= 5
"""

ZSCORES_SQL = """
WITH p AS (
  SELECT row_no, age::DOUBLE AS age, CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
    household_size::DOUBLE AS household_size, satisfaction::DOUBLE AS satisfaction
  FROM responses),
s AS (SELECT avg(age) AS a1, stddev_samp(age) AS b1, avg(income) AS a2, stddev_samp(income) AS b2,
        avg(household_size) AS a3, stddev_samp(household_size) AS b3, avg(satisfaction) AS a4,
        stddev_samp(satisfaction) AS b4 FROM p)
SELECT row_no, CASE WHEN b1 > 0 THEN (age - a1) / b1 END AS age, CASE WHEN b2 > 0 THEN (income - a2) / b2 END AS income,
  CASE WHEN b3 > 0 THEN (household_size - a3) / b3 END AS household_size,
  CASE WHEN b4 > 0 THEN (satisfaction - a4) / b4 END AS satisfaction
FROM p, s
"""

INCOME_OUTLIER_FLAGS_SQL = """
WITH p AS (SELECT row_no, CASE WHEN isnan(income) THEN NULL ELSE income END AS x FROM responses),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p)
SELECT row_no, x AS value, coalesce(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM p, s
"""

ROBUST_SCALED_SQL = """
WITH p AS (SELECT row_no, age::DOUBLE AS age, CASE WHEN isnan(income) THEN NULL ELSE income END AS income FROM responses),
s AS (SELECT median(age) AS ma, quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS ia,
        median(income) AS mi, quantile_cont(income, 0.75) - quantile_cont(income, 0.25) AS ii FROM p)
SELECT row_no, CASE WHEN ia <> 0 THEN (age - ma) / ia END AS age, CASE WHEN ii <> 0 THEN (income - mi) / ii END AS income
FROM p, s
"""

TEXT_DESCRIPTION_SQL = """
WITH v AS (
  SELECT 'country' AS column_name, country AS value FROM responses UNION ALL
  SELECT 'channel', channel FROM responses UNION ALL
  SELECT 'plan', plan FROM responses UNION ALL
  SELECT 'comment', comment FROM responses),
f AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM f),
c AS (SELECT * FROM (VALUES ('country'), ('channel'), ('plan'), ('comment')) t(column_name))
SELECT c.column_name, coalesce(u.n, 0)::BIGINT AS n, coalesce(u.n_unique, 0)::BIGINT AS n_unique, t.value AS top,
  t.n::BIGINT AS freq
FROM c
LEFT JOIN (SELECT column_name, sum(n) AS n, count(*) AS n_unique FROM f GROUP BY column_name) u USING (column_name)
LEFT JOIN (SELECT column_name, value, n FROM r WHERE rk = 1) t USING (column_name)
"""

CHOSEN_COLUMN_PROFILE_SQL = """
WITH p AS (SELECT country, age, CASE WHEN isnan(income) THEN NULL ELSE income END AS income, would_recommend,
             submitted_at FROM responses)
SELECT 'country' AS column_name, 'string' AS dtype, NULL::DOUBLE AS mean, NULL::DOUBLE AS median, NULL::DOUBLE AS std,
  count(DISTINCT country)::BIGINT AS n_unique, count_if(country IS NULL)::BIGINT AS n_missing FROM p
UNION ALL SELECT 'age', 'int', avg(age), median(age), stddev_samp(age), count(DISTINCT age), count_if(age IS NULL) FROM p
UNION ALL SELECT 'income', 'double', avg(income), median(income), stddev_samp(income), count(DISTINCT income),
  count_if(income IS NULL) FROM p
UNION ALL SELECT 'would_recommend', 'boolean', NULL, NULL, NULL, count(DISTINCT would_recommend),
  count_if(would_recommend IS NULL) FROM p
UNION ALL SELECT 'submitted_at', 'timestamp_ntz', NULL, NULL, NULL, count(DISTINCT submitted_at),
  count_if(submitted_at IS NULL) FROM p
"""

AGE_INCOME_CORRELATION_SQL = """
WITH p AS (SELECT age::DOUBLE AS a, CASE WHEN isnan(income) THEN NULL ELSE income END AS i FROM responses)
SELECT regr_count(i, a)::BIGINT AS n,
  CASE WHEN regr_count(i, a) >= 2 AND regr_sxx(i, a) > 0 AND regr_syy(i, a) > 0
       THEN greatest(-1.0, least(1.0, corr(a, i))) END AS r
FROM p
"""

CSV_EXPORT_SQL = "SELECT * FROM responses"

_SURVEY_GAPS = """
  SELECT count(*) AS n_rows, count_if(row_no IS NULL) AS row_no, count_if(respondent_id IS NULL) AS respondent_id,
    count_if(submitted_at IS NULL) AS submitted_at, count_if(country IS NULL) AS country, count_if(age IS NULL) AS age,
    count_if(income IS NULL OR isnan(income)) AS income, count_if(household_size IS NULL) AS household_size,
    count_if(satisfaction IS NULL) AS satisfaction, count_if(channel IS NULL) AS channel, count_if(plan IS NULL) AS plan,
    count_if(would_recommend IS NULL) AS would_recommend, count_if(comment IS NULL) AS comment
  FROM responses
"""

_SURVEY_NUMBERS = """
  SELECT 'row_no' AS column_name, row_no::DOUBLE AS x FROM responses UNION ALL
  SELECT 'respondent_id', respondent_id::DOUBLE FROM responses UNION ALL
  SELECT 'age', age::DOUBLE FROM responses UNION ALL
  SELECT 'income', CASE WHEN isnan(income) THEN NULL ELSE income END FROM responses UNION ALL
  SELECT 'household_size', household_size::DOUBLE FROM responses UNION ALL
  SELECT 'satisfaction', satisfaction::DOUBLE FROM responses
"""

_SURVEY_TEXTS = """
  SELECT 'country' AS column_name, country AS value, true AS is_text FROM responses UNION ALL
  SELECT 'channel', channel, true FROM responses UNION ALL
  SELECT 'plan', plan, true FROM responses UNION ALL
  SELECT 'would_recommend', CAST(would_recommend AS VARCHAR), false FROM responses UNION ALL
  SELECT 'comment', comment, true FROM responses
"""

ANALYSIS_REPORT_SQL = f"""
WITH m AS ({_SURVEY_GAPS}),
gaps AS (SELECT column_name, n_missing, n_rows FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing)
         WHERE n_missing > 0),
num AS (SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
          quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS mx
        FROM ({_SURVEY_NUMBERS}) GROUP BY column_name),
f AS (SELECT column_name, value, is_text, count(*) AS c FROM ({_SURVEY_TEXTS}) WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS rk FROM f),
cat AS (SELECT column_name, count(*) AS n_unique, min(CASE WHEN rk = 1 THEN value END) AS top FROM r WHERE is_text
        GROUP BY column_name)
SELECT 'overview' AS section, NULL::VARCHAR AS column_name, 'n_rows' AS metric, n_rows::DOUBLE AS value_num,
  NULL::VARCHAR AS value_text FROM m
UNION ALL SELECT 'overview', NULL, 'n_columns', 12.0, NULL
UNION ALL SELECT 'missing', column_name, 'n_missing', n_missing::DOUBLE, NULL FROM gaps
UNION ALL SELECT 'missing', column_name, 'pct_missing', round_even(100.0 * n_missing / n_rows, 2), NULL FROM gaps
UNION ALL SELECT 'numeric', column_name, 'n', n::DOUBLE, NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'mean', round_even(mean, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'std', round_even(std, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'min', round_even(mn, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'q1', round_even(q1, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'median', round_even(median, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'q3', round_even(q3, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'max', round_even(mx, 2), NULL FROM num
UNION ALL SELECT 'categorical', column_name, 'n_unique', n_unique::DOUBLE, NULL FROM cat
UNION ALL SELECT 'categorical', column_name, 'top', NULL, top FROM cat
UNION ALL SELECT 'top_values', column_name, 'top_' || rk, c::DOUBLE, value FROM r WHERE rk <= 5
"""


def _relationship_sql(x: str, y: str) -> str:
    """SQL for one pair: Pearson's r, the correlation ratio or Cramér's V, by the kinds of the two columns."""
    pair = f"SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS n, "
    rows = f"(SELECT {x} AS x, {y} AS y FROM responses WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    enough = "count(DISTINCT x) > 1 AND count(DISTINCT y) > 1"
    if x in ANSWERS and y in ANSWERS:
        return f"{pair} CASE WHEN {enough} THEN abs(corr(x, y)) END AS strength FROM {rows} WHERE NOT isnan(x::DOUBLE) AND NOT isnan(y::DOUBLE)"
    if x in ANSWERS or y in ANSWERS:
        number, group = ("x", "y") if x in ANSWERS else ("y", "x")
        means = f"(SELECT *, avg({number}) OVER (PARTITION BY {group}) AS m FROM {rows} WHERE NOT isnan({number}::DOUBLE))"
        return f"{pair} CASE WHEN {enough} THEN sqrt(var_pop(m) / var_pop({number})) END AS strength FROM {means}"
    table = f"(SELECT x, y, count(*) AS o, sum(count(*)) OVER (PARTITION BY x) AS a, sum(count(*)) OVER (PARTITION BY y) AS b FROM {rows} GROUP BY x, y)"
    return (
        f"SELECT '{x}' AS column_x, '{y}' AS column_y, coalesce(sum(o), 0)::BIGINT AS n, CASE WHEN {enough} THEN "
        f"sqrt((sum(o::DOUBLE * o / (a * b)) - 1) / (least(count(DISTINCT x), count(DISTINCT y)) - 1)) END AS strength FROM {table}"
    )


RELATED_ANSWERS_SQL = " UNION ALL ".join(_relationship_sql(x, y) for x, y in combinations(RELATED, 2))
