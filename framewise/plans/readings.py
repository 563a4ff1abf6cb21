"""Jobs on the sensor export (table ``readings``, file order = row_no)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.columns import present_double
from framewise.operators import advice, charts, duplicates, fill_comparison, gaps, impute, outliers, profile, scale, series, trends
from framewise.sources.tables import read_table

MEASURES = ["temperature", "humidity", "pressure", "battery_pct"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width temperature bins with numpy's automatic bin count."""
    return charts.histogram(readings(spark, data_dir), "temperature")


def temperature_histogram_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the histogram, with an approximate IQR in the bin-width rule; counts stay exact."""
    return charts.histogram(readings(spark, data_dir), "temperature", exact=False)


def repeated_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose content (every column but row_no) repeats an earlier row: (row_no, first_row_no)."""
    dup = duplicates.first_occurrence(readings(spark, data_dir), None, "row_no")
    return dup.select("row_no", "first_row_no")


def device_time_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies after the first, once-only rows and the copies' share, by (device_id, read_at)."""
    return duplicates.duplicate_summary(readings(spark, data_dir), ["device_id", "read_at"])


def fill_methods_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps left, centre and spread of every measure after each fill method, worked out without filling."""
    return fill_comparison.compare_fills(readings(spark, data_dir), "row_no", MEASURES)


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of every measure and the slope of its straight line over all readings."""
    return trends.daily_trend(readings(spark, data_dir), "read_at", MEASURES)


def drop_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of missing values of each measure, to tell long drop-outs from single gaps."""
    return gaps.missing_runs(readings(spark, data_dir), "row_no", MEASURES)


def hourly_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of every measure for each device, without holes, gaps carried forward."""
    return series.hourly_series(readings(spark, data_dir), "device_id", "read_at", MEASURES)


def median_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the four measures filled with each column's exact median."""
    return impute.impute_median(readings(spark, data_dir), MEASURES)


def approx_median_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the four measures filled with an approximate median (one bounded pass)."""
    return impute.impute_median(readings(spark, data_dir), MEASURES, exact=False)


def constant_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap filled with 0 (numbers) or 'MISSING' (text); timestamps keep their gaps."""
    return impute.impute_constant(readings(spark, data_dir))


def forward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap filled from the nearest earlier row of the file."""
    return impute.impute_ffill(readings(spark, data_dir), "row_no")


def backward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap filled from the nearest later row of the file."""
    return impute.impute_bfill(readings(spark, data_dir), "row_no")


def pressure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure readings outside the interquartile fences."""
    return outliers.detect_outliers(readings(spark, data_dir), "pressure", "iqr", row_id="row_no")


def minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, humidity and pressure rescaled to [0, 1], keyed by row_no."""
    cols = ["temperature", "humidity", "pressure"]
    return scale.scale_minmax(readings(spark, data_dir).select("row_no", *cols), cols)


def minmax_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of temperature and humidity before and after min-max scaling."""
    return scaling_comparison(readings(spark, data_dir), ["temperature", "humidity"], "minmax")


def scaling_comparison(df: DataFrame, columns: list[str], method: str) -> DataFrame:
    """(column_name, stage, bin, bin_lo, bin_hi, n) before and after scaling."""
    scaled = scale.scale(df.select(*columns), method, columns)
    before = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit("before").alias("stage"), present_double(df, c).alias("v")) for c in columns])))
    after = scaled.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit("after").alias("stage"), F.col(c).alias("v")) for c in columns])))
    long = before.unionByName(after).where(F.col("v").isNotNull())
    return charts.histogram_by(long, ["column_name", "stage"], "v", few_groups=True)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of every column."""
    return profile.missing_report(readings(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and std of each numeric column, 2 decimals."""
    return profile.numeric_profile(readings(spark, data_dir))


def fill_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advised fill method per column with gaps, with the figures behind it."""
    return advice.imputation_advice(readings(spark, data_dir))


def advised_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap filled by its column's advised method."""
    measures = ["temperature", "humidity", "pressure", "battery_pct"]
    return advice.impute_by_advice(readings(spark, data_dir), as_double=measures)


# Reference SQL (DuckDB, view ``readings``), used by the tests.  NaN is folded into NULL.

TEMPERATURE_HISTOGRAM_SQL = """
WITH p AS (SELECT temperature AS x FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p),
k AS (
  SELECT *,
    CASE WHEN hi = lo THEN 1 ELSE greatest(1, ceil((hi - lo) / least(
      greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / (2 * sqrt(n))), (hi - lo) / (log2(n) + 1))))::BIGINT END AS k,
    CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a,
    CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
  FROM s WHERE n > 0),
bins AS (SELECT unnest(range(0, k)) AS bin, a, b, k FROM k),
edges AS (SELECT bin, a + bin * ((b - a) / k) AS bin_lo,
            CASE WHEN bin + 1 >= k THEN b ELSE a + (bin + 1) * ((b - a) / k) END AS bin_hi, bin + 1 = k AS last FROM bins)
SELECT bin::INTEGER AS bin, bin_lo, bin_hi,
  (SELECT count(*) FROM p WHERE x >= bin_lo AND (x < bin_hi OR (last AND x <= bin_hi)))::BIGINT AS n
FROM edges
"""

REPEATED_CONTENT_SQL = """
SELECT row_no, first_row_no FROM (
  SELECT row_no, min(row_no) OVER (PARTITION BY device_id, read_at, temperature, humidity, pressure, battery_pct,
    status, firmware) AS first_row_no
  FROM readings)
WHERE row_no <> first_row_no
"""

DEVICE_TIME_DUPLICATE_SUMMARY_SQL = """
WITH c AS (SELECT count(*) AS n FROM readings GROUP BY device_id, read_at)
SELECT ['device_id', 'read_at'] AS columns_checked, sum(n - 1)::BIGINT AS total_duplicates,
  count_if(n = 1)::BIGINT AS unique_rows,
  round_even(100.0 * sum(n - 1) / (sum(n - 1) + count_if(n = 1)), 1) AS pct_duplicates
FROM c
"""

MEDIAN_FILLED_SQL = """
WITH p AS (
  SELECT row_no, device_id, read_at,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    battery_pct::DOUBLE AS battery_pct, status, firmware
  FROM readings),
s AS (SELECT median(temperature) AS t, median(humidity) AS h, median(pressure) AS pr, median(battery_pct) AS b FROM p)
SELECT row_no, device_id, read_at, coalesce(temperature, t) AS temperature, coalesce(humidity, h) AS humidity,
  coalesce(pressure, pr) AS pressure, coalesce(battery_pct, b) AS battery_pct, status, firmware
FROM p, s
"""

CONSTANT_FILLED_SQL = """
SELECT row_no, device_id, read_at,
  CASE WHEN temperature IS NULL OR isnan(temperature) THEN 0 ELSE temperature END AS temperature,
  CASE WHEN humidity IS NULL OR isnan(humidity) THEN 0 ELSE humidity END AS humidity,
  CASE WHEN pressure IS NULL OR isnan(pressure) THEN 0 ELSE pressure END AS pressure,
  coalesce(battery_pct, 0) AS battery_pct, coalesce(status, 'MISSING') AS status,
  coalesce(firmware, 'MISSING') AS firmware
FROM readings
"""

_FOLDED_READINGS = """
  SELECT row_no, device_id, read_at,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    battery_pct, status, firmware
  FROM readings
"""

FORWARD_FILLED_SQL = f"""
WITH p AS ({_FOLDED_READINGS})
SELECT row_no, last_value(device_id IGNORE NULLS) OVER w AS device_id, last_value(read_at IGNORE NULLS) OVER w AS read_at,
  last_value(temperature IGNORE NULLS) OVER w AS temperature, last_value(humidity IGNORE NULLS) OVER w AS humidity,
  last_value(pressure IGNORE NULLS) OVER w AS pressure, last_value(battery_pct IGNORE NULLS) OVER w AS battery_pct,
  last_value(status IGNORE NULLS) OVER w AS status, last_value(firmware IGNORE NULLS) OVER w AS firmware
FROM p WINDOW w AS (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BACKWARD_FILLED_SQL = f"""
WITH p AS ({_FOLDED_READINGS})
SELECT row_no, first_value(device_id IGNORE NULLS) OVER w AS device_id, first_value(read_at IGNORE NULLS) OVER w AS read_at,
  first_value(temperature IGNORE NULLS) OVER w AS temperature, first_value(humidity IGNORE NULLS) OVER w AS humidity,
  first_value(pressure IGNORE NULLS) OVER w AS pressure, first_value(battery_pct IGNORE NULLS) OVER w AS battery_pct,
  first_value(status IGNORE NULLS) OVER w AS status, first_value(firmware IGNORE NULLS) OVER w AS firmware
FROM p WINDOW w AS (ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

PRESSURE_OUTLIERS_SQL = """
WITH p AS (SELECT row_no, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS x FROM readings),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p)
SELECT row_no, x AS value, 'iqr' AS method FROM p, s
WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)
"""

MINMAX_SCALED_SQL = """
WITH p AS (
  SELECT row_no, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
  FROM readings),
s AS (SELECT min(temperature) AS a1, max(temperature) AS b1, min(humidity) AS a2, max(humidity) AS b2,
        min(pressure) AS a3, max(pressure) AS b3 FROM p)
SELECT row_no, CASE WHEN b1 > a1 THEN (temperature - a1) / (b1 - a1) END AS temperature,
  CASE WHEN b2 > a2 THEN (humidity - a2) / (b2 - a2) END AS humidity,
  CASE WHEN b3 > a3 THEN (pressure - a3) / (b3 - a3) END AS pressure
FROM p, s
"""

MISSING_VALUES_SQL = """
WITH m AS (
  SELECT count(*) AS n_rows, count_if(row_no IS NULL) AS row_no, count_if(device_id IS NULL) AS device_id,
    count_if(read_at IS NULL) AS read_at, count_if(temperature IS NULL OR isnan(temperature)) AS temperature,
    count_if(humidity IS NULL OR isnan(humidity)) AS humidity, count_if(pressure IS NULL OR isnan(pressure)) AS pressure,
    count_if(battery_pct IS NULL) AS battery_pct, count_if(status IS NULL) AS status,
    count_if(firmware IS NULL) AS firmware
  FROM readings)
SELECT column_name, n_missing::BIGINT AS n_missing, round_even(100.0 * n_missing / n_rows, 2) AS pct_missing
FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing)
"""

NUMERIC_SUMMARY_SQL = """
WITH v AS (
  SELECT 'row_no' AS column_name, row_no::DOUBLE AS x FROM readings UNION ALL
  SELECT 'device_id', device_id::DOUBLE FROM readings UNION ALL
  SELECT 'temperature', CASE WHEN isnan(temperature) THEN NULL ELSE temperature END FROM readings UNION ALL
  SELECT 'humidity', CASE WHEN isnan(humidity) THEN NULL ELSE humidity END FROM readings UNION ALL
  SELECT 'pressure', CASE WHEN isnan(pressure) THEN NULL ELSE pressure END FROM readings UNION ALL
  SELECT 'battery_pct', battery_pct::DOUBLE FROM readings)
SELECT column_name, round_even(avg(x), 2) AS mean, round_even(median(x), 2) AS median,
  round_even(stddev_samp(x), 2) AS std
FROM v GROUP BY column_name
"""

DROP_OUTS_SQL = """
WITH placed AS (SELECT *, row_number() OVER (ORDER BY row_no) AS place FROM readings),
gaps AS (
  SELECT 'temperature' AS column_name, row_no, place FROM placed WHERE temperature IS NULL OR isnan(temperature)
  UNION ALL SELECT 'humidity', row_no, place FROM placed WHERE humidity IS NULL OR isnan(humidity)
  UNION ALL SELECT 'pressure', row_no, place FROM placed WHERE pressure IS NULL OR isnan(pressure)
  UNION ALL SELECT 'battery_pct', row_no, place FROM placed WHERE battery_pct IS NULL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY column_name ORDER BY place) AS run FROM gaps)
SELECT column_name, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS n
FROM runs GROUP BY column_name, run
"""

HOURLY_BY_DEVICE_SQL = """
WITH present AS (
  SELECT device_id, date_trunc('hour', read_at) AS hour, battery_pct,
    CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
    CASE WHEN NOT isnan(pressure) THEN pressure END AS pressure
  FROM readings WHERE read_at IS NOT NULL),
means AS (
  SELECT device_id, hour, count(*) AS n, avg(temperature) AS temperature, avg(humidity) AS humidity,
    avg(pressure) AS pressure, avg(battery_pct) AS battery_pct
  FROM present GROUP BY ALL),
spans AS (SELECT device_id, min(hour) AS lo, max(hour) AS hi FROM means GROUP BY device_id),
hours AS (SELECT device_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT device_id, hour, coalesce(n, 0) AS n,
  last_value(temperature IGNORE NULLS) OVER w AS temperature, last_value(humidity IGNORE NULLS) OVER w AS humidity,
  last_value(pressure IGNORE NULLS) OVER w AS pressure, last_value(battery_pct IGNORE NULLS) OVER w AS battery_pct
FROM hours LEFT JOIN means USING (device_id, hour)
WINDOW w AS (PARTITION BY device_id ORDER BY hour)
"""
