"""Jobs on the ride-hailing trip export (table ``rides``, file order = row_no)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import advice, charts, correlation, duplicates, labels, learned_fill, outliers, profile, report, scale, versions
from framewise.operators.approx import busiest_values, describe_numeric_approx, distinct_estimates
from framewise.sources.sinks import write_csv
from framewise.sources.tables import read_table, work_dir

MEASURES = ["distance_km", "fare", "tip"]
CORRELATED = ["passengers", "distance_km", "fare", "tip", "surcharge", "rating"]
LABELS = ["pickup_zone", "dropoff_zone", "vehicle_type", "payment_type"]
FARE_CLUES = ["distance_km", "passengers", "tip", "surcharge", "cancel_fee", "rating", "is_shared", *LABELS]
TEXT_AND_KEYS = ["driver_id", "pickup_zone", "dropoff_zone", "vehicle_type", "payment_type", "notes"]


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def numeric_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the numeric columns, the view every numeric operator starts from."""
    return profile.select_by_kind(rides(spark, data_dir), "numeric")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and distinct column types."""
    return profile.table_overview(rides(spark, data_dir))


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each repeated trip changed from its version before; nothing where it is a plain copy."""
    return versions.version_changes(rides(spark, data_dir), ["ride_id"], "row_no")


def one_spelling_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones, vehicle and payment types, each label in its most frequent spelling."""
    return labels.harmonized(rides(spark, data_dir).select("row_no", *LABELS), LABELS)


def fares_estimated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing fares filled with an estimate learned from the trip's other columns.

    ``out_dir``/error holds the estimate's error on trips kept out of the learning.
    """
    out_dir = out_dir or work_dir(spark, "estimated-fares")
    minutes = (F.col("dropoff_at") - F.col("pickup_at")).cast("interval second").cast("decimal(20,6)").cast("double") / 60
    trips = rides(spark, data_dir).withColumns({"minutes": minutes, "hour": F.hour("pickup_at").cast("string")})
    filled = learned_fill.fill_learned(trips, "fare", ["minutes", "hour", *FARE_CLUES])
    write_csv(filled.error, f"{out_dir}/error")
    return filled.rows.select("row_no", "fare", "estimate", "filled")


def columns_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share for the columns that have gaps."""
    return profile.missing_report(rides(spark, data_dir), only_missing=True)


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values and most common value of each text column."""
    return profile.categorical_profile(rides(spark, data_dir))


def numeric_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of every numeric column."""
    return profile.describe_numeric(rides(spark, data_dir))


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each payment type (exact text), the pie chart's data."""
    return profile.value_shares(rides(spark, data_dir), "payment_type")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the trip measures, the heatmap's data."""
    return correlation.correlation_matrix(rides(spark, data_dir), CORRELATED)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row repeating an earlier row's ride_id: (row_no, ride_id)."""
    dup = duplicates.duplicate_rows(rides(spark, data_dir), ["ride_id"], "row_no")
    return dup.select("row_no", "ride_id")


def shared_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column alone, the rows whose value another row shares."""
    return duplicates.duplicates_by_column(rides(spark, data_dir), ["ride_id", "driver_id", "pickup_zone", "notes"])


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows in file order."""
    return profile.preview(rides(spark, data_dir), "row_no", 5)


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose distance lies more than 3 standard deviations from the mean."""
    return outliers.detect_outliers(rides(spark, data_dir), "distance_km", "zscore", row_id="row_no")


def distance_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip flagged as a distance z-score outlier or not, with its fare carried along."""
    return outliers.outlier_flags(rides(spark, data_dir), "distance_km", "zscore", row_id="row_no", y="fare")


def measure_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds and outlier counts of the trip measures under both methods."""
    return outliers.outlier_summary(rides(spark, data_dir), MEASURES)


def money_distance_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """distance_km, fare, tip and surcharge as z-scores, keyed by row_no."""
    cols = ["distance_km", "fare", "tip", "surcharge"]
    return scale.scale_zscore(rides(spark, data_dir).select("row_no", *cols), cols)


def measure_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of distance, fare and tip."""
    return charts.box_stats(rides(spark, data_dir), MEASURES)


def fare_boxes_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of fares per pickup zone."""
    out = charts.box_stats(rides(spark, data_dir), ["fare"], group="pickup_zone")
    return out.drop("column_name")


def distance_fare_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete (distance, fare, vehicle type) point of the scatter chart."""
    return charts.scatter_points(rides(spark, data_dir), "distance_km", "fare", "vehicle_type", row_id="row_no")


def fare_by_vehicle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per vehicle type, in first-seen order."""
    return charts.bar_stats(rides(spark, data_dir), "vehicle_type", "fare", order_by="row_no")


def fare_by_passengers_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per passenger count, in ascending order of the count."""
    return charts.bar_stats(rides(spark, data_dir), "passengers", "fare", order_by="row_no")


def fare_by_vehicle_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap interval of the mean fare per vehicle type (1,000 resamples)."""
    return charts.mean_bootstrap_ci(rides(spark, data_dir), "vehicle_type", "fare")


def fill_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, gaps, distinct count, skewness and outlier presence of each column with gaps."""
    return advice.imputation_diagnostics(rides(spark, data_dir))


def insight_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the automatic insights on the ride export."""
    return report.insight_statistics(rides(spark, data_dir))


def distance_fare_chart_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, spread, variety and gaps of distance and fare, with their correlation."""
    df = rides(spark, data_dir)
    prof = profile.column_profile(df, ["distance_km", "fare"])
    r = correlation.pair_correlation(df, "distance_km", "fare").select("r")
    return prof.crossJoin(r)


def fare_outlier_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fares outside the interquartile fences, with the fences, count and per-row flags written.

    The per-row flags are computed once and written; the summary (fences and
    outlier count) and the returned outlier rows are read from that table.
    """
    out_dir = out_dir or work_dir(spark, "fare-outliers")
    df = rides(spark, data_dir)
    bounds = outliers.outlier_bounds(df, ["fare"], "iqr").select("lower_bound", "upper_bound")
    flags = outliers.outlier_flags(df, "fare", "iqr", row_id="row_no")
    flags.write.parquet(f"{out_dir}/flags")
    written = spark.read.parquet(f"{out_dir}/flags")
    summary = bounds.crossJoin(written.agg(F.count_if("is_outlier").alias("n_outliers")))
    summary.write.parquet(f"{out_dir}/summary")
    return written.where("is_outlier").select("row_no", "value", F.lit("iqr").alias("method"))


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts, means and extremes with approximate quartiles, in one pass."""
    return describe_numeric_approx(rides(spark, data_dir), MEASURES)


def distinct_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of the text columns and the driver key."""
    return distinct_estimates(rides(spark, data_dir), TEXT_AND_KEYS)


def fare_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare outliers by the interquartile rule with estimated quartiles."""
    return outliers.detect_outliers(rides(spark, data_dir), "fare", "iqr", row_id="row_no", exact=False)


def busiest_pickup_zones_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones with estimated trip counts."""
    return busiest_values(rides(spark, data_dir), "pickup_zone", k=5)


# Reference SQL (DuckDB, over the table registered as the view ``rides``), used by
# the tests to check the jobs above on real data.  NaN is folded into NULL first.

NUMERIC_VIEW_SQL = """
SELECT row_no, ride_id, driver_id, passengers, distance_km, fare, tip, surcharge, cancel_fee, rating
FROM rides
"""

COLUMNS_WITH_GAPS_SQL = """
WITH m AS (
  SELECT count(*) AS n_rows,
    count_if(row_no IS NULL) AS row_no, count_if(ride_id IS NULL) AS ride_id,
    count_if(driver_id IS NULL) AS driver_id, count_if(pickup_zone IS NULL) AS pickup_zone,
    count_if(dropoff_zone IS NULL) AS dropoff_zone, count_if(vehicle_type IS NULL) AS vehicle_type,
    count_if(payment_type IS NULL) AS payment_type, count_if(pickup_at IS NULL) AS pickup_at,
    count_if(dropoff_at IS NULL) AS dropoff_at, count_if(passengers IS NULL) AS passengers,
    count_if(distance_km IS NULL OR isnan(distance_km)) AS distance_km,
    count_if(fare IS NULL OR isnan(fare)) AS fare, count_if(tip IS NULL OR isnan(tip)) AS tip,
    count_if(surcharge IS NULL OR isnan(surcharge)) AS surcharge,
    count_if(cancel_fee IS NULL OR isnan(cancel_fee)) AS cancel_fee,
    count_if(rating IS NULL OR isnan(rating)) AS rating,
    count_if(is_shared IS NULL) AS is_shared, count_if(notes IS NULL) AS notes
  FROM rides)
SELECT column_name, n_missing::BIGINT AS n_missing, round_even(100.0 * n_missing / n_rows, 2) AS pct_missing
FROM (UNPIVOT m ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing)
WHERE n_missing > 0
"""

TEXT_PROFILE_SQL = """
WITH v AS (
  SELECT 'pickup_zone' AS column_name, pickup_zone AS value FROM rides UNION ALL
  SELECT 'dropoff_zone', dropoff_zone FROM rides UNION ALL
  SELECT 'vehicle_type', vehicle_type FROM rides UNION ALL
  SELECT 'payment_type', payment_type FROM rides UNION ALL
  SELECT 'notes', notes FROM rides),
f AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM f),
c AS (SELECT * FROM (VALUES ('pickup_zone'), ('dropoff_zone'), ('vehicle_type'), ('payment_type'), ('notes')) t(column_name))
SELECT c.column_name, coalesce(u.n_unique, 0)::BIGINT AS n_unique, t.value AS top
FROM c
LEFT JOIN (SELECT column_name, count(*) AS n_unique FROM f GROUP BY column_name) u USING (column_name)
LEFT JOIN (SELECT column_name, value FROM r WHERE rk = 1) t USING (column_name)
"""

NUMERIC_DESCRIPTION_SQL = """
WITH v AS (
  SELECT 'row_no' AS column_name, row_no::DOUBLE AS x FROM rides UNION ALL
  SELECT 'ride_id', ride_id::DOUBLE FROM rides UNION ALL
  SELECT 'driver_id', driver_id::DOUBLE FROM rides UNION ALL
  SELECT 'passengers', passengers::DOUBLE FROM rides UNION ALL
  SELECT 'distance_km', CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END FROM rides UNION ALL
  SELECT 'fare', CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM rides UNION ALL
  SELECT 'tip', CASE WHEN isnan(tip) THEN NULL ELSE tip END FROM rides UNION ALL
  SELECT 'surcharge', CASE WHEN isnan(surcharge) THEN NULL ELSE surcharge END FROM rides UNION ALL
  SELECT 'cancel_fee', CASE WHEN isnan(cancel_fee) THEN NULL ELSE cancel_fee END FROM rides UNION ALL
  SELECT 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM rides)
SELECT column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
"""

PAYMENT_SHARES_SQL = """
SELECT payment_type AS value, count(*)::BIGINT AS n,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM rides WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

MEASURE_CORRELATIONS_SQL = """
WITH p AS (
  SELECT row_no, passengers::DOUBLE AS passengers,
    CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
    CASE WHEN isnan(tip) THEN NULL ELSE tip END AS tip,
    CASE WHEN isnan(surcharge) THEN NULL ELSE surcharge END AS surcharge,
    CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
  FROM rides),
l AS (UNPIVOT p ON passengers, distance_km, fare, tip, surcharge, rating INTO NAME col VALUE v),
names AS (SELECT * FROM (VALUES ('passengers'), ('distance_km'), ('fare'), ('tip'), ('surcharge'), ('rating')) t(col)),
pairs AS (
  SELECT a.col AS column_x, b.col AS column_y, count(*) AS n, regr_sxx(b.v, a.v) AS sxx,
    regr_syy(b.v, a.v) AS syy, corr(a.v, b.v) AS r
  FROM l a JOIN l b USING (row_no) GROUP BY ALL)
SELECT x.col AS column_x, y.col AS column_y, coalesce(p.n, 0)::BIGINT AS n,
  CASE WHEN p.n >= 2 AND p.sxx > 0 AND p.syy > 0
       THEN CASE WHEN x.col = y.col THEN 1.0 ELSE greatest(-1.0, least(1.0, p.r)) END END AS r
FROM names x CROSS JOIN names y
LEFT JOIN pairs p ON p.column_x = x.col AND p.column_y = y.col
"""

REPEATED_TRIPS_SQL = """
SELECT row_no, ride_id
FROM (SELECT row_no, ride_id, min(row_no) OVER (PARTITION BY ride_id) AS first_row FROM rides)
WHERE row_no <> first_row
"""

SHARED_VALUES_SQL = """
WITH v AS (
  SELECT 'ride_id' AS column_name, ride_id::VARCHAR AS value FROM rides UNION ALL
  SELECT 'driver_id', driver_id::VARCHAR FROM rides UNION ALL
  SELECT 'pickup_zone', pickup_zone FROM rides UNION ALL
  SELECT 'notes', notes FROM rides),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS n_duplicated
FROM c GROUP BY column_name
"""

FIRST_ROWS_SQL = "SELECT * FROM rides ORDER BY row_no LIMIT 5"

DISTANCE_OUTLIERS_SQL = """
WITH p AS (SELECT row_no, CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS x FROM rides),
s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM p)
SELECT row_no, x AS value, 'zscore' AS method FROM p, s WHERE sd > 0 AND abs((x - m) / sd) > 3
"""

DISTANCE_OUTLIER_FLAGS_SQL = """
WITH p AS (
  SELECT row_no, CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS x,
    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS y
  FROM rides),
s AS (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM p)
SELECT row_no, x AS value, y, coalesce(sd > 0 AND abs((x - m) / sd) > 3, false) AS is_outlier FROM p, s
"""

MEASURE_OUTLIER_SUMMARY_SQL = """
WITH v AS (
  SELECT 'distance_km' AS column_name, CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS x FROM rides UNION ALL
  SELECT 'fare', CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM rides UNION ALL
  SELECT 'tip', CASE WHEN isnan(tip) THEN NULL ELSE tip END FROM rides),
s AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, avg(x) AS m,
        stddev_samp(x) AS sd FROM v GROUP BY column_name),
b AS (
  SELECT column_name, 'iqr' AS method, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
    true AS usable FROM s
  UNION ALL
  SELECT column_name, 'zscore', m - 3 * sd, m + 3 * sd, coalesce(sd, 0) > 0 FROM s)
SELECT b.column_name, b.method, b.lower_bound, b.upper_bound,
  (SELECT count(*) FROM v WHERE v.column_name = b.column_name AND b.usable
     AND (v.x < b.lower_bound OR v.x > b.upper_bound))::BIGINT AS n_outliers
FROM b
"""

MONEY_DISTANCE_ZSCORES_SQL = """
WITH p AS (
  SELECT row_no,
    CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS distance_km,
    CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare,
    CASE WHEN isnan(tip) THEN NULL ELSE tip END AS tip,
    CASE WHEN isnan(surcharge) THEN NULL ELSE surcharge END AS surcharge
  FROM rides),
s AS (
  SELECT avg(distance_km) AS a1, stddev_samp(distance_km) AS b1, avg(fare) AS a2, stddev_samp(fare) AS b2,
    avg(tip) AS a3, stddev_samp(tip) AS b3, avg(surcharge) AS a4, stddev_samp(surcharge) AS b4
  FROM p)
SELECT row_no,
  CASE WHEN b1 > 0 THEN (distance_km - a1) / b1 END AS distance_km,
  CASE WHEN b2 > 0 THEN (fare - a2) / b2 END AS fare,
  CASE WHEN b3 > 0 THEN (tip - a3) / b3 END AS tip,
  CASE WHEN b4 > 0 THEN (surcharge - a4) / b4 END AS surcharge
FROM p, s
"""

MEASURE_BOXES_SQL = """
WITH v AS (
  SELECT 'distance_km' AS column_name, CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS x FROM rides UNION ALL
  SELECT 'fare', CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM rides UNION ALL
  SELECT 'tip', CASE WHEN isnan(tip) THEN NULL ELSE tip END FROM rides),
p AS (SELECT * FROM v WHERE x IS NOT NULL),
s AS (SELECT column_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM p GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM s)
SELECT f.column_name, f.n::BIGINT AS n, least(f.q1, min(CASE WHEN x >= lf THEN x END)) AS whisker_lo, f.q1, f.median, f.q3,
  greatest(f.q3, max(CASE WHEN x <= uf THEN x END)) AS whisker_hi, count_if(x < lf OR x > uf)::BIGINT AS n_fliers
FROM f JOIN p USING (column_name)
GROUP BY f.column_name, f.n, f.q1, f.median, f.q3
"""

FARE_BOXES_BY_ZONE_SQL = """
WITH p AS (SELECT pickup_zone, fare AS x FROM rides WHERE pickup_zone IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)),
s AS (SELECT pickup_zone, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM p GROUP BY pickup_zone),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM s)
SELECT f.pickup_zone, f.n::BIGINT AS n, least(f.q1, min(CASE WHEN x >= lf THEN x END)) AS whisker_lo, f.q1, f.median, f.q3,
  greatest(f.q3, max(CASE WHEN x <= uf THEN x END)) AS whisker_hi, count_if(x < lf OR x > uf)::BIGINT AS n_fliers
FROM f JOIN p USING (pickup_zone)
GROUP BY f.pickup_zone, f.n, f.q1, f.median, f.q3
"""

DISTANCE_FARE_POINTS_SQL = """
SELECT row_no, distance_km AS x, fare AS y, vehicle_type AS hue FROM rides
WHERE distance_km IS NOT NULL AND NOT isnan(distance_km) AND fare IS NOT NULL AND NOT isnan(fare)
  AND vehicle_type IS NOT NULL
"""

FARE_BY_VEHICLE_BARS_SQL = """
WITH k AS (SELECT vehicle_type AS x, fare AS y, row_no FROM rides
           WHERE vehicle_type IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)),
g AS (SELECT x, count(*) AS n, avg(y) AS mean, min(row_no) AS first_row FROM k GROUP BY x)
SELECT (row_number() OVER (ORDER BY first_row) - 1)::INTEGER AS position, x, n::BIGINT AS n, mean FROM g
"""

DISTANCE_FARE_CHART_CONTEXT_SQL = """
WITH p AS (SELECT CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END AS d,
                  CASE WHEN isnan(fare) THEN NULL ELSE fare END AS f FROM rides),
r AS (SELECT CASE WHEN regr_count(f, d) >= 2 AND regr_sxx(f, d) > 0 AND regr_syy(f, d) > 0
                  THEN greatest(-1.0, least(1.0, corr(d, f))) END AS r FROM p)
SELECT 'distance_km' AS column_name, 'double' AS dtype, avg(d) AS mean, median(d) AS median, stddev_samp(d) AS std,
  count(DISTINCT d)::BIGINT AS n_unique, count_if(d IS NULL)::BIGINT AS n_missing, (SELECT r FROM r) AS r FROM p
UNION ALL
SELECT 'fare', 'double', avg(f), median(f), stddev_samp(f), count(DISTINCT f)::BIGINT, count_if(f IS NULL)::BIGINT,
  (SELECT r FROM r) FROM p
"""

FARE_OUTLIER_ANALYSIS_SQL = """
WITH p AS (SELECT row_no, CASE WHEN isnan(fare) THEN NULL ELSE fare END AS x FROM rides),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p)
SELECT row_no, x AS value, 'iqr' AS method FROM p, s
WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)
"""


def fare_histograms_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare histogram of each vehicle type, bins chosen per type by the same automatic rule."""
    df = rides(spark, data_dir)
    kept = df.where(F.col("vehicle_type").isNotNull() & F.col("fare").isNotNull() & ~F.isnan("fare"))
    long = kept.select("vehicle_type", F.col("fare").alias("v"))
    return charts.histogram_by(long, ["vehicle_type"], "v")

OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, 18 AS n_columns,
  ['bigint', 'string', 'timestamp_ntz', 'int', 'double', 'boolean'] AS dtypes
FROM rides
"""

# (column, Spark type name, numeric) for every rides column, in schema order.
_RIDES_COLUMNS = [
    ("row_no", "bigint", True), ("ride_id", "bigint", True), ("driver_id", "bigint", True),
    ("pickup_zone", "string", False), ("dropoff_zone", "string", False), ("vehicle_type", "string", False),
    ("payment_type", "string", False), ("pickup_at", "timestamp_ntz", False), ("dropoff_at", "timestamp_ntz", False),
    ("passengers", "int", True), ("distance_km", "double", True), ("fare", "double", True), ("tip", "double", True),
    ("surcharge", "double", True), ("cancel_fee", "double", True), ("rating", "double", True),
    ("is_shared", "boolean", False), ("notes", "string", False),
]


def _diagnostics_select(name: str, dtype: str, numeric: bool) -> str:
    x = f"(CASE WHEN isnan({name}) THEN NULL ELSE {name} END)" if dtype == "double" else (f"{name}::DOUBLE" if numeric else name)
    if numeric:
        skew = f"CASE WHEN count({x}) < 3 THEN NULL WHEN var_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END"
        has = (f"CASE WHEN count({x}) = 0 THEN NULL WHEN coalesce(stddev_samp({x}), 0) = 0 THEN false "
               f"ELSE greatest(max({x}) - avg({x}), avg({x}) - min({x})) / stddev_samp({x}) > 3 END")
    else:
        skew, has = "NULL::DOUBLE", "NULL::BOOLEAN"
    return (
        f"SELECT '{name}' AS column_name, '{dtype}' AS dtype, count_if({x} IS NULL)::BIGINT AS n_missing, "
        f"round_even(100.0 * count_if({x} IS NULL) / count(*), 2) AS pct_missing, count(DISTINCT {x})::BIGINT AS n_unique, "
        f"{skew} AS skewness, {has} AS has_outliers FROM rides"
    )


FILL_DIAGNOSTICS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(_diagnostics_select(*c) for c in _RIDES_COLUMNS)
    + "\n) WHERE n_missing > 0"
)

_NUMERIC_VALUES = """
  SELECT 'row_no' AS column_name, row_no::DOUBLE AS x FROM rides UNION ALL
  SELECT 'ride_id', ride_id::DOUBLE FROM rides UNION ALL
  SELECT 'driver_id', driver_id::DOUBLE FROM rides UNION ALL
  SELECT 'passengers', passengers::DOUBLE FROM rides UNION ALL
  SELECT 'distance_km', CASE WHEN isnan(distance_km) THEN NULL ELSE distance_km END FROM rides UNION ALL
  SELECT 'fare', CASE WHEN isnan(fare) THEN NULL ELSE fare END FROM rides UNION ALL
  SELECT 'tip', CASE WHEN isnan(tip) THEN NULL ELSE tip END FROM rides UNION ALL
  SELECT 'surcharge', CASE WHEN isnan(surcharge) THEN NULL ELSE surcharge END FROM rides UNION ALL
  SELECT 'cancel_fee', CASE WHEN isnan(cancel_fee) THEN NULL ELSE cancel_fee END FROM rides UNION ALL
  SELECT 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM rides
"""

_TEXT_VALUES = """
  SELECT 'pickup_zone' AS column_name, pickup_zone AS value FROM rides UNION ALL
  SELECT 'dropoff_zone', dropoff_zone FROM rides UNION ALL
  SELECT 'vehicle_type', vehicle_type FROM rides UNION ALL
  SELECT 'payment_type', payment_type FROM rides UNION ALL
  SELECT 'notes', notes FROM rides
"""

INSIGHT_STATISTICS_SQL = f"""
WITH n AS (SELECT count(*) AS n_rows FROM rides),
gaps AS (SELECT column_name, n_missing FROM ({COLUMNS_WITH_GAPS_SQL})),
num AS (SELECT column_name, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std
        FROM ({_NUMERIC_VALUES}) GROUP BY column_name),
f AS (SELECT column_name, value, count(*) AS c FROM ({_TEXT_VALUES}) WHERE value IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT column_name FROM ({_TEXT_VALUES})),
cat AS (
  SELECT names.column_name, coalesce(u.n_unique, 0) AS n_unique, t.value AS top FROM names
  LEFT JOIN (SELECT column_name, count(*) AS n_unique FROM f GROUP BY column_name) u USING (column_name)
  LEFT JOIN (SELECT column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS rk FROM f) WHERE rk = 1) t
    USING (column_name))
SELECT 'overview' AS section, NULL::VARCHAR AS column_name, 'n_rows' AS metric, n_rows::DOUBLE AS value_num,
  NULL::VARCHAR AS value_text FROM n
UNION ALL SELECT 'overview', NULL, 'n_columns', 18.0, NULL
UNION ALL SELECT 'missing', column_name, 'n_missing', n_missing::DOUBLE, NULL FROM gaps
UNION ALL SELECT 'missing', column_name, 'pct_missing', round_even(100.0 * n_missing / n_rows, 2), NULL FROM gaps, n
UNION ALL SELECT 'numeric', column_name, 'mean', round_even(mean, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'median', round_even(median, 2), NULL FROM num
UNION ALL SELECT 'numeric', column_name, 'std', round_even(std, 2), NULL FROM num
UNION ALL SELECT 'categorical', column_name, 'n_unique', n_unique::DOUBLE, NULL FROM cat
UNION ALL SELECT 'categorical', column_name, 'top', NULL, top FROM cat
"""

FARE_BY_PASSENGERS_BARS_SQL = """
SELECT (row_number() OVER (ORDER BY passengers) - 1)::INTEGER AS position, passengers AS x, count(*) AS n, avg(fare) AS mean
FROM rides WHERE passengers IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) GROUP BY passengers
"""

_COMPARED = [
    "driver_id", "pickup_zone", "dropoff_zone", "vehicle_type", "payment_type", "pickup_at", "dropoff_at", "passengers",
    "distance_km", "fare", "tip", "surcharge", "cancel_fee", "rating", "is_shared", "notes",
]

TRIP_CORRECTIONS_SQL = f"""
WITH pairs AS (
  SELECT row_no, ride_id, lag(row_no) OVER w AS previous_row_no,
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END AS {c}" for c in _COMPARED)}
  FROM rides WINDOW w AS (PARTITION BY ride_id ORDER BY row_no))
SELECT row_no, ride_id, previous_row_no, list_filter([{", ".join(_COMPARED)}], lambda c: c IS NOT NULL) AS changed_columns
FROM pairs WHERE previous_row_no IS NOT NULL
"""

_USUAL_SPELLING = """
  (SELECT spelling, first_value(spelling) OVER (PARTITION BY label ORDER BY n DESC, spelling) AS usual FROM (
    SELECT {0} AS spelling, lower(trim(nfc_normalize({0}), ' ' || chr(9) || chr(10) || chr(13))) AS label, count(*) AS n
    FROM rides WHERE {0} IS NOT NULL GROUP BY ALL)) AS of_{0} ON of_{0}.spelling = rides.{0}"""

ONE_SPELLING_PER_LABEL_SQL = f"""
SELECT row_no, {", ".join(f"of_{c}.usual AS {c}" for c in LABELS)}
FROM rides {" ".join("LEFT JOIN" + _USUAL_SPELLING.format(c) for c in LABELS)}
"""
