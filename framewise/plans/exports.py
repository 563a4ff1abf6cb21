"""Cleaning jobs on the ride export that end in a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.operators import duplicates, impute
from framewise.sources.sinks import read_csv_export, read_json_lines, write_csv, write_json_lines
from framewise.sources.tables import read_table, work_dir


def constant_filled_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill every gap with 0 or 'MISSING', export as CSV, return the export as read back."""
    out_dir = out_dir or work_dir(spark, "rides-filled-csv")
    df = read_table(spark, data_dir, "rides")
    filled = impute.impute_constant(df)
    path = write_csv(filled, f"{out_dir}/rides")
    return read_csv_export(spark, path, filled.schema)


def json_lines_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the rides as JSON Lines with NULL fields kept; return the export as read back."""
    out_dir = out_dir or work_dir(spark, "rides-jsonl")
    df = read_table(spark, data_dir, "rides")
    path = write_json_lines(df, f"{out_dir}/rides")
    return read_json_lines(spark, path, df.schema)


def deduplicated_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep rows whose content (all columns but row_no) occurs once; write them and the counts.

    Returns the written de-duplicated table.
    """
    out_dir = out_dir or work_dir(spark, "rides-dedup")
    df = read_table(spark, data_dir, "rides")
    duplicates.duplicate_summary(df, None, exclude=["row_no"]).write.parquet(f"{out_dir}/summary")
    kept = duplicates.drop_duplicated(df, None, keep="none", order_by="row_no")
    kept.write.parquet(f"{out_dir}/rides")
    return spark.read.parquet(f"{out_dir}/rides")


# Reference SQL (DuckDB, view ``rides``) for what each export reads back as.

CONSTANT_FILLED_SQL = """
SELECT row_no, ride_id, coalesce(driver_id, 0) AS driver_id,
  coalesce(pickup_zone, 'MISSING') AS pickup_zone, coalesce(dropoff_zone, 'MISSING') AS dropoff_zone,
  coalesce(vehicle_type, 'MISSING') AS vehicle_type, coalesce(payment_type, 'MISSING') AS payment_type,
  pickup_at, dropoff_at, coalesce(passengers, 0) AS passengers,
  CASE WHEN distance_km IS NULL OR isnan(distance_km) THEN 0 ELSE distance_km END AS distance_km,
  CASE WHEN fare IS NULL OR isnan(fare) THEN 0 ELSE fare END AS fare,
  CASE WHEN tip IS NULL OR isnan(tip) THEN 0 ELSE tip END AS tip,
  CASE WHEN surcharge IS NULL OR isnan(surcharge) THEN 0 ELSE surcharge END AS surcharge,
  CASE WHEN cancel_fee IS NULL OR isnan(cancel_fee) THEN 0 ELSE cancel_fee END AS cancel_fee,
  CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE rating END AS rating,
  is_shared, coalesce(notes, 'MISSING') AS notes
FROM rides
"""

JSON_LINES_EXPORT_SQL = "SELECT * FROM rides"

DEDUPLICATED_EXPORT_SQL = """
SELECT * EXCLUDE (copies) FROM (
  SELECT *, count(*) OVER (PARTITION BY ride_id, driver_id, pickup_zone, dropoff_zone, vehicle_type, payment_type,
    pickup_at, dropoff_at, passengers, distance_km, fare, tip, surcharge, cancel_fee, rating, is_shared, notes) AS copies
  FROM rides)
WHERE copies = 1
"""
