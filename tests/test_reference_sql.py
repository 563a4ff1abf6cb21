"""Every job with reference SQL matches DuckDB on the sf0.01 tables."""

import pytest

from framewise.plans import exports, readings, rides, survey
from tests.reference import assert_same_rows, duckdb_for

CASES = [
    (rides.numeric_view, rides.NUMERIC_VIEW_SQL),
    (rides.overview, rides.OVERVIEW_SQL),
    (rides.fill_diagnostics, rides.FILL_DIAGNOSTICS_SQL),
    (rides.insight_statistics, rides.INSIGHT_STATISTICS_SQL),
    (rides.columns_with_gaps, rides.COLUMNS_WITH_GAPS_SQL),
    (rides.text_profile, rides.TEXT_PROFILE_SQL),
    (rides.numeric_description, rides.NUMERIC_DESCRIPTION_SQL),
    (rides.payment_shares, rides.PAYMENT_SHARES_SQL),
    (rides.measure_correlations, rides.MEASURE_CORRELATIONS_SQL),
    (rides.repeated_trips, rides.REPEATED_TRIPS_SQL),
    (rides.shared_values_by_column, rides.SHARED_VALUES_SQL),
    (rides.first_rows, rides.FIRST_ROWS_SQL),
    (rides.distance_outliers, rides.DISTANCE_OUTLIERS_SQL),
    (rides.distance_outlier_flags, rides.DISTANCE_OUTLIER_FLAGS_SQL),
    (rides.measure_outlier_summary, rides.MEASURE_OUTLIER_SUMMARY_SQL),
    (rides.money_distance_zscores, rides.MONEY_DISTANCE_ZSCORES_SQL),
    (rides.measure_boxes, rides.MEASURE_BOXES_SQL),
    (rides.fare_boxes_by_zone, rides.FARE_BOXES_BY_ZONE_SQL),
    (rides.distance_fare_points, rides.DISTANCE_FARE_POINTS_SQL),
    (rides.fare_by_vehicle_bars, rides.FARE_BY_VEHICLE_BARS_SQL),
    (rides.fare_by_passengers_bars, rides.FARE_BY_PASSENGERS_BARS_SQL),
    (rides.distance_fare_chart_context, rides.DISTANCE_FARE_CHART_CONTEXT_SQL),
    (rides.fare_outlier_analysis, rides.FARE_OUTLIER_ANALYSIS_SQL),
    (exports.constant_filled_csv, exports.CONSTANT_FILLED_SQL),
    (exports.json_lines_export, exports.JSON_LINES_EXPORT_SQL),
    (exports.deduplicated_export, exports.DEDUPLICATED_EXPORT_SQL),
    (readings.temperature_histogram, readings.TEMPERATURE_HISTOGRAM_SQL),
    (readings.repeated_content, readings.REPEATED_CONTENT_SQL),
    (readings.device_time_duplicate_summary, readings.DEVICE_TIME_DUPLICATE_SUMMARY_SQL),
    (readings.median_filled, readings.MEDIAN_FILLED_SQL),
    (readings.constant_filled, readings.CONSTANT_FILLED_SQL),
    (readings.forward_filled, readings.FORWARD_FILLED_SQL),
    (readings.backward_filled, readings.BACKWARD_FILLED_SQL),
    (readings.pressure_outliers, readings.PRESSURE_OUTLIERS_SQL),
    (readings.minmax_scaled, readings.MINMAX_SCALED_SQL),
    (readings.missing_values, readings.MISSING_VALUES_SQL),
    (readings.numeric_summary, readings.NUMERIC_SUMMARY_SQL),
    (survey.satisfaction_by_age, survey.SATISFACTION_BY_AGE_SQL),
    (survey.income_by_household_per_plan, survey.INCOME_BY_HOUSEHOLD_PER_PLAN_SQL),
    (survey.satisfaction_bars_by_channel_plan, survey.SATISFACTION_BARS_SQL),
    (survey.satisfaction_normal_ci, survey.SATISFACTION_NORMAL_CI_SQL),
    (survey.income_density_by_plan, survey.INCOME_DENSITY_SQL),
    (survey.single_submissions, survey.SINGLE_SUBMISSIONS_SQL),
    (survey.first_submissions, survey.FIRST_SUBMISSIONS_SQL),
    (survey.with_income, survey.WITH_INCOME_SQL),
    (survey.mean_filled, survey.MEAN_FILLED_SQL),
    (survey.mode_filled, survey.MODE_FILLED_SQL),
    (survey.top_values, survey.TOP_VALUES_SQL),
    (survey.zscores_with_comparison, survey.ZSCORES_SQL),
    (survey.income_outlier_flags, survey.INCOME_OUTLIER_FLAGS_SQL),
    (survey.robust_scaled, survey.ROBUST_SCALED_SQL),
    (survey.text_description, survey.TEXT_DESCRIPTION_SQL),
    (survey.chosen_column_profile, survey.CHOSEN_COLUMN_PROFILE_SQL),
    (survey.age_income_correlation, survey.AGE_INCOME_CORRELATION_SQL),
    (survey.csv_export, survey.CSV_EXPORT_SQL),
    (survey.analysis_report, survey.ANALYSIS_REPORT_SQL),
    (readings.drop_outs, readings.DROP_OUTS_SQL),
    (readings.hourly_by_device, readings.HOURLY_BY_DEVICE_SQL),
    (rides.trip_corrections, rides.TRIP_CORRECTIONS_SQL),
    (rides.one_spelling_per_label, rides.ONE_SPELLING_PER_LABEL_SQL),
    (survey.related_answers, survey.RELATED_ANSWERS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_for(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same_rows(job(spark, sf001), con, sql)
