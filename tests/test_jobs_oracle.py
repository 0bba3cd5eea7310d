"""Every job with a SQL statement of its result, compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from aircast.plans import exports, features, ingest, observed, quality, refresh
from aircast.streaming import jobs as streaming
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (features.state_feature_tables, features.STATE_FEATURE_TABLES_SQL),
    (features.county_feature_tables, features.COUNTY_FEATURE_TABLES_SQL),
    (features.monthly_pollutant_stats, features.MONTHLY_POLLUTANT_STATS_SQL),
    (features.monthly_weather_means, features.MONTHLY_WEATHER_MEANS_SQL),
    (features.county_monthly_weather_means, features.COUNTY_MONTHLY_WEATHER_MEANS_SQL),
    (features.regions_with_history, features.REGIONS_WITH_HISTORY_SQL),
    (features.county_regions_with_history, features.COUNTY_REGIONS_WITH_HISTORY_SQL),
    (features.incomplete_weather_months, features.INCOMPLETE_WEATHER_MONTHS_SQL),
    (features.training_window, features.TRAINING_WINDOW_SQL),
    (features.calendar_month_baseline, features.CALENDAR_MONTH_BASELINE_SQL),
    (features.consecutive_year_temperature_change, features.CONSECUTIVE_YEAR_TEMPERATURE_CHANGE_SQL),
    (features.generate_forecast_grid, features.GENERATE_FORECAST_GRID_SQL),
    (features.grid_regions_without_history, features.GRID_REGIONS_WITHOUT_HISTORY_SQL),
    (features.load_forecast_grid, features.LOAD_FORECAST_GRID_SQL),
    (features.load_county_grid, features.LOAD_COUNTY_GRID_SQL),
    (observed.reading_aqi_subindex, observed.READING_AQI_SUBINDEX_SQL),
    (observed.state_monthly_observed_aqi, observed.STATE_MONTHLY_OBSERVED_AQI_SQL),
    (observed.county_monthly_observed_aqi, observed.COUNTY_MONTHLY_OBSERVED_AQI_SQL),
    (observed.county_daily_observed_aqi, observed.COUNTY_DAILY_OBSERVED_AQI_SQL),
    (observed.reported_vs_computed_aqi, observed.REPORTED_VS_COMPUTED_AQI_SQL),
    (observed.unhealthy_days, observed.UNHEALTHY_DAYS_SQL),
    (observed.county_unhealthy_days, observed.COUNTY_UNHEALTHY_DAYS_SQL),
    (observed.monthly_reported_aqi, observed.MONTHLY_REPORTED_AQI_SQL),
    (quality.duplicate_readings_report, quality.DUPLICATE_READINGS_REPORT_SQL),
    (quality.monitor_coverage, quality.MONITOR_COVERAGE_SQL),
    (quality.county_monitor_coverage, quality.COUNTY_MONITOR_COVERAGE_SQL),
    (quality.weather_unit_conflicts, quality.WEATHER_UNIT_CONFLICTS_SQL),
    (quality.restated_feature_rows, quality.RESTATED_FEATURE_ROWS_SQL),
    (ingest.ingest_pollutant_readings, ingest.INGEST_POLLUTANT_READINGS_SQL),
    (ingest.ingest_weather_readings, ingest.INGEST_WEATHER_READINGS_SQL),
    (ingest.rejected_readings, ingest.REJECTED_READINGS_SQL),
    (ingest.latest_readings, ingest.LATEST_READINGS_SQL),
    (ingest.comparable_weather_readings, ingest.COMPARABLE_WEATHER_READINGS_SQL),
    (exports.export_feature_csv, features.STATE_FEATURE_TABLES_SQL),
    (exports.stage_table_roundtrip, features.STATE_FEATURE_TABLES_SQL),
    (refresh.incremental_feature_refresh, features.STATE_FEATURE_TABLES_SQL),
    (streaming.streaming_monthly_pollutant_stats, features.MONTHLY_POLLUTANT_STATS_SQL),
    (streaming.streaming_weather_means, features.MONTHLY_WEATHER_MEANS_SQL),
    (streaming.streaming_daily_county_aqi, observed.COUNTY_DAILY_OBSERVED_AQI_SQL),
    (streaming.streaming_latest_readings, ingest.LATEST_READINGS_SQL),
    (streaming.streaming_feature_refresh, features.STATE_FEATURE_TABLES_SQL),
]

ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "state_feature_tables", "monthly_pollutant_stats", "state_monthly_observed_aqi", "county_daily_observed_aqi",
    "duplicate_readings_report", "latest_readings", "comparable_weather_readings", "rejected_readings", "load_forecast_grid", "load_county_grid",
    "reported_vs_computed_aqi", "training_window", "incremental_feature_refresh", "streaming_feature_refresh",
}]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_frame(sf001, sql))


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duckdb_frame(odd, sql))
