"""Plan properties: job counts independent of regions, checks before reading, partial aggregation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aircast.plans import features, forecast
from aircast.plans.refresh import refresh_features
from aircast.sources import tables
from aircast.sources.tables import MissingColumnsError
from tests.oracle import assert_same_rows, duckdb_frame


def _jobs(spark, group: str, action) -> int:
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_grouped_fit_jobs_do_not_grow_with_regions(spark, sf001):
    series = features.weather_series(tables.read_weather_daily(spark, sf001))
    grid = forecast.forecast_grid(tables.read_state_grid(spark, sf001))
    states = [r[0] for r in series.select("state_code").distinct().orderBy("state_code").collect()]
    few = grid.where(F.col("state_code").isin(states[:2]))
    many = grid.where(F.col("state_code").isin(states))
    n_few = _jobs(spark, "few", lambda: forecast.weather_forecast(series, few).collect())
    n_many = _jobs(spark, "many", lambda: forecast.weather_forecast(series, many).collect())
    assert len(states) > 2 and n_few == n_many


def test_missing_column_fails_before_reading(spark, scratch):
    df = spark.createDataFrame([("06", "2015-01-01")], "state_code string, date_local string")
    df.write.parquet(f"{scratch}/pollutant_daily.parquet")
    with pytest.raises(MissingColumnsError):
        tables.read_pollutant_daily(spark, scratch)


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    for df in (features.monthly_pollutant_stats(spark, sf001), features.monthly_weather_means(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_avg" in plan


def test_refresh_stopped_before_its_mark_recovers(spark, sf001, scratch):
    import shutil

    p = tables.read_pollutant_daily(spark, sf001)
    w = tables.read_weather_daily(spark, sf001)
    store = f"{scratch}/refresh"
    refresh_features(spark, p, w, store, "2015-06-30")
    refresh_features(spark, p, w, store, "2016-06-30")
    # A stop after the table commit but before any mark was written: with no
    # mark, the next run recomputes every month it sees, which must not double count.
    shutil.rmtree(f"{store}/_mark")
    out = refresh_features(spark, p, w, store, None)
    assert os.path.isdir(f"{store}/_mark")
    assert_same_rows(out, duckdb_frame(sf001, features.STATE_FEATURE_TABLES_SQL))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = tables.read_pollutant_daily(spark, sf001)
    w = tables.read_weather_daily(spark, sf001)
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        features.feature_rows(p, w).explain("formatted")
    plan = text.getvalue()
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    for line in pushed:
        assert "GreaterThanOrEqual(date_local,2013-01-01)" in line and "LessThanOrEqual(date_local,2017-12-31)" in line
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert len(schemas) == 2
    for line in schemas:
        assert "address" not in line and "local_site_name" not in line and "method_name" not in line


def test_exact_reports_run_without_python(spark, sf001):
    from aircast.plans import observed, quality

    for job in (features.monthly_pollutant_stats, observed.state_monthly_observed_aqi,
                observed.county_daily_observed_aqi, quality.duplicate_readings_report, quality.monitor_coverage):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
