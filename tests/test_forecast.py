"""Forecast jobs: row coverage against the grid and series, stability under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from aircast.plans import features, forecast
from aircast.plans.features import HISTORY_YEARS, weather_series
from aircast.sources import tables


def test_weather_forecast_covers_grid_rows_with_history(spark, sf0001):
    grid = forecast.forecast_grid(tables.read_state_grid(spark, sf0001))
    series = weather_series(tables.read_weather_daily(spark, sf0001), "state", HISTORY_YEARS)
    pred = forecast.weather_forecast(series, grid)
    expected = grid.join(series.select("state_code", "variable").distinct(), "state_code")
    assert pred.count() == expected.count()
    assert pred.select("state_code", "variable", "year", "month").distinct().count() == pred.count()
    shuffled = forecast.weather_forecast(series.repartition(5).orderBy(F.rand(1)), grid.repartition(3))
    a = {tuple(r[:4]): r[4] for r in pred.collect()}
    b = {tuple(r[:4]): r[4] for r in shuffled.collect()}
    assert a == b


def test_pollutant_forecast_rows_and_zero_filled_weather(spark, sf0001):
    pred = forecast.state_pollutant_forecast(spark, sf0001)
    train = forecast.pollutant_training_rows(features.state_feature_tables(spark, sf0001))
    grid = forecast.forecast_grid(tables.read_state_grid(spark, sf0001))
    expected = grid.join(train.select("state_code", "parameter").distinct(), "state_code")
    assert pred.count() == expected.count()
    assert pred.where(F.col("am_temp").isNull() | F.col("prediction").isNull()).count() == 0


def test_grid_state_without_history_scores_zero(spark, sf0001):
    aqi = forecast.state_air_quality_forecast(spark, sf0001)
    hist = features.regions_with_history(spark, sf0001).select("state_code").distinct()
    empty = aqi.join(hist, "state_code", "left_anti")
    assert empty.count() > 0
    assert empty.where(F.col("global_aqi") != 0).count() == 0


def test_chain_stages_equal_the_standalone_jobs(spark, sf0001, scratch):
    from aircast.plans.forecast import forecast_air_quality
    from tests.oracle import assert_same_rows, duckdb_frame

    out = forecast_air_quality(
        spark,
        tables.read_pollutant_daily(spark, sf0001),
        tables.read_weather_daily(spark, sf0001),
        tables.read_state_grid(spark, sf0001),
        f"{scratch}/chain",
        stop_after="weather_forecast",
    )
    assert_same_rows(out["features"], duckdb_frame(sf0001, features.STATE_FEATURE_TABLES_SQL))
    standalone = {tuple(r[:4]): r[4] for r in forecast.state_weather_forecast(spark, sf0001).collect()}
    chained = {tuple(r[:4]): r[4] for r in out["weather_forecast"].collect()}
    assert chained == standalone


def test_state_chain_on_odd_rows_keeps_its_laws(spark, odd):
    aqi = forecast.state_air_quality_forecast(spark, odd)
    grid = forecast.forecast_grid(tables.read_state_grid(spark, odd))
    assert aqi.count() == grid.count()
    assert aqi.select("state_code", "month", "year").distinct().count() == aqi.count()
    subs = [c for c in aqi.columns if c.startswith("aqi_")]
    assert aqi.where(F.col("global_aqi") != F.greatest(*[F.col(c) for c in subs])).count() == 0
    assert aqi.where(F.col("global_aqi").isNull()).count() == 0
