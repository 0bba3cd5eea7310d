"""A state forecast that is kept up to date: stored models, refitted only where their data changed.

The store's folder holds three keyed tables: ``weather_models`` and
``pollutant_models`` with one model per series, and ``aqi`` with the forecast
index.  Each update also leaves its feature tables there, under ``runs``.

An update that stopped can be run again.  A model and the rows it learned
from are stored in one step, so what was fitted before the stop is kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast import schemas
from aircast.operators import align
from aircast.operators.model_table import fit_models, model_prediction, same_rows, training_sets
from aircast.operators.observed import score_aqi
from aircast.plans.features import HISTORY_YEARS, series_from_monthly
from aircast.plans.forecast import (
    POLLUTANT_FEATURES,
    WEATHER_FEATURES,
    forecast_air_quality,
    forecast_grid,
    pollutant_scoring_rows,
    pollutant_training_rows,
)
from aircast.sources import tables
from aircast.sources.storage import materialize, new_folder, read_stored
from aircast.sources.store import read_keyed, upsert_by_key

MONTH = ["state_code", "year", "month"]
CUT_OFF = "2020-07-01"
WARMER = 5.0


def refresh_models(spark: SparkSession, path: str, train: DataFrame, series: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Fit the models at ``path`` whose training rows changed, and drop those that have none left.

    Returns the series that were fitted.  The last series column partitions the table.
    """
    sets, series = training_sets(train, series, features, label), list(series)
    stored, gone = read_keyed(spark, path), None
    if stored is not None:
        known = stored.select(*series, F.col("rows").alias("_known"))
        gone = known.join(sets, series, "left_anti").select(*series)
        sets = sets.join(known, series, "left").where(~same_rows("rows", "_known")).drop("_known")
    fitted = materialize(fit_models(sets))
    upsert_by_key(spark, path, fitted, series, series[-1:], delete_keys=gone)
    return fitted.select(*series)


def forecast_from_models(spark: SparkSession, store: str, grid: DataFrame, temperature_change: float = 0.0) -> DataFrame:
    """The forecast index per grid state-month from the stored models; nothing is fitted.

    ``temperature_change`` is added to the forecast temperature that the
    pollutant models see.  Pollutants without a model count as 0.
    """
    weather = grid.join(read_keyed(spark, f"{store}/weather_models"), "state_code")
    weather = weather.select(*MONTH, "variable", model_prediction(*map(F.col, WEATHER_FEATURES)).alias("prediction"))
    rows = pollutant_scoring_rows(grid, weather).withColumn("am_temp", F.col("am_temp") + F.lit(temperature_change))
    scored = rows.join(read_keyed(spark, f"{store}/pollutant_models"), ["state_code", "parameter"])
    scored = scored.select(*MONTH, "parameter", model_prediction(*map(F.col, POLLUTANT_FEATURES)).alias("prediction"))
    return score_aqi(align.combine_pollutants(grid, scored, ["state_code"], fill=0.0, how="left"), ["state_code"]).select(*MONTH, "global_aqi")


def update_forecast(
    spark: SparkSession, pollutant_raw: DataFrame, weather_raw: DataFrame, grid: DataFrame, store: str, years: tuple[int, int] = HISTORY_YEARS
) -> DataFrame:
    """Bring the forecast in ``store`` up to date with all readings received so far.

    Returns the state and pollutant of every pollutant model that was fitted.
    """
    run = f"{store}/runs/{uuid.uuid4().hex}"
    features = forecast_air_quality(spark, pollutant_raw, weather_raw, grid, run, years=years, stop_after="features")["features"]
    monthly = read_stored(spark, f"{run}/weather_monthly", schemas.weather_monthly_schema(["state_code"]))
    refresh_models(spark, f"{store}/weather_models", series_from_monthly(monthly), ["state_code", "variable"], WEATHER_FEATURES, "label")
    fitted = refresh_models(spark, f"{store}/pollutant_models", pollutant_training_rows(features), ["state_code", "parameter"], POLLUTANT_FEATURES, "max_value")
    upsert_by_key(spark, f"{store}/aqi", forecast_from_models(spark, store, forecast_grid(grid)), MONTH, ["year"])
    return fitted


def air_quality_forecast_update(spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """How the stored 2018 forecast moves once readings changed on or after ``cut_off`` are in.

    ``refitted`` counts the state's pollutant models that the second update had to fit.
    """
    raw = tables.read_pollutant_daily(spark, data_dir), tables.read_weather_daily(spark, data_dir)
    grid, store = tables.read_state_grid(spark, data_dir), new_folder(spark, "kept_forecast")
    update_forecast(spark, *[df.where(F.col("date_of_last_change") < F.lit(cut_off).cast("date")) for df in raw], grid, store)
    before = read_keyed(spark, f"{store}/aqi").withColumnRenamed("global_aqi", "aqi_before")
    refitted = update_forecast(spark, *raw, grid, store).groupBy("state_code").agg(F.count("*").cast("int").alias("refitted"))
    after = read_keyed(spark, f"{store}/aqi").withColumnRenamed("global_aqi", "aqi_after")
    moved = before.join(after, MONTH).join(refitted, "state_code", "left").na.fill(0, ["refitted"])
    return moved.select(*MONTH, "aqi_before", "aqi_after", (F.col("aqi_after") - F.col("aqi_before")).alias("change"), "refitted")


def warmer_weather_scenario(spark: SparkSession, data_dir: str, temperature_change: float = WARMER) -> DataFrame:
    """The 2018 forecast index per state-month, and the same models' index in warmer weather."""
    grid, store = tables.read_state_grid(spark, data_dir), new_folder(spark, "kept_forecast")
    update_forecast(spark, tables.read_pollutant_daily(spark, data_dir), tables.read_weather_daily(spark, data_dir), grid, store)
    forecast = read_keyed(spark, f"{store}/aqi").withColumnRenamed("global_aqi", "forecast_aqi")
    scenario = forecast_from_models(spark, store, forecast_grid(grid), temperature_change).withColumnRenamed("global_aqi", "scenario_aqi")
    return forecast.join(scenario, MONTH).withColumn("change", F.col("scenario_aqi") - F.col("forecast_aqi"))
