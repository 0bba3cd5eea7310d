"""How the forecast weather and air quality index differ from a baseline year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.validate import clean_double, code_value, date_range_text, is_all_digits, parsed_date
from aircast.plans.features import COUNTY_STATE
from aircast.operators.observed import valid_reported_aqi
from aircast.plans.forecast import county_weather_forecast, state_chain, state_weather_forecast
from aircast.sources import tables
from aircast.sources.sinks import write_partitioned
from aircast.sources.storage import new_folder

BASELINE_YEAR = 2016


def weather_trend(weather_raw: DataFrame, forecast: DataFrame, keys: list[str], baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Forecast minus baseline per region, weather group and month.

    The baseline is the mean of all valid daily readings of the same calendar
    month of ``baseline_year``.  Forecast rows without one are left out.
    """
    valid = date_range_text(baseline_year, baseline_year) & parsed_date("date_local").isNotNull()
    for key in keys:
        valid = valid & is_all_digits(key)
    codes = [code_value(k).alias(k) for k in keys]
    daily = weather_raw.where(valid).select(*codes, "variable", F.month(parsed_date("date_local")).alias("month"), clean_double("arithmetic_mean").alias("value"))
    baseline = daily.groupBy(*keys, "variable", "month").agg(F.avg("value").alias("baseline")).where("baseline IS NOT NULL")
    return forecast.join(baseline, [*keys, "variable", "month"]).select(
        *keys,
        "variable",
        "month",
        F.lit(baseline_year).alias("baseline_year"),
        "baseline",
        F.col("year").alias("forecast_year"),
        F.col("prediction").alias("forecast"),
        (F.col("prediction") - F.col("baseline")).alias("diff"),
    )


def _stored_by_group(spark: SparkSession, trend: DataFrame, name: str) -> DataFrame:
    """Write one trend table per weather group and read them back."""
    path, schema = new_folder(spark, name), trend.schema
    write_partitioned(trend, path, ["variable"], rebalance=False)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def forecast_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's forecast weather against the same month of the baseline year."""
    trend = weather_trend(tables.read_weather_daily(spark, data_dir), state_weather_forecast(spark, data_dir), ["state_code"])
    return _stored_by_group(spark, trend, "weather_trend")


def county_forecast_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast weather of each county of state 6 against the same month of the baseline year."""
    weather = tables.read_weather_daily(spark, data_dir).where(code_value("state_code") == COUNTY_STATE)
    trend = weather_trend(weather, county_weather_forecast(spark, data_dir), ["state_code", "county_code"])
    return _stored_by_group(spark, trend, "county_weather_trend")


def forecast_aqi_trend(spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Each state's forecast index against the mean index reported in the same month of the baseline year, stored.

    ``pollutants_forecast`` counts the pollutants that have a prediction.  The
    others enter the index as 0, so where none has one the difference shows
    missing history, not cleaner air.
    """
    chain, key = state_chain(spark, data_dir), ["state_code", "year", "month"]
    predicted = chain["pollutant_forecast"].groupBy(*key).agg(F.count("prediction").cast("int").alias("pollutants_forecast"))
    reported = valid_reported_aqi(tables.read_county_daily_aqi(spark, data_dir).where(date_range_text(baseline_year, baseline_year)), ["state_code"])
    baseline = reported.groupBy("state_code", "month").agg(F.avg("aqi").alias("baseline_aqi"))
    forecast = chain["aqi"].join(predicted, key, "left").join(baseline, ["state_code", "month"])
    trend = forecast.select(
        "state_code",
        "month",
        F.lit(baseline_year).alias("baseline_year"),
        "baseline_aqi",
        F.col("year").alias("forecast_year"),
        F.col("global_aqi").alias("forecast_aqi"),
        F.coalesce("pollutants_forecast", F.lit(0)).alias("pollutants_forecast"),
        (F.col("global_aqi") - F.col("baseline_aqi")).alias("diff"),
    )
    path = new_folder(spark, "aqi_trend")
    trend.write.parquet(path)
    return spark.read.schema(trend.schema).parquet(path)
