"""Forecasts compared with past observations of the same calendar month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.sources.storage import materialize

#: Forecast rows up to which they are sent to all tasks, and the parts a region-month is split into beyond that.
MOST_BROADCAST, SPLITS = 1_000_000, 32


def join_forecast(daily: DataFrame, forecast: DataFrame, on: Sequence[str]) -> DataFrame:
    """Daily rows with their region-month's forecast, without gathering a busy region's readings in one task.

    The forecast is stored and counted first.  A small one is broadcast, so
    the daily rows stay where they are.  Otherwise every region-month is dealt
    over SPLITS tasks, each with a copy of its forecast.
    """
    forecast = materialize(forecast)
    if forecast.count() <= MOST_BROADCAST:
        return daily.join(F.broadcast(forecast), list(on))
    parts = forecast.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    dealt = daily.withColumn("_part", F.pmod(F.xxhash64(*daily.columns), F.lit(SPLITS)).cast("int"))
    return dealt.join(parts, [*on, "_part"]).drop("_part")


def warming_trend(
    baseline: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str],
    baseline_year: int,
    forecast_year: int,
) -> DataFrame:
    """Forecast monthly temperature minus the baseline year's mean of the same month.

    ``baseline`` and ``forecast`` both have ``*keys, month, mean``.  Positive
    ``diff`` means warmer than the baseline.  With tree models the forecast
    year falls in the same leaves as the last training year, so the result
    measures the fitted last year against the baseline rather than an
    extrapolated climate trend; a linear learner extrapolates.
    """
    b = baseline.select(*keys, "month", F.col("mean").alias("baseline"))
    f = forecast.select(*keys, "month", F.col("mean").alias("forecast"))
    return (
        b.join(f, [*keys, "month"], "inner")
        .where(F.col("baseline").isNotNull() & F.col("forecast").isNotNull())
        .select(
            *keys,
            "month",
            F.lit(baseline_year).cast("int").alias("baseline_year"),
            "baseline",
            F.lit(forecast_year).cast("int").alias("forecast_year"),
            "forecast",
            (F.col("forecast") - F.col("baseline")).alias("diff"),
        )
    )


def weather_deltas(daily: DataFrame, forecast: DataFrame, keys: Sequence[str], grain: str = "day") -> DataFrame:
    """Forecast minus the baseline readings of the same region, group and calendar month.

    ``daily`` is typed weather readings of the baseline year; ``forecast`` has
    ``*keys, variable, month, forecast``.  With ``grain="day"`` every non-null
    reading gives a row, repeats included; with ``grain="month"`` the
    readings are first averaged per region, group and month (``date_local``
    is then null).  The forecast side has one row per region, group and
    month, so the join never multiplies reading rows.
    """
    d = daily.where(F.col("arithmetic_mean").isNotNull())
    if grain == "month":
        d = d.groupBy(*keys, "variable", "month").agg(
            F.lit(None).cast("date").alias("date_local"), F.avg("arithmetic_mean").alias("reading")
        )
    elif grain == "day":
        d = d.select(*keys, "variable", "date_local", "month", F.col("arithmetic_mean").alias("reading"))
    else:
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    return (
        join_forecast(d, forecast.select(*keys, "variable", "month", "forecast"), [*keys, "variable", "month"])
        .select(
            *keys,
            "variable",
            "date_local",
            "month",
            "reading",
            "forecast",
            (F.col("forecast") - F.col("reading")).alias("diff"),
        )
    )


def aqi_delta(observed: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast overall index minus the observed mean index per region and calendar month.

    ``observed`` has ``*keys, month, observed_aqi``; ``forecast`` has
    ``*keys, month, forecast_aqi``.
    """
    return observed.join(forecast, [*keys, "month"], "inner").select(
        *keys,
        "month",
        "observed_aqi",
        "forecast_aqi",
        (F.col("forecast_aqi") - F.col("observed_aqi")).alias("diff"),
    )


def match_calendar_month(actual: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair rows of the same region and calendar month, whatever their years.

    Columns the two sides share besides the keys and month get ``_actual``
    and ``_forecast`` suffixes.
    """
    on = [*keys, "month"]
    shared = (set(actual.columns) & set(forecast.columns)) - set(on)
    a = actual.select(*on, *[F.col(c).alias(f"{c}_actual" if c in shared else c) for c in actual.columns if c not in on])
    f = forecast.select(
        *on, *[F.col(c).alias(f"{c}_forecast" if c in shared else c) for c in forecast.columns if c not in on]
    )
    return a.join(f, on, "inner")


def forecast_delta(forecast: str, actual: str) -> F.Column:
    """Forecast minus actual; positive means higher than the baseline."""
    return F.col(forecast) - F.col(actual)
