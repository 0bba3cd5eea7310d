"""Aligning per-series forecasts with the forecast grid.

A forecast arrives long: one row per region, series and month.  Models and
index scoring need it wide: one row per region-month with one column per
series.  The alignment is a full outer join of the grid with every forecast;
it is planned here as one union and one aggregation, which gives the same
rows as the join chain with a single shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.constants import POLLUTANT_CODES, WEATHER_FEATURE


def align_forecasts(
    grid: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    series_col: str,
    columns: Mapping[str, str],
    value_col: str = "prediction",
    fill: float | None = 0.0,
    how: str = "full",
) -> DataFrame:
    """Wide forecast table over the grid.

    ``grid`` has ``*keys, month, year``; ``forecasts`` has ``*keys,
    series_col, year, month, value_col``.  ``columns`` maps a series name to
    its output column.  With ``how="full"`` the result has one row per grid
    row plus one per forecast region-month off the grid, keyed by the
    forecast's own codes; with ``how="left"`` grid rows only.  Missing or
    null values become ``fill`` (``None`` keeps nulls).
    """
    k = [*keys, "year", "month"]
    g = grid.select(*[F.col(c).cast("int").alias(c) for c in k]).distinct()
    f = forecasts.where(F.col(series_col).isin(*columns)).select(
        *[F.col(c).cast("int").alias(c) for c in k],
        F.col(series_col).alias("_series"),
        F.col(value_col).cast("double").alias("_value"),
    )
    if how == "left":
        f = f.join(g, k, "left_semi")
    elif how != "full":
        raise ValueError(f"how must be 'full' or 'left', not {how!r}")
    rows = g.select(*k, F.lit(None).cast("string").alias("_series"), F.lit(None).cast("double").alias("_value"))
    stacked = rows.unionByName(f).where(F.col(keys[0]).isNotNull())
    aggs = []
    for series, name in columns.items():
        v = F.max(F.when(F.col("_series") == F.lit(series), F.col("_value")))
        aggs.append((F.coalesce(v, F.lit(fill)) if fill is not None else v).alias(name))
    out = stacked.groupBy(*k).agg(*aggs)
    return out.select(*keys, "month", "year", *columns.values())


def align_weather_forecasts(
    grid: DataFrame, forecasts: DataFrame, keys: Sequence[str], fill: float | None = 0.0, how: str = "full"
) -> DataFrame:
    """Weather forecasts as ``am_temp, am_press, am_wind, am_rh`` over the grid.

    ``forecasts`` has ``*keys, variable, year, month, prediction``.
    """
    order = ("TEMP", "PRESS", "WIND", "RH_DP")
    return align_forecasts(
        grid, forecasts, keys, "variable", {v: WEATHER_FEATURE[v] for v in order}, fill=fill, how=how
    )


def combine_pollutants(
    grid: DataFrame, forecasts: DataFrame, keys: Sequence[str], fill: float | None = 0.0, how: str = "full"
) -> DataFrame:
    """Six pollutant forecasts as ``max_value_pred_<code>`` columns over the grid.

    ``forecasts`` has ``*keys, parameter, year, month, prediction``.
    """
    return align_forecasts(
        grid,
        forecasts,
        keys,
        "parameter",
        {c: f"max_value_pred_{c}" for c in POLLUTANT_CODES},
        fill=fill,
        how=how,
    )


def history_with_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """One series of history followed by forecast, aligned by column name.

    Adds ``is_forecast``; column order of the inputs does not matter.
    """
    return history.withColumn("is_forecast", F.lit(False)).unionByName(
        forecast.withColumn("is_forecast", F.lit(True))
    )


def top_months(scored: DataFrame, keys: Sequence[str], n: int = 3) -> DataFrame:
    """Each region's ``n`` months with the highest ``global_aqi`` (ties: earlier month).

    Adds ``rank`` and ``defining_parameter``, the code whose sub-index equals
    the overall index (smallest code on ties).
    """
    from pyspark.sql import Window

    from aircast.functions.aqi import defining_code

    w = Window.partitionBy(*keys).orderBy(F.col("global_aqi").desc(), F.col("month").asc(), F.col("year").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    aqi_cols = {c: f"aqi_{c}" for c in POLLUTANT_CODES}
    return ranked.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "month",
        "year",
        "global_aqi",
        defining_code(aqi_cols, F.col("global_aqi")).alias("defining_parameter"),
    )
