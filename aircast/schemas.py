"""Declared schemas of the stored stage tables.

Stored tables are read back with these schemas so that partition folder
values such as ``parameter=44201`` keep their declared text type instead of
being inferred as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

POLLUTANT_MEASURES = ("observation_count", "observation_percent", "max_value", "max_hour", "arithmetic_mean")
WEATHER_MEANS = ("am_wind", "am_temp", "am_rh", "am_press")
MODEL_WEATHER = ("am_temp", "am_press", "am_wind", "am_rh")


def _ints(names: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(n, T.IntegerType()) for n in names]


def _doubles(names: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType()) for n in names]


def feature_schema(keys: Sequence[str]) -> T.StructType:
    """``parameter, *keys, year, month``, five pollutant measures, four weather means."""
    return T.StructType(
        [T.StructField("parameter", T.StringType())]
        + _ints([*keys, "year", "month"])
        + _doubles([*POLLUTANT_MEASURES, *WEATHER_MEANS])
    )


def weather_monthly_schema(keys: Sequence[str]) -> T.StructType:
    """``variable, *keys, year, month, mean, rows``: the monthly weather panel."""
    return T.StructType(
        [T.StructField("variable", T.StringType())]
        + _ints([*keys, "year", "month"])
        + [T.StructField("mean", T.DoubleType()), T.StructField("rows", T.LongType())]
    )


def weather_forecast_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        _ints(keys)
        + [T.StructField("variable", T.StringType())]
        + _ints(["year", "month"])
        + _doubles(["prediction"])
    )


def pollutant_forecast_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        _ints(keys)
        + [T.StructField("parameter", T.StringType())]
        + _ints(["year", "month"])
        + _doubles([*MODEL_WEATHER, "prediction"])
    )


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.IntegerType())])
