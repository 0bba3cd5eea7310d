"""Keeping the newest revision of each reading, and readings that can be averaged together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.validate import clean_double, code_value, date_range_text, parsed_date
from aircast.sources.readings import SITE, valid_condition

# The one quantity kept of each weather group: wind speed, temperature, relative humidity, pressure.
COMPARABLE_PARAMETERS = {"WIND": "61103", "TEMP": "62101", "RH_DP": "62201", "PRESS": "64101"}


def latest_revisions(readings: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per natural key: the newest revision.

    The row with the latest ``date_of_last_change`` wins; ties go to the
    greatest ``arithmetic_mean``, then the greatest ``max_value`` (nulls
    lowest), then the remaining measures, so exact repeats collapse and the
    choice never depends on row order, and merging batches in any order or
    twice gives the same table.

    The maximum of a struct needs rows sorted by key.  They are dealt by key
    first, so that only the dealt parts are sorted, whose size Spark bounds,
    and never a whole split of the input.
    """
    key = list(key)
    order = [
        "date_of_last_change",
        "arithmetic_mean",
        "max_value",
        "observation_count",
        "observation_percent",
        "max_hour",
    ]
    rest = [c for c in readings.columns if c not in key and c not in order]
    ranked = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = readings.repartition(*key).groupBy(*key).agg(F.max(ranked).alias("_best"))
    return best.select(
        *key,
        *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_best.{c}").alias(c) for c in rest],
    ).select(*readings.columns)


def comparable_weather(weather_raw: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Valid weather readings of one quantity and unit per group, each at its latest revision.

    Centigrade becomes Fahrenheit before revisions are compared.  Of equally
    late rows the greatest value wins (null lowest), then the alphabetically
    first unit, so repeated rows and their order change nothing.
    """
    kept = F.lit(False)
    for variable, code in COMPARABLE_PARAMETERS.items():
        kept = kept | ((F.col("variable") == variable) & (F.col("parameter_code") == code))
    rows = weather_raw.where(valid_condition(SITE) & kept)
    if years is not None:
        rows = rows.where(date_range_text(*years))
    value, centigrade = clean_double("arithmetic_mean"), F.col("units_of_measure") == "Degrees Centigrade"
    converted = rows.select(
        *[code_value(c).alias(c) for c in SITE],
        "variable",
        F.col("poc").cast("int").alias("poc"),
        parsed_date("date_local").alias("date_local"),
        "sample_duration",
        F.when(centigrade, value * 9 / 5 + 32).otherwise(value).alias("value"),
        F.when(centigrade, F.lit("Degrees Fahrenheit")).otherwise(F.col("units_of_measure")).alias("unit"),
        F.col("date_of_last_change").cast("date").alias("date_of_last_change"),
    )
    key = [*SITE, "variable", "poc", "date_local", "sample_duration"]
    changed = F.col("date_of_last_change")
    # The least of these is the latest, greatest and first by unit.
    rank = F.struct(changed.isNull(), -F.unix_date(changed), F.col("value").isNull(), -F.col("value"), F.col("unit"), F.col("value"), changed)
    best = converted.groupBy(*key).agg(F.min(rank.cast("struct<a:boolean,b:int,c:boolean,d:double,unit:string,value:double,date_of_last_change:date>")).alias("best"))
    return best.select(*key, "best.value", "best.unit", "best.date_of_last_change")
