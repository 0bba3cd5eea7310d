"""Typed, validated daily readings and the quarantine of rows that cannot be typed.

A raw row is valid when ``date_local`` is a real ``YYYY-MM-DD`` date and the
required location codes are all digits.  Which codes are required depends on
the grain of the job: state jobs need ``state_code``; county jobs also need
``county_code``; site-level jobs need ``site_num`` too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.functions.validate import (
    clean_double,
    code_value,
    date_range_text,
    is_all_digits,
    is_valid_date,
    parsed_date,
)

STATE = ("state_code",)
COUNTY = ("state_code", "county_code")
SITE = ("state_code", "county_code", "site_num")

# Column order of the typed pollutant readings table.
POLLUTANT_TYPED_COLUMNS = (
    "state_code",
    "county_code",
    "site_num",
    "parameter",
    "poc",
    "date_local",
    "year",
    "month",
    "sample_duration",
    "event_type",
    "observation_count",
    "observation_percent",
    "max_value",
    "max_hour",
    "arithmetic_mean",
    "date_of_last_change",
)

# Column order of the typed weather readings table.
WEATHER_TYPED_COLUMNS = (
    "state_code",
    "county_code",
    "site_num",
    "variable",
    "parameter_code",
    "units_of_measure",
    "date_local",
    "year",
    "month",
    "arithmetic_mean",
    "date_of_last_change",
)


def valid_condition(codes: Sequence[str] = STATE) -> Column:
    cond = is_valid_date("date_local")
    for c in codes:
        cond = cond & is_all_digits(c)
    return cond


def _within_years(raw: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    return raw if years is None else raw.where(date_range_text(*years))


def typed_pollutant_readings(
    raw: DataFrame, codes: Sequence[str] = STATE, years: tuple[int, int] | None = None
) -> DataFrame:
    """Valid pollutant rows with typed columns (see ``POLLUTANT_TYPED_COLUMNS``).

    Repeats and revisions are kept.  Codes become integers, ``max_value`` and
    ``max_hour`` come from ``first_max_value`` and ``first_max_hour``, and NaN
    measures become null.  Codes not listed in ``codes`` are typed when they
    are digits and left null otherwise.  ``years`` (first, last) bounds the
    rows with a filter Parquet evaluates at the scan.
    """
    d = parsed_date("date_local")
    return (
        _within_years(raw, years)
        .where(valid_condition(codes))
        .select(
            code_value("state_code").alias("state_code"),
            code_value("county_code").alias("county_code"),
            code_value("site_num").alias("site_num"),
            F.col("parameter_code").alias("parameter"),
            F.col("poc").cast("int").alias("poc"),
            d.alias("date_local"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.col("sample_duration"),
            F.col("event_type"),
            clean_double("observation_count").alias("observation_count"),
            clean_double("observation_percent").alias("observation_percent"),
            clean_double("first_max_value").alias("max_value"),
            clean_double("first_max_hour").alias("max_hour"),
            clean_double("arithmetic_mean").alias("arithmetic_mean"),
            F.col("date_of_last_change").cast("date").alias("date_of_last_change"),
        )
    )


def typed_weather_readings(
    raw: DataFrame, codes: Sequence[str] = STATE, years: tuple[int, int] | None = None
) -> DataFrame:
    """Valid weather rows with typed columns (see ``WEATHER_TYPED_COLUMNS``).

    No unit is converted: a group may mix quantities and units exactly as the
    files deliver them.
    """
    d = parsed_date("date_local")
    return (
        _within_years(raw, years)
        .where(valid_condition(codes))
        .select(
            code_value("state_code").alias("state_code"),
            code_value("county_code").alias("county_code"),
            code_value("site_num").alias("site_num"),
            F.col("variable"),
            F.col("parameter_code"),
            F.col("units_of_measure"),
            d.alias("date_local"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            clean_double("arithmetic_mean").alias("arithmetic_mean"),
            F.col("date_of_last_change").cast("date").alias("date_of_last_change"),
        )
    )


def rejection_reason(codes: Sequence[str] = SITE) -> Column:
    """'bad_date' when the date is not real YYYY-MM-DD, else 'bad_code' when a
    required code is not all digits, else null (the row is valid)."""
    code_ok = None
    for c in codes:
        code_ok = is_all_digits(c) if code_ok is None else code_ok & is_all_digits(c)
    return F.when(~is_valid_date("date_local"), F.lit("bad_date")).when(~code_ok, F.lit("bad_code"))


def rejected_rows(raw: DataFrame, source: str, codes: Sequence[str] = SITE) -> DataFrame:
    """Rows that cannot be typed, with the raw identifying columns and a reason."""
    reason = rejection_reason(codes)
    return raw.select(
        F.lit(source).alias("source"),
        reason.alias("reason"),
        F.col("state_code"),
        F.col("county_code"),
        F.col("site_num"),
        F.col("parameter_code"),
        F.col("date_local"),
    ).where(F.col("reason").isNotNull())
