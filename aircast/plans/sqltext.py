"""Shared SQL text for the statements that say exactly what a job returns.

The queries run on DuckDB over the raw tables registered as views under
their own names; the jobs' tests compare Spark's rows with them.  These
helpers write the validity and typing rules once.
"""

from __future__ import annotations

from collections.abc import Sequence

from aircast.constants import AQI_CAP, AQI_CONCENTRATION_KNOTS, AQI_INDEX_KNOTS, POLLUTANT_CODES


def nan_null(x: str) -> str:
    """A double expression with NaN turned into NULL."""
    return f"CASE WHEN isnan(CAST({x} AS DOUBLE)) THEN NULL ELSE CAST({x} AS DOUBLE) END"


def valid_where(codes: Sequence[str] = ("state_code",)) -> str:
    conds = [
        "regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')",
        "try_strptime(date_local, '%Y-%m-%d') IS NOT NULL",
    ]
    conds += [f"regexp_full_match(coalesce({c}, ''), '[0-9]+')" for c in codes]
    return " AND ".join(conds)


def code_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(coalesce({c}, ''), '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


DATE = "CAST(strptime(date_local, '%Y-%m-%d') AS DATE)"


def pollutant_rows(codes: Sequence[str] = ("state_code",), years: tuple[int, int] | None = None) -> str:
    """SELECT of valid, typed pollutant rows (same columns as the typed table)."""
    year_filter = "" if years is None else f" AND year({DATE}) BETWEEN {years[0]} AND {years[1]}"
    return f"""
SELECT {code_int('state_code')} AS state_code, {code_int('county_code')} AS county_code,
       {code_int('site_num')} AS site_num, parameter_code AS parameter, poc,
       {DATE} AS date_local, CAST(year({DATE}) AS INTEGER) AS year, CAST(month({DATE}) AS INTEGER) AS month,
       sample_duration, event_type,
       {nan_null('observation_count')} AS observation_count,
       {nan_null('observation_percent')} AS observation_percent,
       {nan_null('first_max_value')} AS max_value,
       {nan_null('first_max_hour')} AS max_hour,
       {nan_null('arithmetic_mean')} AS arithmetic_mean,
       date_of_last_change
FROM pollutant_daily WHERE {valid_where(codes)}{year_filter}"""


def weather_rows(codes: Sequence[str] = ("state_code",), years: tuple[int, int] | None = None) -> str:
    """SELECT of valid, typed weather rows."""
    year_filter = "" if years is None else f" AND year({DATE}) BETWEEN {years[0]} AND {years[1]}"
    return f"""
SELECT {code_int('state_code')} AS state_code, {code_int('county_code')} AS county_code,
       {code_int('site_num')} AS site_num, variable, parameter_code, units_of_measure,
       {DATE} AS date_local, CAST(year({DATE}) AS INTEGER) AS year, CAST(month({DATE}) AS INTEGER) AS month,
       {nan_null('arithmetic_mean')} AS arithmetic_mean, date_of_last_change
FROM weather_daily WHERE {valid_where(codes)}{year_filter}"""


def subindex(value: str, code: str) -> str:
    """CASE expression of the sub-index of ``value`` for pollutant ``code``."""
    conc = [float(x) for x in AQI_CONCENTRATION_KNOTS[code]]
    idx = [float(x) for x in AQI_INDEX_KNOTS[: len(conc)]]
    v = f"CAST({value} AS DOUBLE)"
    parts = [f"WHEN {v} IS NULL OR isnan({v}) THEN NULL", f"WHEN {v} < 0.0 THEN 500.0 * {v} / CAST({conc[-1]!r} AS DOUBLE)"]
    for i in range(1, len(conc)):
        lo, hi = conc[i - 1], conc[i]
        parts.append(
            f"WHEN {v} < CAST({hi!r} AS DOUBLE) THEN ({v} - CAST({lo!r} AS DOUBLE)) * CAST({idx[i] - idx[i - 1]!r} AS DOUBLE)"
            f" / CAST({hi - lo!r} AS DOUBLE) + CAST({idx[i - 1]!r} AS DOUBLE)"
        )
    return "CASE " + " ".join(parts) + f" ELSE CAST({float(AQI_CAP[code])!r} AS DOUBLE) END"


def subindex_by_code(value: str, code_col: str) -> str:
    parts = [f"WHEN {code_col} = '{c}' THEN {subindex(value, c)}" for c in POLLUTANT_CODES]
    return "CASE " + " ".join(parts) + " END"


def greatest_of(cols: Sequence[str]) -> str:
    return "greatest(" + ", ".join(cols) + ")"
