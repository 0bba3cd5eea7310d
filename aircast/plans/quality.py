"""Data-quality jobs over the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators import quality as qa
from aircast.plans import sqltext as q
from aircast.operators import panel
from aircast.plans.features import (
    FEATURE_MEASURES,
    HISTORY_YEARS,
    STATE,
    _features_sql,
    pollutant_readings,
    weather_readings,
)
from aircast.sources.storage import materialize
from aircast.sources import readings as rd
from aircast.sources import tables
from aircast.functions.validate import parsed_date

RESTATEMENT_CUTOFF = "2017-07-01"


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats and revised natural keys per pollutant code and year."""
    raw = tables.read_pollutant_daily(spark, data_dir)
    valid = raw.where(rd.valid_condition(rd.STATE)).withColumns(
        {"parameter": F.col("parameter_code"), "year": F.year(parsed_date("date_local"))}
    )
    return qa.duplicate_report(valid, ["parameter", "year"])


def monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors, instruments, days with data and rows per state, pollutant and year (exact)."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.SITE)
    return qa.monitor_coverage(typed)


def county_monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors, instruments, days with data and rows per county, pollutant and year (exact)."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.SITE)
    return qa.monitor_coverage(typed, keys=("state_code", "county_code"))


def approx_monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same coverage with HyperLogLog distinct-count estimates (rows stay exact)."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.SITE)
    return qa.monitor_coverage(typed, approximate=True)


def approx_daily_max_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maxima per state, pollutant and year."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.STATE)
    return qa.daily_max_quantiles(typed)


def weather_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-months where one weather parameter comes in more than one unit."""
    typed = rd.typed_weather_readings(tables.read_weather_daily(spark, data_dir), rd.STATE)
    return qa.unit_conflicts(typed).select("state_code", "year", "month", "parameter_code", "units", "rows")


def restated_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows that change once rows arriving or revised after 2017-07-01 are included.

    Both builds come from one scan of each table: a row changed before the
    cut-off counts in both the 'before' and the 'after' version, a later row
    only in 'after', and the version is one more grouping key of the same
    aggregations.
    """
    early = F.col("date_of_last_change") < F.lit(RESTATEMENT_CUTOFF).cast("date")
    version = F.explode(
        F.when(early, F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("after")))
    ).alias("version")
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir), "state", HISTORY_YEARS)
    w = weather_readings(tables.read_weather_daily(spark, data_dir), "state", HISTORY_YEARS)
    keys = ["version", "state_code"]
    both = panel.feature_table(
        panel.monthly_pollutant_stats(p.select("*", version), keys),
        panel.weather_features(w.select("*", version), keys),
        keys,
    )
    both = materialize(both)
    before = both.where(F.col("version") == "before").drop("version")
    after = both.where(F.col("version") == "after").drop("version")
    return qa.restated_rows(before, after, ["parameter", "state_code", "year", "month"], FEATURE_MEASURES)


# ---------------------------------------------------------------- SQL statements

_RAW_VALID = f"SELECT *, parameter_code AS parameter, CAST(year({q.DATE}) AS INTEGER) AS year FROM pollutant_daily WHERE {q.valid_where()}"

DUPLICATE_READINGS_REPORT_SQL = f"""
WITH v AS ({_RAW_VALID}),
     r AS (SELECT parameter, year, count(*) AS rows FROM v GROUP BY ALL),
     d AS (SELECT parameter, year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM v) GROUP BY ALL),
     k AS (SELECT parameter, year, count(*) AS revised_keys FROM (
             SELECT parameter, year, state_code, county_code, site_num, parameter_code, poc, date_local,
                    sample_duration, event_type
             FROM v GROUP BY ALL HAVING count(DISTINCT date_of_last_change) > 1) GROUP BY ALL)
SELECT r.parameter, r.year, r.rows, r.rows - d.distinct_rows AS repeated_rows,
       coalesce(k.revised_keys, 0) AS revised_keys
FROM r JOIN d USING (parameter, year) LEFT JOIN k USING (parameter, year)"""

MONITOR_COVERAGE_SQL = f"""
SELECT state_code, parameter, year, count(DISTINCT (county_code, site_num)) AS monitors,
       count(DISTINCT (county_code, site_num, poc)) AS instruments, count(DISTINCT date_local) AS days,
       count(*) AS rows
FROM ({q.pollutant_rows(('state_code', 'county_code', 'site_num'))}) GROUP BY ALL"""

COUNTY_MONITOR_COVERAGE_SQL = f"""
SELECT state_code, county_code, parameter, year, count(DISTINCT (county_code, site_num)) AS monitors,
       count(DISTINCT (county_code, site_num, poc)) AS instruments, count(DISTINCT date_local) AS days,
       count(*) AS rows
FROM ({q.pollutant_rows(('state_code', 'county_code', 'site_num'))}) GROUP BY ALL"""

WEATHER_UNIT_CONFLICTS_SQL = f"""
SELECT state_code, year, month, parameter_code, list_sort(list(DISTINCT units_of_measure)) AS units, count(*) AS rows
FROM ({q.weather_rows()}) GROUP BY ALL HAVING count(DISTINCT units_of_measure) > 1"""


def _differs(m: str) -> str:
    return (f"((b.{m} IS NULL) <> (a.{m} IS NULL) OR (b.{m} IS NOT NULL AND a.{m} IS NOT NULL AND "
            f"abs(b.{m} - a.{m}) > 1e-9 * greatest(abs(b.{m}), abs(a.{m}), 1e-300)))")


RESTATED_FEATURE_ROWS_SQL = f"""
WITH b AS ({_features_sql(STATE, STATE, None, f"date_of_last_change < DATE '{RESTATEMENT_CUTOFF}'")}),
     a AS ({_features_sql(STATE, STATE, None)})
SELECT coalesce(a.parameter, b.parameter) AS parameter, coalesce(a.state_code, b.state_code) AS state_code,
       coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
       CASE WHEN b.parameter IS NULL THEN 'added' WHEN a.parameter IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.max_value AS max_value_before, a.max_value AS max_value_after
FROM b FULL OUTER JOIN a ON a.parameter = b.parameter AND a.state_code = b.state_code AND a.year = b.year
     AND a.month = b.month
WHERE b.parameter IS NULL OR a.parameter IS NULL OR {" OR ".join(_differs(m) for m in FEATURE_MEASURES)}"""
