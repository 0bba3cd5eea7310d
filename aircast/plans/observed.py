"""Observed air-quality jobs: index values from readings, and the agency's reported index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aircast.constants import POLLUTANT_CODES
from aircast.operators import observed as ob
from aircast.plans import sqltext as q
from aircast.plans.features import COUNTY, STATE, pollutant_readings
from aircast.sources import readings as rd
from aircast.sources import tables


def reading_aqi_subindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid daily pollutant reading with the sub-index of its daily maximum."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.SITE)
    return ob.reading_subindex(typed)


def state_monthly_observed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly index per state: sub-indices of mean daily maxima and their maximum."""
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir))
    return ob.monthly_observed_aqi(p, STATE)


def county_monthly_observed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed monthly index per county (state and county code), all states and years."""
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir), "county")
    return ob.monthly_observed_aqi(p, COUNTY)


def county_daily_observed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index per county computed from the day's readings, with its defining pollutant."""
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir), "county")
    return ob.county_daily_aqi(p, COUNTY)


def reported_vs_computed_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed daily county index next to the index the agency reported for the same day."""
    computed = county_daily_observed_aqi(spark, data_dir)
    reported = ob.valid_reported_aqi(tables.read_county_daily_aqi(spark, data_dir), COUNTY)
    return ob.reported_vs_computed(computed, reported)


def unhealthy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-days with a computed index above 100 per state, month and defining pollutant."""
    return ob.unhealthy_days(county_daily_observed_aqi(spark, data_dir))


def county_unhealthy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with a computed index above 100 per county, month and defining pollutant."""
    return ob.county_unhealthy_days(county_daily_observed_aqi(spark, data_dir))


def monthly_reported_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, count and worst reported daily county index per state and month."""
    reported = ob.valid_reported_aqi(tables.read_county_daily_aqi(spark, data_dir), STATE)
    return ob.monthly_reported_aqi(reported)


# ---------------------------------------------------------------- SQL statements

_AQI_SELECT = ", ".join(f"{q.subindex(f'c_{c}', c)} AS aqi_{c}" for c in POLLUTANT_CODES)
_CONC_SELECT = ", ".join(
    f"coalesce(avg(CASE WHEN parameter = '{c}' THEN max_value END), 0.0) AS c_{c}" for c in POLLUTANT_CODES
)


def _monthly_observed_sql(keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    return f"""
WITH c AS (SELECT {k}, year, month, {_CONC_SELECT} FROM ({q.pollutant_rows(keys)}) GROUP BY {k}, year, month),
     a AS (SELECT {k}, year, month, {_AQI_SELECT} FROM c)
SELECT *, {q.greatest_of([f'aqi_{c}' for c in POLLUTANT_CODES])} AS global_aqi FROM a"""


STATE_MONTHLY_OBSERVED_AQI_SQL = _monthly_observed_sql(STATE)
COUNTY_MONTHLY_OBSERVED_AQI_SQL = _monthly_observed_sql(COUNTY)

READING_AQI_SUBINDEX_SQL = f"""
SELECT state_code, county_code, site_num, parameter, poc, date_local, sample_duration, event_type,
       max_value AS first_max_value, {q.subindex_by_code('max_value', 'parameter')} AS subindex
FROM ({q.pollutant_rows(('state_code', 'county_code', 'site_num'))})"""

COUNTY_DAILY_OBSERVED_AQI_SQL = f"""
WITH s AS (SELECT state_code, county_code, date_local, parameter,
                  {q.subindex_by_code('max_value', 'parameter')} AS sub
           FROM ({q.pollutant_rows(COUNTY)})),
     m AS (SELECT state_code, county_code, date_local, max(sub) AS aqi,
                  CAST(count(DISTINCT parameter) AS INTEGER) AS n_parameters
           FROM s WHERE sub IS NOT NULL GROUP BY ALL)
SELECT m.state_code, m.county_code, m.date_local, m.aqi,
       (SELECT min(parameter) FROM s WHERE s.state_code = m.state_code AND s.county_code = m.county_code
          AND s.date_local = m.date_local AND s.sub = m.aqi) AS defining_parameter,
       m.n_parameters
FROM m"""

REPORTED_VS_COMPUTED_AQI_SQL = f"""
WITH c AS ({COUNTY_DAILY_OBSERVED_AQI_SQL}),
     r AS (SELECT {q.code_int('state_code')} AS state_code, {q.code_int('county_code')} AS county_code,
                  {q.DATE} AS date_local, max(aqi) AS reported_aqi, max(defining_parameter) AS dp
           FROM county_daily_aqi WHERE {q.valid_where(('state_code', 'county_code'))} GROUP BY ALL)
SELECT c.state_code, c.county_code, c.date_local, c.aqi AS computed_aqi, r.reported_aqi,
       c.aqi - r.reported_aqi AS diff,
       coalesce((r.dp = 'Ozone' AND c.defining_parameter = '44201') OR (r.dp = 'SO2' AND c.defining_parameter = '42401')
         OR (r.dp = 'CO' AND c.defining_parameter = '42101') OR (r.dp = 'NO2' AND c.defining_parameter = '42602')
         OR (r.dp = 'PM2.5' AND c.defining_parameter IN ('88101', '88502')), false) AS same_pollutant
FROM c JOIN r USING (state_code, county_code, date_local)"""

UNHEALTHY_DAYS_SQL = f"""
SELECT state_code, CAST(year(date_local) AS INTEGER) AS year, CAST(month(date_local) AS INTEGER) AS month,
       defining_parameter, count(*) AS days, count(DISTINCT county_code) AS counties, max(aqi) AS worst_aqi
FROM ({COUNTY_DAILY_OBSERVED_AQI_SQL}) WHERE aqi > 100 GROUP BY ALL"""

COUNTY_UNHEALTHY_DAYS_SQL = f"""
SELECT state_code, county_code, CAST(year(date_local) AS INTEGER) AS year,
       CAST(month(date_local) AS INTEGER) AS month, defining_parameter, count(*) AS days, max(aqi) AS worst_aqi
FROM ({COUNTY_DAILY_OBSERVED_AQI_SQL}) WHERE aqi > 100 GROUP BY ALL"""

MONTHLY_REPORTED_AQI_SQL = f"""
SELECT {q.code_int('state_code')} AS state_code, CAST(year({q.DATE}) AS INTEGER) AS year,
       CAST(month({q.DATE}) AS INTEGER) AS month, avg(aqi) AS mean_aqi, count(*) AS county_days,
       max(aqi) AS worst_aqi
FROM county_daily_aqi WHERE {q.valid_where()} GROUP BY ALL"""
