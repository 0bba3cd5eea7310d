"""Small raw reading tables built inside tests (all values are invented)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLLUTANT_DDL = (
    "state_code string, county_code string, site_num string, parameter_code string, poc int, "
    "sample_duration string, date_local string, event_type string, observation_count int, "
    "observation_percent double, arithmetic_mean double, first_max_value double, first_max_hour int, "
    "date_of_last_change date"
)
WEATHER_DDL = (
    "state_code string, county_code string, site_num string, parameter_code string, variable string, "
    "units_of_measure string, date_local string, arithmetic_mean double, date_of_last_change date"
)


def pollutant(spark: SparkSession, rows: list[dict]) -> DataFrame:
    import datetime as dt

    base = dict(state_code="06", county_code="001", site_num="0001", parameter_code="44201", poc=1,
                sample_duration="1 HOUR", date_local="2015-01-15", event_type="None", observation_count=24,
                observation_percent=100.0, arithmetic_mean=0.03, first_max_value=0.05, first_max_hour=12,
                date_of_last_change=dt.date(2018, 1, 1))
    cols = [c.split()[0] for c in POLLUTANT_DDL.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], POLLUTANT_DDL)


def weather(spark: SparkSession, rows: list[dict]) -> DataFrame:
    import datetime as dt

    base = dict(state_code="06", county_code="001", site_num="0001", parameter_code="62101", variable="TEMP",
                units_of_measure="Degrees Fahrenheit", date_local="2015-01-15", arithmetic_mean=50.0,
                date_of_last_change=dt.date(2018, 1, 1))
    cols = [c.split()[0] for c in WEATHER_DDL.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], WEATHER_DDL)


def all_groups(day: str = "2015-01-15", state: str = "06", county: str = "001", skip: str | None = None) -> list[dict]:
    groups = {"WIND": 5.0, "TEMP": 50.0, "RH_DP": 60.0, "PRESS": 1000.0}
    return [dict(variable=v, arithmetic_mean=x, date_local=day, state_code=state, county_code=county)
            for v, x in groups.items() if v != skip]
