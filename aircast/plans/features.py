"""Monthly panel jobs: feature tables, monthly means, history and grids.

Each job reads the raw tables from a folder, applies the validity rules of
:mod:`aircast.sources.readings` and returns a DataFrame.  ``*_SQL`` constants
state the same result in SQL over the raw tables, for tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.constants import POLLUTANT_CODES, WEATHER_VARIABLES
from aircast.functions.validate import code_value, date_range_text
from aircast.operators import panel
from aircast.operators.nearest import nearest_weather, positions
from aircast.plans import sqltext as q
from aircast.sources import files, tables
from aircast.sources import readings as rd
from aircast.sources.grids import clean_grid, generate_grid
from aircast.sources.storage import materialize, new_folder
from aircast.sources.store import read_keyed, upsert_by_key

STATE = ("state_code",)
COUNTY = ("state_code", "county_code")
HISTORY_YEARS = (2013, 2017)
FORECAST_YEAR = 2018
COUNTY_STATE = 6
FEATURE_MEASURES = (*panel.POLLUTANT_MEASURES, *panel.WEATHER_COLUMNS)


def _level_keys(level: str) -> tuple[str, ...]:
    if level == "state":
        return STATE
    if level == "county":
        return COUNTY
    raise ValueError(f"level must be 'state' or 'county', not {level!r}")


def pollutant_readings(
    raw: DataFrame, level: str = "state", years: tuple[int, int] | None = None, state: int | None = None
) -> DataFrame:
    """Typed pollutant rows at a geography, optionally limited to years and one state."""
    df = rd.typed_pollutant_readings(raw, _level_keys(level), years)
    return df if state is None else df.where(F.col("state_code") == F.lit(state))


def weather_readings(
    raw: DataFrame, level: str = "state", years: tuple[int, int] | None = None, state: int | None = None
) -> DataFrame:
    """Typed weather rows at a geography, optionally limited to years and one state."""
    df = rd.typed_weather_readings(raw, _level_keys(level), years)
    return df if state is None else df.where(F.col("state_code") == F.lit(state))


def feature_rows(
    pollutant_raw: DataFrame,
    weather_raw: DataFrame,
    level: str = "state",
    years: tuple[int, int] = HISTORY_YEARS,
    state: int | None = None,
) -> DataFrame:
    """The monthly feature table per pollutant and region.

    Pollutant monthly means joined to the month's four weather group means;
    only region-months with all four groups survive.  Columns: ``parameter,
    *keys, year, month``, five pollutant measures, four weather means.
    """
    keys = _level_keys(level)
    p = pollutant_readings(pollutant_raw, level, years, state)
    w = weather_readings(weather_raw, level, years, state)
    return panel.feature_table(panel.monthly_pollutant_stats(p, keys), panel.weather_features(w, keys), keys)


def write_feature_tables(spark: SparkSession, features: DataFrame, path: str, level: str = "state") -> None:
    """Store feature rows as one table per pollutant (a ``parameter=`` folder each).

    Rerunning replaces rows of equal key and leaves other rows alone.
    """
    keys = _level_keys(level)
    upsert_by_key(spark, path, features, ["parameter", *keys, "year", "month"], ["parameter"])


def _stored_features(spark: SparkSession, pollutant_raw: DataFrame, weather_raw: DataFrame, level: str, state: int | None) -> DataFrame:
    rows = feature_rows(pollutant_raw, weather_raw, level, HISTORY_YEARS, state)
    path = new_folder(spark, f"{level}_features")
    write_feature_tables(spark, rows, path, level)
    return read_keyed(spark, path)


def _feature_job(spark: SparkSession, data_dir: str, level: str, state: int | None) -> DataFrame:
    return _stored_features(spark, tables.read_pollutant_daily(spark, data_dir), tables.read_weather_daily(spark, data_dir), level, state)


def features_from_yearly_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly feature table per pollutant and state from the agency's yearly files in ``root``, stored per pollutant.

    Only the files of 2013-2017 are opened.
    """
    years = range(HISTORY_YEARS[0], HISTORY_YEARS[1] + 1)
    pollutant = files.read_pollutant_readings(spark, root, POLLUTANT_CODES, years)
    weather = files.read_weather_readings(spark, root, WEATHER_VARIABLES, years)
    return _stored_features(spark, pollutant, weather, "state", None)


def state_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feature table per pollutant and state, 2013-2017, stored per pollutant."""
    return _feature_job(spark, data_dir, "state", None)


def county_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feature table per pollutant and county of state 6, 2013-2017, stored per pollutant."""
    return _feature_job(spark, data_dir, "county", COUNTY_STATE)


def monitor_features_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pollutant features per monitor, 2013-2017, with weather from the nearest monitor that has it.

    Places without weather readings of their own keep their months.
    ``distance_km`` is the largest distance that a row's weather comes from.
    """
    monitor, raw = list(rd.SITE), []
    for name, needed in (("pollutant_daily", tables.POLLUTANT_RAW_COLUMNS), ("weather_daily", tables.WEATHER_RAW_COLUMNS)):
        raw.append(tables.read_table(spark, data_dir, name, columns=(*needed, "latitude", "longitude")))
    valid = rd.valid_condition(rd.SITE) & date_range_text(*HISTORY_YEARS)
    located = [df.where(valid).select(*[code_value(c).alias(c) for c in monitor], "latitude", "longitude") for df in raw]
    places = materialize(positions(located[0].union(located[1]), monitor))
    stats = materialize(panel.monthly_pollutant_stats(rd.typed_pollutant_readings(raw[0], rd.SITE, HISTORY_YEARS), monitor))
    weather = materialize(panel.monthly_weather_means(rd.typed_weather_readings(raw[1], rd.SITE, HISTORY_YEARS), monitor))
    joined = stats.join(nearest_weather(stats, weather, places, monitor), [*monitor, "year", "month"])
    return joined.select(*monitor, "parameter", "year", "month", *panel.POLLUTANT_MEASURES, *panel.WEATHER_COLUMNS, "distance_km")


def monthly_pollutant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the daily pollutant measures per pollutant and state, all years."""
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir))
    return panel.monthly_pollutant_stats(p, STATE)


def monthly_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and row count per weather group and state, all years."""
    w = weather_readings(tables.read_weather_daily(spark, data_dir))
    return panel.monthly_weather_means(w, STATE)


def county_monthly_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and row count per weather group and county, all years."""
    w = weather_readings(tables.read_weather_daily(spark, data_dir), "county")
    return panel.monthly_weather_means(w, COUNTY)


def _history(spark: SparkSession, data_dir: str, level: str, state: int | None) -> DataFrame:
    keys = _level_keys(level)
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir), level, HISTORY_YEARS, state)
    w = weather_readings(tables.read_weather_daily(spark, data_dir), level, HISTORY_YEARS, state)
    return panel.regions_with_history(p, w, keys)


def regions_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with history per pollutant and weather group (2013-2017): the regions that get a model."""
    return _history(spark, data_dir, "state", None)


def county_regions_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties of state 6 with history per pollutant and weather group (2013-2017)."""
    return _history(spark, data_dir, "county", COUNTY_STATE)


def incomplete_weather_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-months whose pollutant rows are lost because a weather group is missing."""
    p = pollutant_readings(tables.read_pollutant_daily(spark, data_dir), "state", HISTORY_YEARS)
    w = weather_readings(tables.read_weather_daily(spark, data_dir), "state", HISTORY_YEARS)
    return panel.incomplete_weather_months(p, w, STATE)


def weather_series(
    weather_raw: DataFrame,
    level: str = "state",
    years: tuple[int, int] | None = HISTORY_YEARS,
    state: int | None = None,
    n: int = 60,
    newest: bool = False,
) -> DataFrame:
    """Training rows of the weather models: truncated monthly means, ``n`` months per series.

    Columns: ``*keys, variable, year, month, label`` (int).
    """
    keys = _level_keys(level)
    w = weather_readings(weather_raw, level, years, state)
    labels = panel.truncated_labels(panel.monthly_weather_means(w, keys))
    window = panel.training_window(labels, [*keys, "variable"], n=n, newest=newest)
    return window.select(*keys, "variable", "year", "month", "label")


def series_from_monthly(
    weather_monthly: DataFrame, level: str = "state", n: int = 60, newest: bool = False
) -> DataFrame:
    """:func:`weather_series` from an already computed monthly weather panel."""
    keys = _level_keys(level)
    labels = panel.truncated_labels(weather_monthly)
    window = panel.training_window(labels, [*keys, "variable"], n=n, newest=newest)
    return window.select(*keys, "variable", "year", "month", "label")


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state weather series' earliest 60 truncated monthly means (all years)."""
    return weather_series(tables.read_weather_daily(spark, data_dir), "state", None)


def calendar_month_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily temperature per state and calendar month of 2016."""
    w = weather_readings(tables.read_weather_daily(spark, data_dir), "state", (2016, 2016))
    return panel.calendar_month_means(w, STATE, "TEMP", 2016)


def consecutive_year_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each state's monthly mean temperature from the year before, for 2013-2017."""
    w = weather_readings(tables.read_weather_daily(spark, data_dir), "state", (2012, 2017)).where(
        F.col("variable") == "TEMP"
    )
    monthly = panel.monthly_weather_means(w, STATE)
    ch = panel.year_over_year_change(monthly, STATE, "mean").where(F.col("year").between(*HISTORY_YEARS))
    return ch.select(
        "state_code",
        "year",
        "month",
        F.col("current").alias("mean_temp"),
        F.col("previous").alias("previous_mean_temp"),
        "change",
    )


def generate_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-months of 2018 to forecast: every state with any history, months 1-12."""
    return generate_grid(regions_with_history(spark, data_dir), STATE, FORECAST_YEAR)


def grid_regions_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid states lacking history for a series, whose forecasts will be zero-filled."""
    grid = clean_grid(tables.read_state_grid(spark, data_dir), STATE)
    hist = regions_with_history(spark, data_dir).select("state_code", "series")
    names = F.explode(F.array(*[F.lit(s) for s in (*POLLUTANT_CODES, *WEATHER_VARIABLES)]))
    months = grid.groupBy("state_code").agg(F.count(F.lit(1)).alias("grid_months"))
    wanted = months.select("state_code", names.alias("series"), "grid_months")
    return wanted.join(hist, ["state_code", "series"], "left_anti")


def load_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete state-months of the state forecast grid."""
    return clean_grid(tables.read_state_grid(spark, data_dir), STATE)


def load_county_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete county-months of the county forecast grid."""
    return clean_grid(tables.read_county_grid(spark, data_dir), COUNTY)


# ---------------------------------------------------------------- SQL statements


def _weather_wide_sql(keys: Sequence[str]) -> str:
    k = ", ".join(keys)
    aggs = []
    for var, name in (("WIND", "am_wind"), ("TEMP", "am_temp"), ("RH_DP", "am_rh"), ("PRESS", "am_press")):
        aggs.append(f"avg(CASE WHEN variable = '{var}' THEN arithmetic_mean END) AS {name}")
        aggs.append(f"count(CASE WHEN variable = '{var}' THEN 1 END) AS n_{name}")
    return f"SELECT {k}, year, month, {', '.join(aggs)} FROM w GROUP BY {k}, year, month"


def _features_sql(keys: Sequence[str], codes: Sequence[str], state: int | None, row_filter: str = "TRUE") -> str:
    k = ", ".join(keys)
    st = f" WHERE ({row_filter})" + ("" if state is None else f" AND state_code = {state}")
    return f"""
WITH p AS (SELECT * FROM ({q.pollutant_rows(codes, HISTORY_YEARS)}){st}),
     w AS (SELECT * FROM ({q.weather_rows(codes, HISTORY_YEARS)}){st}),
     pm AS (SELECT parameter, {k}, year, month, avg(observation_count) AS observation_count,
                   avg(observation_percent) AS observation_percent, avg(max_value) AS max_value,
                   avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
            FROM p GROUP BY parameter, {k}, year, month),
     ww AS ({_weather_wide_sql(keys)})
SELECT pm.parameter, {', '.join('pm.' + c for c in keys)}, pm.year, pm.month, observation_count,
       observation_percent, max_value, max_hour, arithmetic_mean, am_wind, am_temp, am_rh, am_press
FROM pm JOIN ww USING ({k}, year, month)
WHERE n_am_wind > 0 AND n_am_temp > 0 AND n_am_rh > 0 AND n_am_press > 0"""


STATE_FEATURE_TABLES_SQL = _features_sql(STATE, STATE, None)
COUNTY_FEATURE_TABLES_SQL = _features_sql(COUNTY, COUNTY, COUNTY_STATE)

MONTHLY_POLLUTANT_STATS_SQL = f"""
SELECT parameter, state_code, year, month, avg(observation_count) AS observation_count,
       avg(observation_percent) AS observation_percent, avg(max_value) AS max_value,
       avg(max_hour) AS max_hour, avg(arithmetic_mean) AS arithmetic_mean
FROM ({q.pollutant_rows()}) GROUP BY ALL"""

MONTHLY_WEATHER_MEANS_SQL = f"""
SELECT variable, state_code, year, month, avg(arithmetic_mean) AS mean, count(*) AS rows
FROM ({q.weather_rows()}) GROUP BY ALL"""

COUNTY_MONTHLY_WEATHER_MEANS_SQL = f"""
SELECT variable, state_code, county_code, year, month, avg(arithmetic_mean) AS mean, count(*) AS rows
FROM ({q.weather_rows(COUNTY)}) GROUP BY ALL"""


def _history_sql(keys: Sequence[str], state: int | None) -> str:
    k = ", ".join(keys)
    st = "" if state is None else f" AND state_code = {state}"
    return f"""
WITH h AS (
  SELECT {k}, parameter AS series, year, month FROM ({q.pollutant_rows(keys, HISTORY_YEARS)})
  WHERE max_value IS NOT NULL{st}
  UNION
  SELECT {k}, variable AS series, year, month FROM ({q.weather_rows(keys, HISTORY_YEARS)})
  WHERE arithmetic_mean IS NOT NULL{st})
SELECT {k}, series, CAST(count(*) AS INTEGER) AS months FROM h GROUP BY ALL"""


REGIONS_WITH_HISTORY_SQL = _history_sql(STATE, None)
COUNTY_REGIONS_WITH_HISTORY_SQL = _history_sql(COUNTY, COUNTY_STATE)

INCOMPLETE_WEATHER_MONTHS_SQL = f"""
WITH p AS (SELECT state_code, year, month, count(*) AS pollutant_rows
           FROM ({q.pollutant_rows(STATE, HISTORY_YEARS)}) GROUP BY ALL),
     w AS (SELECT DISTINCT state_code, year, month, variable FROM ({q.weather_rows(STATE, HISTORY_YEARS)})),
     g AS (SELECT unnest(['PRESS', 'RH_DP', 'TEMP', 'WIND']) AS variable),
     m AS (SELECT p.state_code, p.year, p.month, g.variable FROM p, g
           WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.state_code = p.state_code AND w.year = p.year
                             AND w.month = p.month AND w.variable = g.variable))
SELECT p.state_code, p.year, p.month, list_sort(list(m.variable)) AS missing, any_value(p.pollutant_rows) AS pollutant_rows
FROM p JOIN m USING (state_code, year, month) GROUP BY p.state_code, p.year, p.month"""

TRAINING_WINDOW_SQL = f"""
WITH m AS (SELECT state_code, variable, year, month, avg(arithmetic_mean) AS mean
           FROM ({q.weather_rows()}) GROUP BY ALL),
     l AS (SELECT state_code, variable, year, month, CAST(trunc(mean) AS INTEGER) AS label,
                  row_number() OVER (PARTITION BY state_code, variable ORDER BY year, month) AS rn
           FROM m WHERE mean IS NOT NULL)
SELECT state_code, variable, year, month, label FROM l WHERE rn <= 60"""

CALENDAR_MONTH_BASELINE_SQL = f"""
SELECT state_code, month, avg(arithmetic_mean) AS mean, count(*) AS rows
FROM ({q.weather_rows()}) WHERE variable = 'TEMP' AND year = 2016 AND arithmetic_mean IS NOT NULL
GROUP BY ALL"""

CONSECUTIVE_YEAR_TEMPERATURE_CHANGE_SQL = f"""
WITH m AS (SELECT state_code, year, month, avg(arithmetic_mean) AS mean
           FROM ({q.weather_rows()}) WHERE variable = 'TEMP' GROUP BY ALL)
SELECT a.state_code, a.year, a.month, a.mean AS mean_temp, b.mean AS previous_mean_temp,
       a.mean - b.mean AS change
FROM m a JOIN m b ON a.state_code = b.state_code AND a.month = b.month AND b.year = a.year - 1
WHERE a.year BETWEEN 2013 AND 2017 AND a.mean IS NOT NULL AND b.mean IS NOT NULL"""

GENERATE_FORECAST_GRID_SQL = f"""
WITH s AS (SELECT DISTINCT state_code FROM ({REGIONS_WITH_HISTORY_SQL}))
SELECT state_code, CAST(m AS INTEGER) AS month, 2018 AS year FROM s, range(1, 13) t(m)"""

GRID_REGIONS_WITHOUT_HISTORY_SQL = f"""
WITH g AS (SELECT state_code, count(*) AS grid_months FROM (SELECT DISTINCT state_code, month, year FROM state_grid
           WHERE state_code IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12)
           GROUP BY state_code),
     s AS (SELECT unnest(['44201','42401','42101','42602','88502','88101','WIND','TEMP','RH_DP','PRESS']) AS series),
     h AS ({REGIONS_WITH_HISTORY_SQL})
SELECT g.state_code, s.series, g.grid_months FROM g, s
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.state_code = g.state_code AND h.series = s.series)"""

LOAD_FORECAST_GRID_SQL = """
SELECT DISTINCT state_code, month, year FROM state_grid
WHERE state_code IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12"""

LOAD_COUNTY_GRID_SQL = """
SELECT DISTINCT state_code, county_code, month, year FROM county_grid
WHERE state_code IS NOT NULL AND county_code IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND month BETWEEN 1 AND 12"""
