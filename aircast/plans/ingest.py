"""Load jobs: typed reading tables, their quarantine, and the latest revision of each reading.

A load checks the raw columns by name (footers only), splits the rows into
typed readings and rejected rows, and writes both.  Typed readings are
partitioned by series and year, so later jobs that need a few pollutants or
years read only those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aircast.operators.dedup import COMPARABLE_PARAMETERS, comparable_weather, latest_revisions
from aircast.plans import sqltext as q
from aircast.sources import readings as rd
from aircast.sources import tables
from aircast.sources.sinks import matching
from aircast.sources.storage import materialize, new_folder, session_setting
from aircast.sources.store import read_keyed, upsert_by_key

NATURAL_KEY = (
    "state_code",
    "county_code",
    "site_num",
    "parameter",
    "poc",
    "date_local",
    "sample_duration",
    "event_type",
)

#: Shuffled size of the parts that readings are sorted in.  In memory they take about ten times as much.
SORTED_PART = "16m"

POLLUTANT_TYPED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("state_code", "county_code", "site_num")]
    + [T.StructField("parameter", T.StringType()), T.StructField("poc", T.IntegerType())]
    + [T.StructField("date_local", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month")]
    + [T.StructField(c, T.StringType()) for c in ("sample_duration", "event_type")]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("observation_count", "observation_percent", "max_value", "max_hour", "arithmetic_mean")
    ]
    + [T.StructField("date_of_last_change", T.DateType())]
)

WEATHER_TYPED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("state_code", "county_code", "site_num")]
    + [T.StructField(c, T.StringType()) for c in ("variable", "parameter_code", "units_of_measure")]
    + [T.StructField("date_local", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in ("year", "month")]
    + [T.StructField("arithmetic_mean", T.DoubleType()), T.StructField("date_of_last_change", T.DateType())]
)


def load_readings(
    raw: DataFrame, kind: str, out_path: str, quarantine_path: str
) -> None:
    """Write the typed readings and the quarantined rows of one raw table.

    ``kind`` is 'pollutant' or 'weather'.  Both outputs are replaced on a
    rerun.  Typed rows are partitioned by series and year.
    """
    if kind == "pollutant":
        typed = rd.typed_pollutant_readings(raw, rd.SITE)
        part = ["parameter", "year"]
    elif kind == "weather":
        typed = rd.typed_weather_readings(raw, rd.SITE)
        part = ["variable", "year"]
    else:
        raise ValueError(f"kind must be 'pollutant' or 'weather', not {kind!r}")
    typed.hint("rebalance", *part).write.mode("overwrite").partitionBy(*part).parquet(out_path)
    rd.rejected_rows(raw, kind, rd.SITE).write.mode("overwrite").parquet(quarantine_path)


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    if kind == "pollutant":
        raw, schema = tables.read_pollutant_daily(spark, data_dir), POLLUTANT_TYPED_SCHEMA
    else:
        raw, schema = tables.read_weather_daily(spark, data_dir), WEATHER_TYPED_SCHEMA
    root = new_folder(spark, f"{kind}_readings")
    load_readings(raw, kind, f"{root}/typed", f"{root}/rejected")
    return spark.read.schema(schema).parquet(f"{root}/typed").select(*schema.fieldNames())


def ingest_pollutant_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated daily pollutant readings, stored by pollutant and year."""
    return _ingest(spark, data_dir, "pollutant")


def ingest_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated daily weather readings, stored by weather group and year."""
    return _ingest(spark, data_dir, "weather")


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw pollutant or weather row that cannot be typed, with the reason."""
    p = rd.rejected_rows(tables.read_pollutant_daily(spark, data_dir), "pollutant", rd.SITE)
    w = rd.rejected_rows(tables.read_weather_daily(spark, data_dir), "weather", rd.SITE)
    return p.unionByName(w)


def merge_latest_readings(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Upsert typed pollutant readings into the store at ``path`` by natural key.

    The newest revision of each reading wins (see
    :func:`aircast.operators.dedup.latest_revisions`); merging the same rows
    again changes nothing.  A few late rows write a few rows, however large
    the store is.  More rows are sorted in more parts, not in larger ones.
    """
    with session_setting(updates.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SORTED_PART):
        batch, current = latest_revisions(updates, NATURAL_KEY), read_keyed(spark, path)
        if current is not None:
            batch = materialize(batch)
            stored = matching(matching(current, batch, ["parameter", "year"], "left_semi"), batch, list(NATURAL_KEY), "left_semi")
            batch = latest_revisions(batch.unionByName(stored.select(*batch.columns)), NATURAL_KEY)
        upsert_by_key(spark, path, batch.select(*POLLUTANT_TYPED_SCHEMA.fieldNames()), NATURAL_KEY, ["parameter", "year"])


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every valid daily pollutant reading, merged into a fresh store."""
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, data_dir), rd.SITE)
    path = new_folder(spark, "latest_readings")
    merge_latest_readings(spark, path, typed)
    return read_keyed(spark, path)


def comparable_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings cleaned to one quantity and unit per group and the latest revision of each."""
    return comparable_weather(tables.read_table(spark, data_dir, "weather_daily", columns=(*tables.WEATHER_RAW_COLUMNS, "poc", "sample_duration")))


# ---------------------------------------------------------------- SQL statements

INGEST_POLLUTANT_READINGS_SQL = q.pollutant_rows(("state_code", "county_code", "site_num"))
INGEST_WEATHER_READINGS_SQL = f"""
SELECT state_code, county_code, site_num, variable, parameter_code, units_of_measure, date_local, year, month,
       arithmetic_mean, date_of_last_change
FROM ({q.weather_rows(('state_code', 'county_code', 'site_num'))})"""


def _rejected_sql(table: str, source: str) -> str:
    date_ok = "(regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL)"
    codes_ok = " AND ".join(
        f"regexp_full_match(coalesce({c}, ''), '[0-9]+')" for c in ("state_code", "county_code", "site_num")
    )
    return f"""
SELECT '{source}' AS source, CASE WHEN NOT coalesce({date_ok}, false) THEN 'bad_date' ELSE 'bad_code' END AS reason,
       state_code, county_code, site_num, parameter_code, date_local
FROM {table} WHERE NOT coalesce({date_ok}, false) OR NOT ({codes_ok})"""


REJECTED_READINGS_SQL = _rejected_sql("pollutant_daily", "pollutant") + " UNION ALL " + _rejected_sql(
    "weather_daily", "weather"
)

LATEST_READINGS_SQL = f"""
WITH t AS ({q.pollutant_rows(('state_code', 'county_code', 'site_num'))}),
     r AS (SELECT *, row_number() OVER (
             PARTITION BY state_code, county_code, site_num, parameter, poc, date_local, sample_duration, event_type
             ORDER BY date_of_last_change DESC, arithmetic_mean DESC NULLS LAST, max_value DESC NULLS LAST,
                      observation_count DESC NULLS LAST, observation_percent DESC NULLS LAST,
                      max_hour DESC NULLS LAST) AS rn FROM t)
SELECT state_code, county_code, site_num, parameter, poc, date_local, year, month, sample_duration, event_type,
       observation_count, observation_percent, max_value, max_hour, arithmetic_mean, date_of_last_change
FROM r WHERE rn = 1"""

_COMPARABLE = ", ".join(f"('{variable}', '{code}')" for variable, code in COMPARABLE_PARAMETERS.items())
COMPARABLE_WEATHER_READINGS_SQL = f"""
WITH typed AS (
  SELECT CAST(state_code AS INT) AS state_code, CAST(county_code AS INT) AS county_code, CAST(site_num AS INT) AS site_num,
         variable, poc, CAST(date_local AS DATE) AS date_local, sample_duration,
         CASE WHEN isnan(arithmetic_mean) THEN NULL WHEN units_of_measure = 'Degrees Centigrade' THEN arithmetic_mean * 9 / 5 + 32
              ELSE arithmetic_mean END AS value,
         CASE WHEN units_of_measure = 'Degrees Centigrade' THEN 'Degrees Fahrenheit' ELSE units_of_measure END AS unit,
         date_of_last_change
  FROM weather_daily
  WHERE regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(state_code, '[0-9]+') AND regexp_full_match(county_code, '[0-9]+') AND regexp_full_match(site_num, '[0-9]+')
    AND (variable, parameter_code) IN ({_COMPARABLE}))
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num, variable, poc, date_local, sample_duration
                           ORDER BY date_of_last_change DESC, value DESC NULLS LAST, unit) = 1"""
