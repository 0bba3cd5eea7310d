"""Keeping the feature table current as new and revised readings arrive.

Each run reads the mark left by the previous run (the latest
``date_of_last_change`` it processed), finds the region-months touched by
rows changed since, recomputes exactly those months from every row received
so far and merges them into the stored table by key.  Months that no longer
qualify lose their rows.  The mark is written only after the table commit,
and a recomputation starts from all received rows rather than from deltas,
so a run repeated after a stop neither loses nor double-counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.operators import panel
from aircast.plans.features import COUNTY_STATE, HISTORY_YEARS, _level_keys, pollutant_readings, weather_readings
from aircast.schemas import feature_schema
from aircast.sources import tables
from aircast.sources.storage import materialize, new_folder, read_if_exists
from aircast.sources.store import read_keyed, upsert_by_key

MARK_SCHEMA = T.StructType([T.StructField("mark", T.DateType())])

# Change-date boundaries of the successive runs of the refresh job; the last
# run takes everything.
REFRESH_RUNS = ("2014-12-31", "2016-06-30", None)


def read_mark(spark: SparkSession, store: str):
    df = read_if_exists(spark, f"{store}/_mark", MARK_SCHEMA)
    if df is None:
        return None
    rows = df.collect()
    return rows[0]["mark"] if rows else None


def refresh_features(
    spark: SparkSession,
    pollutant_raw: DataFrame,
    weather_raw: DataFrame,
    store: str,
    upto: str | None = None,
    level: str = "state",
    years: tuple[int, int] = HISTORY_YEARS,
    state: int | None = None,
) -> DataFrame:
    """One refresh run; returns the stored feature table.

    ``upto`` bounds the rows received so far by change date (None: all).
    ``level`` is the geography and ``state`` optionally keeps one state.
    The table lives in ``<store>/features``, the mark in ``<store>/_mark``.
    """
    keys = _level_keys(level)
    month_key = [*keys, "year", "month"]
    table = f"{store}/features"
    dolc = F.col("date_of_last_change")
    if upto is not None:
        pollutant_raw = pollutant_raw.where(dolc <= F.lit(upto).cast("date"))
        weather_raw = weather_raw.where(dolc <= F.lit(upto).cast("date"))
    mark = read_mark(spark, store)
    new_p, new_w = pollutant_raw, weather_raw
    if mark is not None:
        new_p = pollutant_raw.where(dolc > F.lit(mark))
        new_w = weather_raw.where(dolc > F.lit(mark))
    touched = (
        pollutant_readings(new_p, level, years, state)
        .select(*month_key)
        .unionByName(weather_readings(new_w, level, years, state).select(*month_key))
        .distinct()
    )
    touched = materialize(touched)
    span = touched.agg(F.min(F.col("year") * 100 + F.col("month")), F.max(F.col("year") * 100 + F.col("month")))
    first, last = span.collect()[0]
    current = read_keyed(spark, table)
    if first is None:
        _write_mark(spark, pollutant_raw, weather_raw, mark, store)
        return current if current is not None else spark.createDataFrame([], feature_schema(keys))
    # Only the span of touched months is read again: a range on the date
    # text that Parquet checks against row-group statistics, then the exact
    # months by a semi-join with the (small) set of touched months.
    lo, hi = f"{first // 100:04d}-{first % 100:02d}-01", f"{last // 100:04d}-{last % 100:02d}-31"
    in_span = (F.col("date_local") >= F.lit(lo)) & (F.col("date_local") <= F.lit(hi))
    p = pollutant_readings(pollutant_raw.where(in_span), level, years, state).join(touched, month_key, "left_semi")
    w = weather_readings(weather_raw.where(in_span), level, years, state).join(touched, month_key, "left_semi")
    rows = panel.feature_table(panel.monthly_pollutant_stats(p, keys), panel.weather_features(w, keys), keys)
    key = ["parameter", *month_key]
    stale = None
    if current is not None:
        stale = current.join(touched, month_key, "left_semi").select(*key)
    upsert_by_key(spark, table, rows, key, ["parameter"], delete_keys=stale)
    _write_mark(spark, pollutant_raw, weather_raw, mark, store)
    return read_keyed(spark, table)


def _write_mark(spark: SparkSession, pollutant_raw: DataFrame, weather_raw: DataFrame, mark, store: str) -> None:
    """Record the latest change date received, after the table commit."""
    dolc = F.col("date_of_last_change")
    latest = pollutant_raw.select(F.max(dolc).alias("m")).unionByName(weather_raw.select(F.max(dolc).alias("m")))
    new_mark = latest.agg(F.max("m").alias("mark"))
    if mark is not None:
        new_mark = new_mark.select(F.greatest(F.col("mark"), F.lit(mark)).alias("mark"))
    new_mark.write.mode("overwrite").parquet(f"{store}/_mark")


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state feature table kept current over successive refresh runs, after the last run."""
    p = tables.read_pollutant_daily(spark, data_dir)
    w = tables.read_weather_daily(spark, data_dir)
    store = new_folder(spark, "feature_refresh")
    out = None
    for upto in REFRESH_RUNS:
        out = refresh_features(spark, p, w, store, upto)
    return out


def county_incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county feature table of state 6 kept current over successive refresh runs."""
    p = tables.read_pollutant_daily(spark, data_dir)
    w = tables.read_weather_daily(spark, data_dir)
    store = new_folder(spark, "county_feature_refresh")
    out = None
    for upto in REFRESH_RUNS:
        out = refresh_features(spark, p, w, store, upto, level="county", state=COUNTY_STATE)
    return out
