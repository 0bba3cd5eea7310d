"""Structured Streaming jobs that keep monthly and daily tables current.

Readings arrive as files in any order and batching, including rows for
long-past months and later revisions, so no month is ever closed: the
aggregations keep their state without a watermark.  That state holds one
entry per output key (region-month or county-day), never per reading.

Each job writes through ``foreachBatch`` into a keyed Parquet table:
every micro-batch's changed rows replace the stored rows of equal key.  A
replayed micro-batch therefore rewrites the same values, and together with
the query checkpoint a restart after a stop neither loses nor double-counts
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions.aqi import aqi_subindex_by_code
from aircast.operators import panel
from aircast.plans.features import COUNTY, COUNTY_STATE, HISTORY_YEARS, STATE
from aircast.plans.ingest import merge_latest_readings
from aircast.sources import readings as rd
from aircast.sources.storage import is_folder, new_folder
from aircast.sources.store import read_keyed, upsert_by_key


def reading_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """A stream of raw reading files (Parquet) arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_to_table(
    stream: DataFrame,
    checkpoint: str,
    merge: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    available_now: bool = True,
):
    """Start ``stream`` with ``merge`` as its batch sink; with ``available_now``
    process what has arrived and return when done."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _keyed_merge(path: str, key: Sequence[str], partition_by: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_by_key(batch.sparkSession, path, batch, key, partition_by)

    return merge


# ---------------------------------------------------------------- monthly statistics


def monthly_pollutant_stats_stream(raw: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    typed = rd.typed_pollutant_readings(raw, keys)
    return panel.monthly_pollutant_stats(typed, keys)


def monthly_weather_means_stream(raw: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    typed = rd.typed_weather_readings(raw, keys)
    return panel.monthly_weather_means(typed, keys)


def daily_county_aqi_stream(raw: DataFrame) -> DataFrame:
    """Daily county index as a streaming aggregation (no distinct aggregate needed)."""
    typed = rd.typed_pollutant_readings(raw, COUNTY)
    sub = aqi_subindex_by_code(F.col("max_value"), F.col("parameter"))
    scored = typed.select(*COUNTY, "date_local", "parameter", sub.alias("subindex")).where(
        F.col("subindex").isNotNull()
    )
    best = F.max(F.struct(F.col("subindex"), (-F.col("parameter").cast("int")).alias("neg_code")))
    agg = scored.groupBy(*COUNTY, "date_local").agg(best.alias("_best"), F.collect_set("parameter").alias("_codes"))
    return agg.select(
        *COUNTY,
        "date_local",
        F.col("_best.subindex").alias("aqi"),
        F.lpad((-F.col("_best.neg_code")).cast("string"), 5, "0").alias("defining_parameter"),
        F.size("_codes").cast("int").alias("n_parameters"),
        F.year("date_local").alias("year"),
    )


# ---------------------------------------------------------------- feature table


def monthly_series_stream(
    pollutant_raw: DataFrame,
    weather_raw: DataFrame,
    years: tuple[int, int] = HISTORY_YEARS,
    keys: Sequence[str] = STATE,
    state: int | None = None,
) -> DataFrame:
    """Both reading streams reduced to one running aggregate per region-month and series.

    ``kind`` is 'pollutant' (series = code) or 'weather' (series = group);
    ``rows`` counts rows so that a weather group with only null values still
    marks the month as covered.  ``keys`` is the geography, ``state``
    optionally keeps one state.
    """
    keys = list(keys)
    p = rd.typed_pollutant_readings(pollutant_raw, keys, years)
    w = rd.typed_weather_readings(weather_raw, keys, years)
    if state is not None:
        p = p.where(F.col("state_code") == F.lit(state))
        w = w.where(F.col("state_code") == F.lit(state))
    p = p.select(
        F.lit("pollutant").alias("kind"), F.col("parameter").alias("series"), *keys, "year", "month",
        *panel.POLLUTANT_MEASURES,
    )
    w = w.select(
        F.lit("weather").alias("kind"), F.col("variable").alias("series"), *keys, "year", "month",
        *[F.lit(None).cast("double").alias(m) for m in panel.POLLUTANT_MEASURES[:-1]],
        F.col("arithmetic_mean"),
    )
    return p.unionByName(w).groupBy("kind", "series", *keys, "year", "month").agg(
        *[F.avg(m).alias(m) for m in panel.POLLUTANT_MEASURES], F.count(F.lit(1)).alias("rows")
    )


def features_from_monthly(monthly: DataFrame, keys: Sequence[str] = STATE) -> DataFrame:
    """Feature rows from stored per-series monthly aggregates (same rules as the batch job)."""
    keys = list(keys)
    pol = monthly.where(F.col("kind") == "pollutant").select(
        F.col("series").alias("parameter"), *keys, "year", "month", *panel.POLLUTANT_MEASURES
    )
    wea = monthly.where(F.col("kind") == "weather").select(
        F.col("series").alias("variable"), *keys, "year", "month", F.col("arithmetic_mean").alias("mean"), "rows"
    )
    return panel.feature_table(pol, panel.weather_features_from_monthly(wea, keys), keys)


def feature_refresh_merge(store: str, keys: Sequence[str] = STATE) -> Callable[[DataFrame, int], None]:
    """Batch sink: merge changed monthly aggregates, then rebuild the months they touch."""
    keys = list(keys)
    monthly_path = f"{store}/monthly"
    features_path = f"{store}/features"
    month_key = [*keys, "year", "month"]

    def merge(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.checkpoint(eager=True)
        upsert_by_key(spark, monthly_path, batch, ["kind", "series", *month_key], ["kind"])
        touched = batch.select(*month_key).distinct()
        monthly = read_keyed(spark, monthly_path)
        rows = features_from_monthly(monthly.join(touched, month_key, "left_semi"), keys)
        current = read_keyed(spark, features_path)
        stale = None
        if current is not None:
            stale = current.join(touched, month_key, "left_semi").select("parameter", *month_key)
        upsert_by_key(spark, features_path, rows, ["parameter", *month_key], ["parameter"], delete_keys=stale)

    return merge


# ---------------------------------------------------------------- jobs over a folder


def _raw_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream: its folder of part files, or its single file among others."""
    schema, path = _raw_schema(spark, data_dir, name), f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return reading_stream(spark, path, schema)
    return reading_stream(spark, data_dir, schema, f"{name}.parquet")


def streaming_monthly_pollutant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pollutant statistics per state kept current from a stream of daily readings."""
    store = new_folder(spark, "stream_pollutant_stats")
    stream = monthly_pollutant_stats_stream(_stream(spark, data_dir, "pollutant_daily"))
    key = ["parameter", "state_code", "year", "month"]
    run_to_table(stream, f"{store}/_checkpoint", _keyed_merge(f"{store}/table", key, ["parameter"]))
    return read_keyed(spark, f"{store}/table")


def streaming_weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather means per group and state kept current from a stream of daily readings."""
    store = new_folder(spark, "stream_weather_means")
    stream = monthly_weather_means_stream(_stream(spark, data_dir, "weather_daily"))
    key = ["variable", "state_code", "year", "month"]
    run_to_table(stream, f"{store}/_checkpoint", _keyed_merge(f"{store}/table", key, ["variable"]))
    return read_keyed(spark, f"{store}/table")


def streaming_daily_county_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily county index published as readings stream in; late rows revise their day."""
    store = new_folder(spark, "stream_daily_aqi")
    stream = daily_county_aqi_stream(_stream(spark, data_dir, "pollutant_daily"))
    key = [*COUNTY, "date_local"]
    run_to_table(stream, f"{store}/_checkpoint", _keyed_merge(f"{store}/table", key, ["year"]))
    return read_keyed(spark, f"{store}/table").drop("year")


def latest_readings_merge(path: str) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, _epoch: int) -> None:
        merge_latest_readings(batch.sparkSession, path, batch)

    return merge


def streaming_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings kept at their latest revision as new and revised rows stream in."""
    store = new_folder(spark, "stream_latest_readings")
    typed = rd.typed_pollutant_readings(_stream(spark, data_dir, "pollutant_daily"), rd.SITE)
    run_to_table(typed, f"{store}/_checkpoint", latest_readings_merge(f"{store}/table"), output_mode="append")
    return read_keyed(spark, f"{store}/table")


def streaming_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state feature table maintained from pollutant and weather reading streams."""
    store = new_folder(spark, "stream_features")
    stream = monthly_series_stream(_stream(spark, data_dir, "pollutant_daily"), _stream(spark, data_dir, "weather_daily"))
    run_to_table(stream, f"{store}/_checkpoint", feature_refresh_merge(store))
    return read_keyed(spark, f"{store}/features")


def county_streaming_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county feature table of state 6 maintained from pollutant and weather reading streams."""
    store = new_folder(spark, "stream_county_features")
    stream = monthly_series_stream(
        _stream(spark, data_dir, "pollutant_daily"),
        _stream(spark, data_dir, "weather_daily"),
        keys=COUNTY,
        state=COUNTY_STATE,
    )
    run_to_table(stream, f"{store}/_checkpoint", feature_refresh_merge(store, COUNTY))
    return read_keyed(spark, f"{store}/features")

