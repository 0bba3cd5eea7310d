"""Restart and rerun: resumable forecast chain, incremental refresh, streams stopped midway."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from aircast.plans import features
from aircast.plans.forecast import forecast_air_quality
from aircast.plans.refresh import refresh_features
from aircast.sources import tables
from aircast.sources.store import read_keyed
from aircast.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_frame


def test_chain_resumes_without_recomputing_committed_stages(spark, sf0001, scratch):
    p = tables.read_pollutant_daily(spark, sf0001)
    w = tables.read_weather_daily(spark, sf0001)
    grid = tables.read_state_grid(spark, sf0001)
    out = f"{scratch}/chain"
    first = forecast_air_quality(spark, p, w, grid, out, stop_after="weather_forecast")
    assert set(first) == {"features", "weather_forecast"}
    full = forecast_air_quality(spark, p, w, grid, out)
    rows = sorted(tuple(r) for r in full["aqi"].collect())
    # Committed stages are read back, not recomputed: empty inputs give the same answer.
    again = forecast_air_quality(spark, p.limit(0), w.limit(0), grid, out)
    assert sorted(tuple(r) for r in again["aqi"].collect()) == rows
    from aircast.plans.forecast import run_in_region_batches
    from aircast import schemas

    def must_not_run(_cond):
        raise AssertionError("a committed batch was computed again")

    again_batches = run_in_region_batches(spark, f"{out}/pollutant_forecast", ("state_code",), 4, must_not_run,
                                          "parameter", schemas.pollutant_forecast_schema(("state_code",)))
    assert again_batches.count() == full["pollutant_forecast"].count()
    for stage in ("features", "weather_forecast", "combined", "aqi"):
        assert os.path.exists(f"{out}/{stage}/_SUCCESS")
    g = full["aqi"]
    assert g.where(F.col("global_aqi") != F.greatest(*[F.col(c) for c in g.columns if c.startswith("aqi_")])).count() == 0
    assert g.count() == grid.distinct().count()


def test_refresh_equals_full_build_for_any_boundaries(spark, sf001, scratch):
    p = tables.read_pollutant_daily(spark, sf001)
    w = tables.read_weather_daily(spark, sf001)
    expected = duckdb_frame(sf001, features.STATE_FEATURE_TABLES_SQL)
    for i, marks in enumerate([("2013-06-30", "2015-01-01", None), (None,)]):
        store = f"{scratch}/refresh{i}"
        for upto in marks:
            out = refresh_features(spark, p, w, store, upto)
        out = refresh_features(spark, p, w, store, None)
        assert_same_rows(out, expected)


def _split_files(spark, src: str, dest: str, name: str, parts: int) -> list[str]:
    df = spark.read.parquet(f"{src}/{name}.parquet")
    tmp = f"{dest}/_{name}"
    df.repartition(parts).write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return [os.path.join(tmp, f) for f in files]


def test_stream_restart_gives_batch_result(spark, sf001, scratch):
    files = _split_files(spark, sf001, scratch, "pollutant_daily", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(f"{sf001}/pollutant_daily.parquet").schema
    store = f"{scratch}/store"
    key = ["parameter", "state_code", "year", "month"]
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, landing)
        stream = jobs.monthly_pollutant_stats_stream(jobs.reading_stream(spark, landing, schema, max_files=1))
        jobs.run_to_table(stream, f"{store}/_checkpoint", jobs._keyed_merge(f"{store}/table", key, ["parameter"]))
    got = read_keyed(spark, f"{store}/table")
    assert_same_rows(got, duckdb_frame(sf001, features.MONTHLY_POLLUTANT_STATS_SQL))


def test_replayed_latest_batch_changes_nothing(spark, sf0001, scratch):
    from aircast.plans.ingest import merge_latest_readings
    from aircast.sources import readings as rd

    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, sf0001), rd.SITE)
    path = f"{scratch}/latest"
    halves = typed.randomSplit([0.5, 0.5], seed=3)
    merge_latest_readings(spark, path, halves[1])
    merge_latest_readings(spark, path, halves[0])
    merge_latest_readings(spark, path, halves[0])
    from aircast.plans.ingest import LATEST_READINGS_SQL

    assert_same_rows(read_keyed(spark, path), duckdb_frame(sf0001, LATEST_READINGS_SQL))


def test_late_rows_revise_a_published_day(spark, scratch):
    from tests import rows

    landing = f"{scratch}/landing_daily"
    first = rows.pollutant(spark, [dict(parameter_code="44201", first_max_value=0.063, date_local="2016-07-04")])
    late = rows.pollutant(spark, [dict(parameter_code="42602", first_max_value=231.0, date_local="2016-07-04"),
                                  dict(parameter_code="44201", first_max_value=0.063, date_local="2016-07-05")])
    store = f"{scratch}/daily_store"
    key = ["state_code", "county_code", "date_local"]
    for i, batch in enumerate((first, late)):
        batch.coalesce(1).write.parquet(f"{landing}/part{i}")
        for name in os.listdir(f"{landing}/part{i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{landing}/part{i}/{name}", f"{landing}/file{i}.parquet")
        stream = jobs.daily_county_aqi_stream(jobs.reading_stream(spark, landing, first.schema, "file*.parquet"))
        jobs.run_to_table(stream, f"{store}/_checkpoint", jobs._keyed_merge(f"{store}/table", key, ["year"]))
        got = {str(r["date_local"]): r for r in read_keyed(spark, f"{store}/table").collect()}
        if i == 0:
            assert got["2016-07-04"]["defining_parameter"] == "44201" and got["2016-07-04"]["n_parameters"] == 1
    assert got["2016-07-04"]["defining_parameter"] == "42602" and got["2016-07-04"]["aqi"] == 126.0
    assert got["2016-07-04"]["n_parameters"] == 2 and "2016-07-05" in got


def test_feature_stream_over_many_batches_and_a_restart(spark, sf0001, scratch):
    p_files = _split_files(spark, sf0001, scratch, "pollutant_daily", 3)
    w_files = _split_files(spark, sf0001, scratch, "weather_daily", 3)
    p_land, w_land = f"{scratch}/p_land", f"{scratch}/w_land"
    os.makedirs(p_land)
    os.makedirs(w_land)
    p_schema = spark.read.parquet(f"{sf0001}/pollutant_daily.parquet").schema
    w_schema = spark.read.parquet(f"{sf0001}/weather_daily.parquet").schema
    store = f"{scratch}/feature_stream"
    # Weather arrives late: months gain their fourth group only in the second run.
    for p_batch, w_batch in ((p_files, w_files[:1]), ([], w_files[1:])):
        for f in p_batch:
            shutil.copy(f, p_land)
        for f in w_batch:
            shutil.copy(f, w_land)
        stream = jobs.monthly_series_stream(
            jobs.reading_stream(spark, p_land, p_schema, max_files=1),
            jobs.reading_stream(spark, w_land, w_schema, max_files=1),
        )
        jobs.run_to_table(stream, f"{store}/_checkpoint", jobs.feature_refresh_merge(store))
    got = read_keyed(spark, f"{store}/features")
    assert_same_rows(got, duckdb_frame(sf0001, features.STATE_FEATURE_TABLES_SQL))


def test_county_refresh_equals_full_county_build(spark, sf0001, scratch):
    p = tables.read_pollutant_daily(spark, sf0001)
    w = tables.read_weather_daily(spark, sf0001)
    store = f"{scratch}/county_refresh"
    for upto in ("2015-12-31", None):
        out = refresh_features(spark, p, w, store, upto, level="county")
    expected = duckdb_frame(sf0001, features._features_sql(features.COUNTY, features.COUNTY, None))
    assert_same_rows(out, expected)
