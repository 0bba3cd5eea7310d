"""Stores and stages after a stop, with null keys, and tables in many part files."""

from __future__ import annotations

import os

import pytest

from aircast.functions.validate import is_all_digits, is_valid_date
from aircast.plans.features import MONTHLY_POLLUTANT_STATS_SQL
from aircast.plans.forecast import require_settings
from aircast.plans.ingest import merge_latest_readings
from aircast.sources import readings, tables
from aircast.sources.sinks import write_partitioned
from aircast.sources.storage import is_committed
from aircast.sources.store import read_keyed
from aircast.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_frame


def test_merging_rows_with_null_key_parts_again_changes_nothing(spark, sf0001, scratch):
    typed = readings.typed_pollutant_readings(tables.read_pollutant_daily(spark, sf0001), readings.SITE)
    some = typed.limit(50).selectExpr(*[f"cast(null as string) {c}" if c == "event_type" else c for c in typed.columns]).cache()
    path = f"{scratch}/store"
    read = lambda: sorted(map(str, read_keyed(spark, path).collect()))
    merge_latest_readings(spark, path, some)
    once = read()
    merge_latest_readings(spark, path, some)
    assert read() == once and once


def test_a_stage_stopped_while_writing_is_redone_and_then_finished(spark, scratch):
    path, rows = f"{scratch}/stage", spark.range(6).selectExpr("id", "id % 2 AS part")
    write_partitioned(rows.withColumn("id", rows.id + 100), path, ["part"])
    os.remove(f"{path}/_SUCCESS")  # as a stop before the commit leaves it
    assert not is_committed(spark, path)
    write_partitioned(rows, path, ["part"], replace_all=True)
    assert is_committed(spark, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(6))


def test_a_rerun_with_other_settings_is_an_error(spark, scratch):
    require_settings(spark, f"{scratch}/settings", {"region_batches": 2})
    require_settings(spark, f"{scratch}/settings", {"region_batches": 2})
    with pytest.raises(ValueError, match="other settings"):
        require_settings(spark, f"{scratch}/settings", {"region_batches": 3})


def test_a_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/pollutant_daily.parquet").repartition(3).write.parquet(f"{scratch}/pollutant_daily.parquet")
    assert_same_rows(jobs.streaming_monthly_pollutant_stats(spark, scratch), duckdb_frame(sf0001, MONTHLY_POLLUTANT_STATS_SQL))


def test_line_breaks_and_overflow_are_invalid(spark):
    rows = spark.createDataFrame([("2016-07-04\n", "06\n"), ("2016-07-04", "99999999999"), ("2016-02-30", "06")], "d string, c string")
    assert [tuple(r) for r in rows.select(is_valid_date("d"), is_all_digits("c")).collect()] == [(False, False), (True, False), (False, True)]
