"""Sinks: partition replacement, shards, text export and named stage tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from aircast.plans.exports import export_feature_tables, export_schema
from aircast.schemas import feature_schema
from aircast.sources.sinks import (
    gather_shards,
    read_csv_by_key,
    read_stage_table,
    write_partitioned,
    write_shards,
    write_stage_table,
)
from aircast.sources.tables import MissingColumnsError

SCHEMA = "parameter string, state_code int, month int, prediction double"


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("parameter", "state_code", "month", "prediction").collect())


def test_rewriting_one_partition_leaves_others(spark, scratch):
    path = f"{scratch}/p"
    rows = spark.createDataFrame([("44201", 1, 1, 1.0), ("42401", 1, 1, 2.0)], SCHEMA)
    write_partitioned(rows, path, ["parameter"])
    write_partitioned(rows.where("parameter = '44201'"), path, ["parameter"])
    assert _read(spark, path) == [("42401", 1, 1, 2.0), ("44201", 1, 1, 1.0)]


def test_shards_gathered_whatever_exists(spark, scratch):
    import shutil

    path = f"{scratch}/s"
    rows = spark.createDataFrame([("x", s, 1, float(s)) for s in range(1, 26)], SCHEMA)
    write_shards(rows, path, "parameter", "state_code", 10)
    shutil.rmtree(f"{path}/parameter=x/shard=2")
    got = gather_shards(spark, path, T._parse_datatype_string(SCHEMA))
    assert sorted(r["state_code"] for r in got.collect()) == list(range(1, 11)) + list(range(21, 26))


def _features(spark):
    schema = feature_schema(("state_code",))
    vals = [("44201", 6, 2015, m, *[float(m)] * 9) for m in (3, 1, 2)] + [("42401", 4, 2014, 1, *[1.0] * 9)]
    return spark.createDataFrame(vals, schema)


def test_csv_export_sorted_and_refuses_existing_path(spark, scratch):
    path = f"{scratch}/csv"
    export_feature_tables(_features(spark), path)
    back = read_csv_by_key(spark, path, export_schema())
    assert sorted(r["month"] for r in back.where("parameter = '44201'").collect()) == [1, 2, 3]
    text = spark.read.text(f"{path}/parameter=44201").collect()
    assert text[0][0].startswith("state_code,month,year,observation_count")
    assert [line[0].split(",")[1] for line in text[1:]] == ["1", "2", "3"]
    with pytest.raises(AnalysisException):
        export_feature_tables(_features(spark), path)
    export_feature_tables(_features(spark), path, overwrite=True)


def test_stage_table_binds_by_name_and_fails_on_missing_column(spark, scratch):
    schema = feature_schema(("state_code",))
    write_stage_table(_features(spark), "stage_ok", f"{scratch}/ok", schema)
    assert read_stage_table(spark, "stage_ok", schema).count() == 4
    reordered = _features(spark).select(*reversed(schema.fieldNames()))
    reordered.write.parquet(f"{scratch}/rev")
    back = read_stage_table(spark, "stage_rev", schema, f"{scratch}/rev")
    assert back.schema == schema and back.count() == 4
    _features(spark).drop("am_press").write.parquet(f"{scratch}/short")
    with pytest.raises(MissingColumnsError):
        read_stage_table(spark, "stage_short", schema, f"{scratch}/short")
