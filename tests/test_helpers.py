"""Grid and stage files, and the small panel helpers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions.validate import with_year_month
from aircast.operators import panel, trend
from aircast.sources import files


def test_grid_with_and_without_header(spark, scratch):
    with open(f"{scratch}/g1.csv", "w") as f:
        f.write("state_code,month,year\n6,1,2018\n6,2,2018\n")
    with open(f"{scratch}/g2.csv", "w") as f:
        f.write("6,1,2018\n")
    assert files.read_forecast_grid(spark, f"{scratch}/g1.csv").count() == 2
    assert files.read_forecast_grid(spark, f"{scratch}/g2.csv", header=False).count() == 1
    assert files.read_forecast_grid(spark, f"{scratch}/g1.csv", header=False).count() == 2


def test_csv_write_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    files.write_csv(df, f"{scratch}/out", single_file=True)
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        files.write_csv(df, f"{scratch}/out")
    back = files.read_stage_csv(spark, f"{scratch}/out", T._parse_datatype_string("a int, b double"))
    assert back.collect()[0]["b"] == 2.0


def test_panel_helpers(spark):
    df = spark.createDataFrame([("6", "2015-03-04", None), ("x", "2015-13-01", 1.0)], "s string, date_local string, v double")
    out = with_year_month(df).collect()
    assert (out[0]["year"], out[0]["month"]) == (2015, 3) and out[1]["year"] is None
    cast = panel.cast_columns(df, T._parse_datatype_string("s int, v double")).collect()
    assert [r["s"] for r in cast] == [6, None]
    filled = panel.fill_missing(df, ["v"]).collect()
    assert filled[0]["v"] == 0.0
    assert panel.tag_series(df, parameter="44201").select(F.first("parameter")).collect()[0][0] == "44201"
    assert panel.select_region(panel.cast_columns(df, T._parse_datatype_string("s int")), s=6).count() == 1
    assert panel.stack_tables([df, df]).count() == 4


def test_match_calendar_month_ignores_year(spark):
    a = spark.createDataFrame([(6, 2016, 1, 10.0)], "state_code int, year int, month int, mean double")
    f = spark.createDataFrame([(6, 2018, 1, 12.0)], "state_code int, year int, month int, mean double")
    row = trend.match_calendar_month(a, f, ["state_code"]).withColumn(
        "diff", trend.forecast_delta("mean_forecast", "mean_actual")).collect()[0]
    assert row["diff"] == 2.0 and row["year_actual"] == 2016 and row["year_forecast"] == 2018


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_weather_deltas_by_month(spark, monkeypatch, most):
    import datetime as dt

    daily = spark.createDataFrame(
        [(6, "PRESS", dt.date(2016, 1, 1), 1, 1000.0), (6, "PRESS", dt.date(2016, 1, 2), 1, 1010.0),
         (6, "PRESS", dt.date(2016, 1, 3), 1, None)],
        "state_code int, variable string, date_local date, month int, arithmetic_mean double",
    )
    fc = spark.createDataFrame([(6, "PRESS", 1, 1007.0)], "state_code int, variable string, month int, forecast double")
    monkeypatch.setattr(trend, "MOST_BROADCAST", most)
    by_day = trend.weather_deltas(daily, fc, ["state_code"]).collect()
    assert sorted(r["diff"] for r in by_day) == [-3.0, 7.0]
    by_month = trend.weather_deltas(daily, fc, ["state_code"], grain="month").collect()
    assert len(by_month) == 1 and by_month[0]["diff"] == 2.0
