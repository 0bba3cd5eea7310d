"""Aligning forecasts with the grid: zero-fill, off-grid months, name alignment, top months."""

from __future__ import annotations

from aircast.operators.align import align_weather_forecasts, combine_pollutants, history_with_forecast


def test_zero_fill_and_off_grid_rows(spark):
    grid = spark.createDataFrame([(1, 1, 2018), (1, 2, 2018), (2, 1, 2018), (2, 1, 2018)],
                                 "state_code int, month int, year int")
    fc = spark.createDataFrame(
        [(1, "44201", 2018, 1, 0.05), (1, "42401", 2018, 1, None), (3, "44201", 2018, 5, 0.07),
         (3, "42101", 2018, 5, 2.0)],
        "state_code int, parameter string, year int, month int, prediction double",
    )
    out = {(r["state_code"], r["month"]): r for r in combine_pollutants(grid, fc, ["state_code"]).collect()}
    assert set(out) == {(1, 1), (1, 2), (2, 1), (3, 5)}
    assert out[(1, 1)]["max_value_pred_44201"] == 0.05 and out[(1, 1)]["max_value_pred_42401"] == 0.0
    assert out[(2, 1)]["max_value_pred_88101"] == 0.0
    assert out[(3, 5)]["max_value_pred_42101"] == 2.0 and out[(3, 5)]["year"] == 2018
    left = combine_pollutants(grid, fc, ["state_code"], how="left").count()
    assert left == 3


def test_weather_alignment_columns(spark):
    grid = spark.createDataFrame([(1, 1, 2018)], "state_code int, month int, year int")
    fc = spark.createDataFrame([(1, "TEMP", 2018, 1, 55.0)], "state_code int, variable string, year int, month int, prediction double")
    row = align_weather_forecasts(grid, fc, ["state_code"]).collect()[0]
    assert row.asDict() == dict(state_code=1, month=1, year=2018, am_temp=55.0, am_press=0.0, am_wind=0.0, am_rh=0.0)


def test_history_and_forecast_align_by_name(spark):
    hist = spark.createDataFrame([(6, 2017, 1, 50.0)], "state_code int, year int, month int, value double")
    fc = spark.createDataFrame([(1, 50.0, 6, 2018)], "month int, value double, state_code int, year int")
    out = sorted(history_with_forecast(hist, fc).collect())
    assert [tuple(r) for r in out] == [(6, 2017, 1, 50.0, False), (6, 2018, 1, 50.0, True)]
