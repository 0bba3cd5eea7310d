"""The monthly panel on small rows: validity, means, weather completeness, labels and windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from aircast.operators import panel
from aircast.plans.features import feature_rows, weather_series
from aircast.sources import readings as rd
from tests import rows


def test_max_value_is_mean_of_daily_maxima(spark):
    p = rows.pollutant(spark, [dict(first_max_value=10.0, date_local="2015-03-01"),
                               dict(first_max_value=30.0, date_local="2015-03-02")])
    w = rows.weather(spark, rows.all_groups("2015-03-05"))
    out = feature_rows(p, w).collect()
    assert len(out) == 1 and out[0]["max_value"] == 20.0 and out[0]["am_press"] == 1000.0


def test_month_missing_a_weather_group_has_no_feature_row(spark):
    p = rows.pollutant(spark, [dict()])
    w = rows.weather(spark, rows.all_groups(skip="PRESS"))
    assert feature_rows(p, w).count() == 0


def test_all_null_group_still_counts(spark):
    p = rows.pollutant(spark, [dict()])
    groups = rows.all_groups()
    groups[-1]["arithmetic_mean"] = None
    out = feature_rows(p, rows.weather(spark, groups)).collect()
    assert len(out) == 1 and out[0]["am_press"] is None


def test_codes_dates_and_nan(spark):
    p = rows.pollutant(spark, [dict(state_code="06"), dict(state_code="CC"), dict(date_local="2017-13-01"),
                               dict(date_local="2016/07/04"), dict(first_max_value=float("nan"))])
    typed = rd.typed_pollutant_readings(p).collect()
    assert len(typed) == 2 and {r["state_code"] for r in typed} == {6}
    assert sorted(r["max_value"] is None for r in typed) == [False, True]


def test_equal_county_codes_in_two_states_stay_apart(spark):
    p = rows.pollutant(spark, [dict(state_code="06", county_code="001"), dict(state_code="04", county_code="001")])
    w = rows.weather(spark, rows.all_groups(state="06") + rows.all_groups(state="04"))
    out = feature_rows(p, w, "county").select("state_code", "county_code").collect()
    assert sorted((r[0], r[1]) for r in out) == [(4, 1), (6, 1)]


def test_labels_truncate_toward_zero(spark):
    w = rows.weather(spark, [dict(arithmetic_mean=55.9, date_local="2015-01-02"),
                             dict(arithmetic_mean=-3.9, date_local="2015-02-02")])
    got = sorted(r["label"] for r in weather_series(w).collect())
    assert got == [-3, 55]


def test_training_window_keeps_earliest_or_latest(spark):
    months = [dict(date_local=f"{2010 + i // 12}-{i % 12 + 1:02d}-10") for i in range(72)]
    w = rows.weather(spark, months)
    first = weather_series(w, years=None, n=60).agg(F.min("year"), F.max("year"), F.count("*")).collect()[0]
    assert tuple(first) == (2010, 2014, 60)
    last = weather_series(w, years=None, n=60, newest=True).agg(F.min("year"), F.max("year")).collect()[0]
    assert tuple(last) == (2011, 2015)


def test_incomplete_weather_months_lists_missing_groups(spark):
    p = rows.pollutant(spark, [dict(), dict()])
    w = rows.weather(spark, rows.all_groups(skip="RH_DP")[:2])
    out = panel.incomplete_weather_months(rd.typed_pollutant_readings(p), rd.typed_weather_readings(w),
                                          ["state_code"]).collect()
    assert out[0]["missing"] == ["PRESS", "RH_DP"] and out[0]["pollutant_rows"] == 2


def test_result_does_not_depend_on_partitioning(spark):
    p = rows.pollutant(spark, [dict(first_max_value=float(i), date_local=f"2015-0{1 + i % 3}-1{i % 9}")
                               for i in range(60)])
    w = rows.weather(spark, rows.all_groups("2015-01-03") + rows.all_groups("2015-02-03")
                     + rows.all_groups("2015-03-03"))
    a = sorted(feature_rows(p, w).collect())
    b = sorted(feature_rows(p.repartition(7), w.repartition(3)).collect())
    assert a == b
