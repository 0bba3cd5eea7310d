"""The forecast weather trend against means computed by SQL and the forecast itself."""

from __future__ import annotations

import pytest

from aircast.plans import forecast, trends
from tests.oracle import duckdb_frame

BASELINE = """
SELECT CAST(state_code AS INT) AS state_code, variable, CAST(substr(date_local, 6, 2) AS INT) AS month, avg(arithmetic_mean) AS baseline
FROM weather_daily
WHERE regexp_full_match(date_local, '2016-[0-9]{2}-[0-9]{2}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(state_code, '[0-9]+') AND NOT isnan(arithmetic_mean)
GROUP BY ALL"""


def test_trend_is_forecast_minus_the_baseline_month(spark, sf0001):
    means = {(r.state_code, r.variable, r.month): r.baseline for r in duckdb_frame(sf0001, BASELINE).itertuples()}
    predicted = {(r.state_code, r.variable, r.month): r.prediction for r in forecast.state_weather_forecast(spark, sf0001).collect()}
    rows = trends.forecast_weather_trend(spark, sf0001).collect()
    assert {(r.state_code, r.variable, r.month) for r in rows} == set(means) & set(predicted) and rows
    for r in rows:
        key = r.state_code, r.variable, r.month
        assert (r.baseline, r.forecast, r.diff) == (pytest.approx(means[key]), pytest.approx(predicted[key]), pytest.approx(predicted[key] - means[key]))
