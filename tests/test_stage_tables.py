"""Questions to stored stage tables, the index trend, and forecasts with national models, from one stored chain."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, ParseException

from aircast.constants import POLLUTANT_CODES
from aircast.plans import ask, forecast, trends
from aircast.plans.forecast import forecast_air_quality, forecast_grid, gap_filled_forecast
from aircast.sources import tables
from tests.oracle import duckdb_frame


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    return forecast.run_state_chain(spark, sf0001)


@pytest.fixture(scope="module")
def chain(spark, sf0001, folder):
    return forecast._chain(spark, sf0001, "state", None, folder)


def test_the_answer_follows_from_the_stored_tables(spark, folder, chain):
    spark.range(3).createOrReplaceTempView("features")  # the session's own view of that name is another table
    answer = {(r.state_code, r.parameter): r for r in ask.ask_stage_tables(spark, folder, ask.RISING_POLLUTANTS_SQL + ";").collect()}
    before, after = chain["features"].where("year = 2017").toPandas(), chain["pollutant_forecast"].toPandas()
    observed, predicted = (df.groupby(["state_code", "parameter"])[c].mean().to_dict() for df, c in ((before, "max_value"), (after, "prediction")))
    assert answer.keys() == observed.keys() & predicted.keys() and answer
    for key, r in answer.items():
        assert (r.observed, r.forecast, r.change) == (pytest.approx(observed[key]), pytest.approx(predicted[key]), pytest.approx(predicted[key] - observed[key]))
    assert spark.table("features").count() == 3
    for name, table in chain.items():
        assert ask.ask_stage_tables(spark, folder, f"SELECT count(*) AS n FROM {name}").first().n == table.count()


@pytest.mark.parametrize("statement, error", [
    ("SELECT * FROM readings", AnalysisException),
    ("SELECT * FROM known_elsewhere", ValueError),
    ("DROP VIEW features", ParseException),
    ("INSERT INTO features SELECT * FROM features", ParseException),
    ("SELECT 1) ; DROP VIEW features; SELECT (1", ParseException),
])
def test_other_tables_and_changes_fail(spark, folder, scratch, statement, error):
    spark.sql("DROP TABLE IF EXISTS known_elsewhere")
    spark.range(2).write.option("path", f"{scratch}/t").saveAsTable("known_elsewhere")
    with pytest.raises(error):
        ask.ask_stage_tables(spark, folder, statement).collect()


def test_a_rerun_with_another_grid_is_an_error(spark, sf0001, folder):
    pollutant, weather, grid = (f(spark, sf0001) for f in (tables.read_pollutant_daily, tables.read_weather_daily, tables.read_state_grid))
    with pytest.raises(ValueError, match="other settings"):
        forecast_air_quality(spark, pollutant, weather, grid.where("state_code <> 6"), folder)
    assert forecast_air_quality(spark, pollutant, weather, grid.union(grid).repartition(3), folder)["aqi"].count() > 0


def test_the_index_trend_tells_missing_predictions(spark, sf0001, chain):
    reported = duckdb_frame(sf0001, """
        SELECT CAST(state_code AS INT) AS state_code, CAST(substr(date_local, 6, 2) AS INT) AS month, avg(aqi) AS aqi FROM county_daily_aqi
        WHERE regexp_full_match(date_local, '2016-[0-9]{2}-[0-9]{2}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(state_code, '[0-9]+') GROUP BY ALL""")
    baseline = {(r.state_code, r.month): r.aqi for r in reported.itertuples()}
    index = {(r.state_code, r.month): r.global_aqi for r in chain["aqi"].collect()}
    models = chain["pollutant_forecast"].toPandas().groupby(["state_code", "month"]).size().to_dict()
    got = trends.forecast_aqi_trend(spark, sf0001).collect()
    assert {(r.state_code, r.month) for r in got} == baseline.keys() & index.keys() and got
    for r in got:
        key = r.state_code, r.month
        assert (r.baseline_aqi, r.forecast_aqi, r.pollutants_forecast) == (pytest.approx(baseline[key]), index[key], models.get(key, 0))
        assert r.diff == pytest.approx(index[key] - baseline[key]) and (r.pollutants_forecast or r.forecast_aqi == 0)


def test_national_models_only_fill_gaps(spark, sf0001, chain):
    grid = forecast_grid(tables.read_state_grid(spark, sf0001))
    own = {(r.state_code, r.parameter, r.month): r.prediction for r in chain["pollutant_forecast"].collect()}
    weather = {(r.state_code, r.month): tuple(r[3:]) for r in forecast.pollutant_scoring_rows(grid, chain["weather_forecast"]).where("parameter = '44201'").select("state_code", "month", "year", "am_temp", "am_press", "am_wind", "am_rh").collect()}
    groups = chain["weather_forecast"].toPandas().groupby(["state_code", "month"])["variable"].nunique().to_dict()
    rows = gap_filled_forecast(chain, grid).collect()
    assert len(rows) == grid.count() and any(r.national_models for r in rows)
    same: dict[tuple, float] = {}
    for r in rows:
        values = {c: r[f"max_value_pred_{c}"] for c in POLLUTANT_CODES}
        mine = {c for c in POLLUTANT_CODES if (r.state_code, c, r.month) in own}
        filled = {c for c in POLLUTANT_CODES if c not in mine} if groups.get((r.state_code, r.month)) == 4 else set()
        assert {c for c, v in values.items() if v is not None} == mine | filled
        assert (r.state_models, r.national_models) == (len(mine), len(filled))
        assert all(values[c] == own[r.state_code, c, r.month] for c in mine)
        assert all(same.setdefault((c, r.month, weather[r.state_code, r.month]), values[c]) == values[c] for c in filled)
        assert (r.global_aqi is None) == (not mine | filled)
