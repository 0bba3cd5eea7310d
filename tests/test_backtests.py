"""Backtests against errors recomputed from predictions, and series that a learner can't fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from aircast.operators.models import fit_predict
from aircast.plans import evaluation, observed
from aircast.plans.features import state_feature_tables
from aircast.plans.forecast import POLLUTANT_FEATURES, pollutant_training_rows
from aircast.sources import tables

SERIES = ["state_code", "parameter"]


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return pollutant_training_rows(state_feature_tables(spark, sf0001)).cache()


@pytest.fixture(scope="module")
def out_of_time(rows):
    """2017 predictions of models fitted up to 2016, one call per left-out feature ('' for none)."""
    old, new = rows.where("year < 2017"), rows.where("year = 2017")
    # A column without variation can't be split on.  Without it, splits that are equally good but for rounding could fall otherwise.
    still = lambda df, f: df.withColumn(f, F.lit(0.0)) if f else df
    fit = lambda f: fit_predict(still(old, f), still(new, f), SERIES, POLLUTANT_FEATURES, "max_value").toPandas()
    return {f: fit(f).assign(error=lambda d: d.prediction - d.max_value) for f in ("", "month", "am_wind")}


def test_errors_per_month_and_series_follow_from_the_predictions(spark, sf0001, out_of_time):
    predicted = out_of_time[""]
    for r in evaluation.forecast_error_by_month(spark, sf0001).collect():
        own = predicted[(predicted.parameter == r.parameter) & (predicted.month == r.month)]
        assert (r.states, r.mean_observed, r.mse, r.bias) == (len(own), pytest.approx(own.max_value.mean()), pytest.approx((own.error**2).mean()), pytest.approx(own.error.mean()))
    for r in evaluation.time_holdout_pollutant_backtest(spark, sf0001).collect():
        own = predicted[(predicted.parameter == r.parameter) & (predicted.state_code == r.state_code)]
        assert (r.test_rows, r.mse, r.bias) == (len(own), pytest.approx((own.error**2).mean()), pytest.approx(own.error.mean()))


def test_leaving_a_feature_out_equals_a_fit_without_it(spark, sf0001, out_of_time):
    mse = {f: (d.error**2).groupby([d[c] for c in SERIES]).mean().to_dict() for f, d in out_of_time.items()}
    got = evaluation.feature_selection_scores(spark, sf0001).collect()
    assert len(got) == 6 * len(mse[""])
    for r in got:
        series = r.state_code, r.parameter
        assert r.mse_all == pytest.approx(mse[""][series]) and r.gain == pytest.approx(r.mse_without - r.mse_all)
        if r.feature in mse:
            assert r.mse_without == pytest.approx(mse[r.feature][series])


def test_a_constant_feature_gains_nothing(rows):
    still = rows.where("state_code = 6").withColumn("am_wind", F.when(F.col("year") < 2017, 5.0).otherwise(F.col("am_wind")))
    gains = evaluation.feature_selection(still, SERIES).where("feature = 'am_wind'").collect()
    assert gains and all(r.gain == 0 for r in gains)


def test_the_forecast_backtest_never_sees_the_year_it_predicts(spark, sf0001, scratch):
    got = {(r.state_code, r.month): r for r in evaluation.air_quality_forecast_backtest(spark, sf0001).collect()}
    index = {(r.state_code, r.year, r.month): r.global_aqi for r in observed.state_monthly_observed_aqi(spark, sf0001).collect()}
    assert got
    for (state, month), r in got.items():
        assert (r.year, r.observed_aqi, r.last_year_aqi) == (2017, index[state, 2017, month], index.get((state, 2016, month)))
        assert r.error == pytest.approx(r.forecast_aqi - r.observed_aqi)
    for table, value in (("pollutant_daily", "first_max_value"), ("weather_daily", "arithmetic_mean")):
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        df.withColumn(value, F.when(F.col("date_local") >= "2017", F.col(value) * 9).otherwise(F.col(value))).write.parquet(f"{scratch}/{table}.parquet")
    changed = {(r.state_code, r.month): r.forecast_aqi for r in evaluation.air_quality_forecast_backtest(spark, scratch).collect()}
    assert changed == {k: r.forecast_aqi for k, r in got.items()}


def test_cleaning_ignores_repeated_rows(spark, sf0001):
    raw = tables.read_pollutant_daily(spark, sf0001), tables.read_weather_daily(spark, sf0001)
    table = lambda *dfs: {tuple(r[:4]): tuple(r[4:]) for r in evaluation.clean_features(*dfs).collect()}
    once, twice = table(*raw), table(*[df.union(df.where("state_code = '06'")).repartition(3) for df in raw])
    assert once.keys() == twice.keys()
    assert all(a == b or a == pytest.approx(b) for k, v in once.items() for a, b in zip(v, twice[k]))
    for r in evaluation.cleaned_readings_backtest(spark, sf0001).collect():
        assert 0 < r.test_months <= 12 and r.gain == pytest.approx(r.mse_raw - r.mse_clean)
