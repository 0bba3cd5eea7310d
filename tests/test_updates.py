"""Stored models: the same predictions as a fresh fit, and fits only where training rows changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aircast.operators.model_table import fit_models, model_prediction, training_sets
from aircast.operators.models import fit_predict
from aircast.plans import updates
from aircast.plans.features import feature_rows
from aircast.plans.forecast import POLLUTANT_FEATURES, pollutant_training_rows, state_air_quality_forecast
from aircast.sources import tables
from aircast.sources.store import read_keyed


def months(rows, *columns):
    return {(r.state_code, r.year, r.month): tuple(r[c] for c in columns) for r in rows.collect()}


def test_stored_models_predict_what_a_fresh_fit_does(spark):
    # Invented series: one with a single row, one with repeated feature values and one without variation.
    rows = [(0, 1.0, 2.0, 3.0)]
    rows += [(1, float(k % 12), float(k // 12), float((k * 37) % 11)) for k in range(60)]
    rows += [(2, 4.0, float(k % 3), 7.5) for k in range(9)]
    train = spark.createDataFrame(rows, "series int, a double, b double, label double")
    score = spark.range(60).select((F.col("id") % 4).cast("int").alias("series"), (F.col("id") / 5).alias("a"), (F.col("id") % 7 - 1.0).alias("b"))
    fresh = fit_predict(train, score, ["series"], ["a", "b"], "label").collect()
    models = fit_models(training_sets(train, ["series"], ["a", "b"], "label"))
    kept = score.join(models, "series").select(*score.columns, model_prediction(F.col("a"), F.col("b")).alias("prediction")).collect()
    assert len(kept) == 45 and sorted(kept) == sorted(fresh)


def test_an_update_refits_only_models_whose_rows_changed(spark, sf0001, scratch):
    grid = tables.read_state_grid(spark, sf0001)
    raw = [tables.read_pollutant_daily(spark, sf0001), tables.read_weather_daily(spark, sf0001)]
    index = lambda: months(read_keyed(spark, f"{scratch}/aqi"), "global_aqi")
    first = updates.update_forecast(spark, *raw, grid, scratch).collect()
    before = index()
    assert before == months(state_air_quality_forecast(spark, sf0001), "global_aqi")
    assert updates.update_forecast(spark, *[df.repartition(5) for df in raw], grid, scratch).count() == 0 and index() == before
    state, code = min((r.state_code, r.parameter) for r in first)
    own = (F.col("state_code").cast("int") == state) & (F.col("parameter_code") == code)
    raised = raw[0].withColumn("first_max_value", F.when(own, F.col("first_max_value") * 3).otherwise(F.col("first_max_value")))
    assert [tuple(r) for r in updates.update_forecast(spark, raised, raw[1], grid, scratch).collect()] == [(state, code)]
    assert {k[0] for k, v in index().items() if v != before[k]} <= {state}
    # A model without training rows goes.
    assert updates.update_forecast(spark, raw[0].where(~own), raw[1], grid, scratch).count() == 0
    left = {(r.state_code, r.parameter) for r in read_keyed(spark, f"{scratch}/pollutant_models").collect()}
    assert left == {(r.state_code, r.parameter) for r in first} - {(state, code)}


def test_the_update_job_counts_the_models_whose_rows_changed(spark, sf0001):
    cut_off = "2019-12-01"
    got = months(updates.air_quality_forecast_update(spark, sf0001, cut_off), "aqi_before", "aqi_after", "change", "refitted")
    single = months(state_air_quality_forecast(spark, sf0001), "global_aqi")
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: v[0] for k, v in single.items()})
    raw = [tables.read_pollutant_daily(spark, sf0001), tables.read_weather_daily(spark, sf0001)]

    def learned_from(*tables_):
        series = {}
        for r in pollutant_training_rows(feature_rows(*tables_)).collect():
            series.setdefault((r.state_code, r.parameter), {})[r.year, r.month] = [r[c] for c in (*POLLUTANT_FEATURES, "max_value")]
        return series

    before, after = learned_from(*[df.where(F.col("date_of_last_change") < cut_off) for df in raw]), learned_from(*raw)
    equal = lambda a, b: a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-9, abs=0) for k in a)
    changed = [s for s, rows in after.items() if s not in before or not equal(rows, before[s])]
    assert 0 < len(changed) < len(after)
    late = {int(r[0]) for df in raw for r in df.where(F.col("date_of_last_change") >= cut_off).select("state_code").distinct().collect() if r[0].isdigit()}
    for (state, _, _), (old, new, change, refitted) in got.items():
        assert refitted == sum(s[0] == state for s in changed) and change == new - old
        assert state in late or change == refitted == 0


def test_warming_changes_nothing_beyond_the_warmest_month(spark, sf0001):
    change = lambda degrees: months(updates.warmer_weather_scenario(spark, sf0001, degrees), "scenario_aqi", "change")
    none, hot, hotter = change(0.0), change(1000.0), change(2000.0)
    assert none and all(v[1] == 0 for v in none.values())
    assert hot == hotter and hot != none
