"""Grouped learners: one series never affects another, row order and partitioning do not matter."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from aircast.operators.models import fit_predict, linear_coefficients


def _panel(spark, n_series=3, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        for year in range(2013, 2018):
            for month in range(1, 13):
                y = 10 * s + 3 * np.sin(month) + 0.2 * (year - 2013) + rng.normal(scale=0.3)
                rows.append((s, "TEMP", year, month, float(y)))
    return spark.createDataFrame(rows, "state_code int, variable string, year int, month int, label double")


def _grid(spark, n_series=3):
    return spark.createDataFrame(
        [(s, "TEMP", 2018, m) for s in range(n_series) for m in range(1, 13)],
        "state_code int, variable string, year int, month int",
    )


@pytest.mark.parametrize("learner", ["gbt", "random_forest", "decision_tree", "linear"])
def test_series_are_independent_and_order_free(spark, learner):
    train, score = _panel(spark), _grid(spark)
    series, feats = ["state_code", "variable"], ["month", "year"]
    full = {(r[0], r[3]): r["prediction"] for r in fit_predict(train, score, series, feats, "label", learner).collect()}
    alone = fit_predict(train.where("state_code = 1"), score.where("state_code = 1"), series, feats, "label", learner)
    for r in alone.collect():
        assert full[(1, r["month"])] == pytest.approx(r["prediction"], rel=1e-12)
    shuffled = fit_predict(train.orderBy(F.rand(5)).repartition(5), score.repartition(3), series, feats, "label",
                           learner)
    for r in shuffled.collect():
        assert full[(r[0], r[3])] == pytest.approx(r["prediction"], rel=1e-9)
    assert len(full) == 36


def test_linear_matches_least_squares(spark):
    train = _panel(spark, 2)
    coef = {r["state_code"]: r for r in linear_coefficients(train, ["state_code"], ["month", "year"], "label").collect()}
    pdf = train.toPandas()
    for s in (0, 1):
        part = pdf[pdf.state_code == s]
        A = np.column_stack([np.ones(len(part)), part.month, part.year])
        beta = np.linalg.lstsq(A, part.label, rcond=None)[0]
        got = coef[s]
        assert np.allclose([got["intercept"], got["coef_month"], got["coef_year"]], beta, rtol=1e-6, atol=1e-6)


def test_linear_without_unique_fit_gets_no_rows(spark):
    one_year = _panel(spark, 1).where("year = 2015")
    assert linear_coefficients(one_year, ["state_code"], ["month", "year"], "label").count() == 0


def test_skill_against_persistence_uses_matching_rows(spark):
    from aircast.plans.evaluation import skill_vs_persistence

    rows = []
    for year in (2014, 2015, 2016, 2017):
        for month in range(1, 13):
            v = 10.0 + month + (0.5 if year == 2017 else 0.0)
            rows.append(("44201", 6, year, month, 1.0, 2.0, 3.0, 4.0, v))
    rows = [r for r in rows if not (r[2] == 2016 and r[3] == 12)]
    df = spark.createDataFrame(
        rows, "parameter string, state_code int, year int, month int, am_temp double, am_press double, "
              "am_wind double, am_rh double, max_value double")
    out = skill_vs_persistence(df, ["state_code", "parameter"]).collect()[0]
    # December 2017 has no December 2016 to repeat, so 11 rows count; each naive error is 0.5.
    assert out["test_rows"] == 11 and out["naive_mse"] == pytest.approx(0.25)
    assert out["skill"] == pytest.approx(out["model_mse"] / 0.25)
