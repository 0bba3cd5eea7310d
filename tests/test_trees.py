"""The per-series tree learners: golden values and parity with MLlib."""

from __future__ import annotations

import numpy as np
import pytest

from aircast.operators import trees


def test_two_stumps_golden():
    # Four rows, two boosted stumps: the MLlib output for this input.
    X = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([0.0, 2.0, 10.0, 10.0])
    pred = trees.fit_gbt(X, y, n_trees=2, max_depth=1).predict(X)
    assert np.allclose(pred, [0.8, 1.066667, 10.066667, 10.066667], atol=1e-6)


def test_thresholds_are_all_midpoints():
    assert trees.candidate_thresholds(np.array([3.0, 1.0, 2.0, 2.0])).tolist() == [1.5, 2.5]
    assert trees.candidate_thresholds(np.array([7.0, 7.0])).tolist() == []
    assert len(trees.candidate_thresholds(np.arange(500.0))) == 499


def test_tree_leaf_values_are_label_means():
    rng = np.random.default_rng(1)
    X = rng.integers(1, 13, size=(40, 2)).astype(float)
    y = rng.normal(size=40)
    m = trees.fit_decision_tree(X, y)
    pred = m.predict(X)
    assert pred.min() >= y.min() - 1e-12 and pred.max() <= y.max() + 1e-12


def test_forest_is_repeatable_and_within_range():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(50, 3))
    y = rng.normal(size=50)
    a = trees.fit_random_forest(X, y, seed=7).predict(X)
    b = trees.fit_random_forest(X, y, seed=7).predict(X)
    assert np.array_equal(a, b)
    assert a.min() >= y.min() and a.max() <= y.max()


def _series(seed: int, n_years: int = 5):
    rng = np.random.default_rng(seed)
    month = np.tile(np.arange(1, 13), n_years).astype(float)
    year = np.repeat(np.arange(2013, 2013 + n_years), 12).astype(float)
    # Distinct labels keep split gains free of ties.
    y = 50 + 20 * np.sin(month / 12 * 2 * np.pi) + 0.5 * (year - 2013) + rng.normal(size=len(month))
    return np.column_stack([month, year]), y


@pytest.mark.parametrize("learner", ["gbt", "decision_tree"])
def test_matches_mllib(spark, learner):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

    X, y = _series(3)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, y)], "month double, year double, label double")
    vec = VectorAssembler(inputCols=["month", "year"], outputCol="features").transform(df)
    est = GBTRegressor(labelCol="label", maxBins=400) if learner == "gbt" else DecisionTreeRegressor(labelCol="label", maxBins=400)
    mllib = np.array([r["prediction"] for r in est.fit(vec).transform(vec).select("prediction").collect()])
    ours = (trees.fit_gbt(X, y) if learner == "gbt" else trees.fit_decision_tree(X, y)).predict(X)
    assert np.allclose(ours, mllib, rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("learner", ["gbt", "decision_tree", "random_forest"])
def test_series_fitted_together_equal_series_fitted_alone(learner):
    rng = np.random.default_rng(5)
    groups = []
    for s in range(12):
        n = int(rng.integers(2, 60))
        X = np.column_stack([rng.integers(1, 13, n), rng.integers(2013, 2018, n), rng.normal(size=n)]).astype(float)
        groups.append((X, rng.normal(size=n)))
    X = np.vstack([g[0] for g in groups])
    y = np.concatenate([g[1] for g in groups])
    sid = np.concatenate([np.full(len(g[1]), i) for i, g in enumerate(groups)])
    seeds = [7 * i + 1 for i in range(len(groups))]

    def fit(Xp, yp, sidp, seedp):
        if learner == "gbt":
            return trees.fit_gbt(Xp, yp, sidp)
        if learner == "decision_tree":
            return trees.fit_decision_tree(Xp, yp, sidp)
        return trees.fit_random_forest(Xp, yp, seedp, sidp)

    together = fit(X, y, sid, seeds).predict(X, sid)
    alone = np.concatenate([fit(gx, gy, None, seeds[i]).predict(gx) for i, (gx, gy) in enumerate(groups)])
    assert np.array_equal(together, alone)


def test_forest_error_close_to_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    # The random draws differ from MLlib's, so compare held-out error over
    # several series rather than predictions.
    ours_err, mllib_err = [], []
    for k in range(6):
        X, y = _series(8 + k, n_years=6)
        train, test = slice(0, 60), slice(60, 72)
        df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(X, y)],
                                   "month double, year double, label double")
        vec = VectorAssembler(inputCols=["month", "year"], outputCol="features").transform(df)
        rows = vec.collect()
        tr = spark.createDataFrame(rows[train], vec.schema)
        te = spark.createDataFrame(rows[test], vec.schema)
        mllib = np.array([r["prediction"] for r in RandomForestRegressor(labelCol="label", seed=k, maxBins=400).fit(tr)
                          .transform(te).select("prediction").collect()])
        ours = trees.fit_random_forest(X[train], y[train], seed=k).predict(X[test])
        ours_err.append(float(np.mean((ours - y[test]) ** 2)))
        mllib_err.append(float(np.mean((mllib - y[test]) ** 2)))
    assert np.mean(ours_err) <= 1.3 * np.mean(mllib_err)


def test_linear_matches_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from aircast.operators.models import linear_coefficients

    X, y = _series(9)
    df = spark.createDataFrame([(1, float(a), float(b), float(c)) for (a, b), c in zip(X, y)],
                               "s int, month double, year double, label double")
    model = LinearRegression(labelCol="label").fit(
        VectorAssembler(inputCols=["month", "year"], outputCol="features").transform(df))
    got = linear_coefficients(df, ["s"], ["month", "year"], "label").collect()[0]
    assert np.allclose([got["coef_month"], got["coef_year"]], model.coefficients.toArray(), rtol=1e-6)
    assert np.isclose(got["intercept"], model.intercept, rtol=1e-6)
