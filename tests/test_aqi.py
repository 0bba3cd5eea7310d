"""Sub-index arithmetic: golden values, edge cases and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from aircast.constants import POLLUTANT_CODES
from aircast.functions.aqi import aqi_subindex, aqi_subindex_by_code, overall_aqi
from aircast.operators.observed import score_aqi

GOLDEN = {
    "44201": [(0, 0), (0.0275, 25.5), (0.055, 51), (0.063, 76), (0.2, 299.947368), (0.201, 300), (0.5, 300),
              (-0.0201, -50)],
    "42401": [(18, 25.5), (36, 51), (56, 76), (1004, 499.505), (1005, 499), (-2.01, -1)],
    "42101": [(4.5, 51), (7, 76), (50.5, 499)],
    "42602": [(27, 25.5), (101, 101), (231, 126), (2050, 499)],
    "88101": [(12.1, 51), (23.8, 76), (103, 176), (500.5, 499)],
    "88502": [(12.1, 51), (23.8, 76), (103, 176), (500.5, 499)],
}


@pytest.mark.parametrize("code", sorted(GOLDEN))
def test_golden_subindices(spark, code):
    rows = spark.createDataFrame([(float(v),) for v, _ in GOLDEN[code]], "v double")
    got = [r[0] for r in rows.select(aqi_subindex("v", code)).collect()]
    for (v, want), g in zip(GOLDEN[code], got):
        assert math.isclose(g, want, abs_tol=1e-6), (code, v, g, want)


def test_null_and_nan_give_null(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    for code in POLLUTANT_CODES:
        assert [r[0] for r in rows.select(aqi_subindex("v", code)).collect()] == [None, None]


def test_per_row_code_and_unknown_code(spark):
    rows = spark.createDataFrame([("44201", 0.063), ("42602", 231.0), ("99999", 1.0)], "c string, v double")
    got = [r[0] for r in rows.select(aqi_subindex_by_code("v", "c")).collect()]
    assert math.isclose(got[0], 76, abs_tol=1e-9) and math.isclose(got[1], 126, abs_tol=1e-9) and got[2] is None


def test_overall_index_is_the_largest(spark):
    # Concentrations in combined-table order give an overall 176.
    values = dict(zip(POLLUTANT_CODES, (0.063, 18.0, 4.5, 231.0, 0.0, 103.0)))
    row = spark.createDataFrame([tuple(values[c] for c in POLLUTANT_CODES)],
                                ", ".join(f"max_value_pred_{c} double" for c in POLLUTANT_CODES))
    out = score_aqi(row, []).collect()[0]
    assert math.isclose(out["global_aqi"], 176, abs_tol=1e-9)
    assert out["global_aqi"] == max(out[f"aqi_{c}"] for c in POLLUTANT_CODES)


def test_monotone_below_last_knot(spark):
    rows = spark.range(0, 2000).select((F.col("id") / F.lit(2000.0) * F.lit(0.2)).alias("v"))
    got = [r[0] for r in rows.orderBy("v").select(aqi_subindex("v", "44201")).collect()]
    assert all(b >= a for a, b in zip(got, got[1:]))


def test_zero_row_scores_zero(spark):
    row = spark.createDataFrame([tuple(0.0 for _ in POLLUTANT_CODES)],
                                ", ".join(f"max_value_pred_{c} double" for c in POLLUTANT_CODES))
    assert score_aqi(row, []).collect()[0]["global_aqi"] == 0.0


def test_scoring_stays_in_the_jvm(spark):
    row = spark.createDataFrame([tuple(1.0 for _ in POLLUTANT_CODES)],
                                ", ".join(f"max_value_pred_{c} double" for c in POLLUTANT_CODES))
    plan = score_aqi(row, [])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_overall_ignores_nulls(spark):
    row = spark.createDataFrame([(None, 3.0)], "a double, b double")
    assert row.select(overall_aqi(["a", "b"])).collect()[0][0] == 3.0


def _piecewise(v, code):
    from aircast.constants import AQI_CAP, AQI_CONCENTRATION_KNOTS, AQI_INDEX_KNOTS

    conc = [float(x) for x in AQI_CONCENTRATION_KNOTS[code]]
    idx = [float(x) for x in AQI_INDEX_KNOTS[: len(conc)]]
    if v is None or math.isnan(v):
        return None
    if v < 0:
        return 500.0 * v / conc[-1]
    for i in range(1, len(conc)):
        if conc[i - 1] <= v < conc[i]:
            return (v - conc[i - 1]) * (idx[i] - idx[i - 1]) / (conc[i] - conc[i - 1]) + idx[i - 1]
    return AQI_CAP[code]


def test_subindex_matches_piecewise_formula(spark):
    import random

    rnd = random.Random(11)
    values = {}
    for code in POLLUTANT_CODES:
        from aircast.constants import AQI_CONCENTRATION_KNOTS

        last = float(AQI_CONCENTRATION_KNOTS[code][-1])
        knots = [float(k) for k in AQI_CONCENTRATION_KNOTS[code]]
        values[code] = [rnd.uniform(-0.1 * last, 1.2 * last) for _ in range(300)] + knots + [None, float("nan")]
    rows = [(c, v) for c, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "code string, v double")
    got = df.select("code", "v", aqi_subindex_by_code("v", "code").alias("s")).collect()
    for r in got:
        want = _piecewise(r["v"], r["code"])
        if want is None:
            assert r["s"] is None
        else:
            assert math.isclose(r["s"], want, rel_tol=1e-12, abs_tol=1e-12), (r["code"], r["v"], r["s"], want)
