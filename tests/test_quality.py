"""Approximate reports stay within their stated error; exact reports on small rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from aircast.plans import quality
from aircast.sources import readings as rd
from aircast.sources import tables


def test_approximate_coverage_within_bounds(spark, sf001):
    exact = {(r[0], r[1], r[2]): r for r in quality.monitor_coverage(spark, sf001).collect()}
    approx = quality.approx_monitor_coverage(spark, sf001).collect()
    assert len(approx) == len(exact)
    off = 0
    for r in approx:
        e = exact[(r[0], r[1], r[2])]
        assert r["rows"] == e["rows"]
        errs = [abs(r[c] - e[c]) / e[c] for c in ("monitors", "instruments", "days")]
        assert max(errs) <= 0.15
        off += any(x > 0.05 for x in errs)
    assert off <= 0.05 * len(approx)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    typed = rd.typed_pollutant_readings(tables.read_pollutant_daily(spark, sf001), rd.STATE)
    values = typed.where(F.col("max_value").isNotNull()).toPandas()
    got = quality.approx_daily_max_quantiles(spark, sf001).collect()
    for r in got:
        v = np.sort(values[(values.state_code == r["state_code"]) & (values.parameter == r["parameter"])
                           & (values.year == r["year"])].max_value.to_numpy())
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo = np.searchsorted(v, r[col], side="left") + 1
            hi = np.searchsorted(v, r[col], side="right")
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.01 * n + 1e-9


def test_restated_rows_classify_changes(spark):
    from tests import rows
    import datetime as dt

    late, soon = dt.date(2017, 8, 1), dt.date(2016, 1, 1)
    p = rows.pollutant(spark, [dict(date_local="2015-01-10", date_of_last_change=soon),
                               dict(date_local="2015-02-10", date_of_last_change=soon),
                               dict(date_local="2015-01-11", first_max_value=1.0, date_of_last_change=late),
                               dict(date_local="2015-03-10", date_of_last_change=late)])
    groups = rows.all_groups("2015-01-02") + rows.all_groups("2015-02-02") + rows.all_groups("2015-03-02")
    w = rows.weather(spark, [dict(g, date_of_last_change=soon) for g in groups])
    from aircast.operators.quality import restated_rows
    from aircast.plans.features import FEATURE_MEASURES, feature_rows

    early = F.col("date_of_last_change") < F.lit("2017-07-01").cast("date")
    out = {r["month"]: r["change"] for r in restated_rows(feature_rows(p.where(early), w.where(early)),
                                                          feature_rows(p, w),
                                                          ["parameter", "state_code", "year", "month"],
                                                          FEATURE_MEASURES).collect()}
    assert out == {1: "changed", 3: "added"}


def test_repeats_and_revisions_are_counted_with_one_shuffle_of_the_rows(spark):
    import datetime as dt

    from aircast.operators.quality import duplicate_report
    from tests import rows

    nan, soon = float("nan"), dt.date(2016, 1, 1)
    raw = rows.pollutant(spark, [
        dict(), dict(), dict(date_of_last_change=soon), dict(date_of_last_change=None),  # one repeat, one revised key
        dict(poc=2, arithmetic_mean=nan), dict(poc=2, arithmetic_mean=nan),  # a repeat
        dict(poc=3, arithmetic_mean=0.0), dict(poc=3, arithmetic_mean=-0.0),  # a repeat
        dict(poc=4, sample_duration="x", event_type=None), dict(poc=4, sample_duration=None, event_type="x"),  # two keys
        dict(poc=5, sample_duration="a1:b", event_type="c"), dict(poc=5, sample_duration="a", event_type="b1:c", date_of_last_change=soon),
    ])
    report = duplicate_report(raw.withColumns({"parameter": F.col("parameter_code"), "year": F.lit(2015)}), ["parameter", "year"])
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # the rows once, then one count for each task and group
    assert [tuple(r) for r in report.collect()] == [("44201", 2015, 12, 3, 1)]
