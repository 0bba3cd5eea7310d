"""Weather of the nearest monitor against a plain search, monitor by monitor."""

from __future__ import annotations

import math

import pytest

from aircast.constants import WEATHER_FEATURE
from aircast.operators.nearest import nearest_weather, positions
from aircast.plans import features
from tests.oracle import duckdb_frame

VALID = """regexp_full_match(date_local, '201[3-7]-[0-9]{2}-[0-9]{2}') AND try_strptime(date_local, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(state_code, '[0-9]+') AND regexp_full_match(county_code, '[0-9]+') AND regexp_full_match(site_num, '[0-9]+')"""
SITE = "CAST(state_code AS INT) AS s, CAST(county_code AS INT) AS c, CAST(site_num AS INT) AS n"
MONTH = "CAST(substr(date_local, 1, 4) AS INT) AS y, CAST(substr(date_local, 6, 2) AS INT) AS m"


def km(a, b):
    """By the angle between the two positions' unit vectors."""
    vectors = [(math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)) for la, lo in (map(math.radians, p) for p in (a, b))]
    cross = math.dist((0, 0, 0), [vectors[0][i - 2] * vectors[1][i - 1] - vectors[0][i - 1] * vectors[1][i - 2] for i in range(3)])
    return 6371 * math.atan2(cross, sum(x * y for x, y in zip(*vectors)))


def test_every_monitor_has_its_nearest_weather(spark, sf0001):
    place = {tuple(r[:3]): (r[3]["a"], r[3]["b"]) for r in duckdb_frame(sf0001, f"""
        SELECT s, c, n, max({{'a': latitude, 'b': longitude}}) FROM (SELECT {SITE}, latitude, longitude FROM pollutant_daily WHERE {VALID}
        UNION ALL SELECT {SITE}, latitude, longitude FROM weather_daily WHERE {VALID}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL""").itertuples(index=False)}
    means: dict[tuple, dict] = {}
    for r in duckdb_frame(sf0001, f"SELECT variable, {MONTH}, {SITE}, avg(arithmetic_mean) FILTER (NOT isnan(arithmetic_mean)) AS v FROM weather_daily WHERE {VALID} GROUP BY ALL").itertuples(index=False):
        if r.v == r.v and (r.s, r.c, r.n) in place:
            means.setdefault((r.variable, r.y, r.m), {})[r.s, r.c, r.n] = r.v
    wanted = {tuple(r) for r in duckdb_frame(sf0001, f"SELECT DISTINCT {SITE}, parameter_code, {MONTH} FROM pollutant_daily WHERE {VALID}").itertuples(index=False)}
    got = {tuple(r[:6]): r for r in features.monitor_features_nearest_weather(spark, sf0001).collect()}
    assert got.keys() == {w for w in wanted if w[:3] in place and all(means.get((v, *w[4:])) for v in WEATHER_FEATURE)} and got
    for key, r in list(got.items())[::7]:
        site, far = key[:3], []
        for variable, column in WEATHER_FEATURE.items():
            there = means[(variable, *key[4:])]
            apart = {s: 0.0 if s == site else km(place[site], place[s]) for s in there}
            far.append(min(apart.values()) if site not in there else 0.0)
            near = [site] if site in there else [s for s in there if apart[s] <= far[-1] + 1e-6]
            assert any(r[column] == pytest.approx(there[s]) for s in near)
        assert r.distance_km == pytest.approx(max(far), abs=1e-4)


def test_own_weather_first_then_the_smallest_code(spark):
    rows = [(1, 10.0, 20.0), (1, 10.0, 95.0), (1, 99.0, 20.0), (2, 10.0, 95.0), (3, 10.0, 95.0), (4, None, 0.0)]
    places = positions(spark.createDataFrame(rows, "site int, latitude double, longitude double"), ["site"])
    assert {tuple(r) for r in places.collect()} == {(1, 10.0, 95.0), (2, 10.0, 95.0), (3, 10.0, 95.0)}
    weather = [(s, 2015, m, v, float(s)) for s in (2, 3) for m in (1, 2) for v in WEATHER_FEATURE if (m, v) != (2, "PRESS")] + [(2, 2015, 2, "PRESS", None)]
    wanted = spark.createDataFrame([(s, 2015, m) for s in (1, 3, 4) for m in (1, 2)], "site int, year int, month int")
    got = nearest_weather(wanted, spark.createDataFrame(weather, "site int, year int, month int, variable string, mean double"), places, ["site"])
    assert sorted((r.site, r.month, r.am_temp, r.distance_km) for r in got.collect()) == [(1, 1, 2.0, 0.0), (3, 1, 3.0, 0.0)]
