"""The latest revision of each reading: rows are dealt by key before any sorting."""

from __future__ import annotations

from pyspark.sql import functions as F

from aircast.operators.dedup import latest_revisions
from aircast.plans import ingest
from aircast.plans.ingest import NATURAL_KEY
from aircast.sources import readings as rd
from aircast.sources.store import read_keyed
from aircast.streaming.jobs import latest_readings_merge, reading_stream, run_to_table
from tests import rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_dealt_rows_are_sorted(spark):
    raw = rows.pollutant(spark, [dict(arithmetic_mean=0.01), dict(arithmetic_mean=0.02), dict(arithmetic_mean=0.02), dict(poc=None)])
    latest = latest_revisions(rd.typed_pollutant_readings(raw, rd.SITE), NATURAL_KEY)
    plan = _plan(latest)
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Sort")
    assert sorted((r.poc or 0, r.arithmetic_mean) for r in latest.collect()) == [(0, 0.03), (1, 0.02)]


def test_streamed_batches_are_dealt_before_sorting_too(spark, scratch):
    raw, plans = rows.pollutant(spark, [dict(poc=n) for n in range(20)]), []
    raw.write.parquet(f"{scratch}/in")
    stream = rd.typed_pollutant_readings(reading_stream(spark, f"{scratch}/in", raw.schema), rd.SITE)
    run_to_table(stream, f"{scratch}/mark", lambda batch, _: plans.append(_plan(latest_revisions(batch, NATURAL_KEY))), "append")
    assert plans
    for plan in plans:
        # Adaptive execution bounds the size of what is dealt.
        assert plan.startswith("AdaptiveSparkPlan") and plan.rindex("Exchange") > plan.rindex("Sort")


def test_more_streamed_readings_are_sorted_in_more_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "SORTED_PART", "1m")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    many = spark.range(300000).select(F.col("id").cast("string").alias("site_num"), F.rand(1).alias("arithmetic_mean"))
    raw = rows.pollutant(spark, [{}]).drop("site_num", "arithmetic_mean").crossJoin(many)
    raw.write.parquet(f"{scratch}/in")
    stream = rd.typed_pollutant_readings(reading_stream(spark, f"{scratch}/in", raw.schema), rd.SITE)
    run_to_table(stream, f"{scratch}/mark", latest_readings_merge(f"{scratch}/table"), "append")
    stored = read_keyed(spark, f"{scratch}/table")
    assert stored.select("site_num").distinct().count() == stored.count() == 300000
    # All are of one pollutant and year: each file is what one task sorted.
    assert len(stored.inputFiles()) > 3
    assert spark.conf.get(size) == before
