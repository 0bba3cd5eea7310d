"""Mixes follow their weights to within a block and keep every row."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pytest

from aircast.llm.mixing import mix_sources, schedule
from tests.llm.rows import ODD, documents, text


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 1000, "b": 1, "c": 0}, {f"s{i}": i % 9 + 1 for i in range(40)}, {"a": 333, "b": 333, "c": 334}, {"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 0.0003, "c": 2**0.5}])
def test_every_prefix_is_within_a_block_of_the_weights(weights):
    n, total = 30_000, sum(weights.values())
    planned = list(islice(schedule(weights, dict.fromkeys(weights, n)), n))
    assert [slot for _, _, slot in planned] == list(range(n))
    owner = np.array([source for source, _, _ in planned])
    for source, weight in weights.items():
        share = weight / total * (0.999 if 0 in weights.values() else 1) if weight else 0.001
        assert [block for s, block, _ in planned if s == source] == list(range((owner == source).sum()))
        assert np.abs(np.cumsum(owner == source) - np.arange(1, n + 1) * share).max() < 1


def test_each_of_many_sources_keeps_its_weight(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', 99) AS text", "concat('s', if(id < 1200, id, 1200 + id % 2)) AS source")
    equal = mix_sources(docs, temperature=0, block_chars=100).where("source < 's1200' OR source > 's1201'").collect()
    # 1,202 equal sources: the first block of each comes in the first 1,202 slots.
    assert sorted(r.slot for r in equal if r.block == 0) == sorted({r.slot for r in equal}) and max(r.slot for r in equal) < 1202
    weights = {f"s{i}": 1 for i in range(1200)} | {"s1200": 1200, "s1201": 2400}
    rows = mix_sources(docs, weights, block_chars=100).collect()
    assert len({r.slot for r in rows}) == len(rows) == 3000
    for source, share in (("s1200", 1 / 4), ("s1201", 1 / 2)):
        assert all(abs(r.block + 1 - (r.slot + 1) * share) < 1 for r in rows if r.source == source)


def test_odd_and_repeated_rows_stay(spark):
    docs = documents(spark, ODD * 3, slot="int", _size="string", _order="int", _block="int", row="int", _part="int")
    docs = docs.union(docs)
    mixed = mix_sources(docs, block_chars=500)
    assert sorted(map(str, mixed.drop("slot", "block", "place").collect())) == sorted(map(str, docs.drop("slot").collect()))


def test_blocks_follow_the_weights(spark):
    docs = documents(spark, [text(20, i) for i in range(600)])
    rows = mix_sources(docs, {"s0": 2, "s1": 1, "s2": 1, "(none)": 1}, block_chars=500).collect()
    assert len(rows) == 600
    owner = {r.slot: r.source for r in rows}
    assert all(owner[r.slot] == r.source for r in rows)
    order = [owner[s] for s in sorted(owner)][:60]
    assert abs(order.count("s0") - 24) <= 2 and abs(order.count("s1") - 12) <= 2


def test_no_rows(spark):
    assert mix_sources(documents(spark, [])).count() == 0
