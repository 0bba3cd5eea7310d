"""Keyed tables: merged changes, stops at any point, compaction of touched partitions only."""

from __future__ import annotations

import os
import random

import pytest

from aircast.sources import store

SCHEMA = "parameter string, state_code int, month int, prediction double"
KEY, PART = ["parameter", "state_code", "month"], ["parameter"]


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def stored(spark, path):
    return sorted((tuple(r) for r in store.read_keyed(spark, path).collect()), key=str)


def test_updates_replace_equal_keys_only(spark, scratch):
    assert store.read_keyed(spark, scratch) is None
    store.upsert_by_key(spark, scratch, rows(spark, ("a", 1, 1, 1.0), ("a", 2, 1, 2.0), ("b", 1, None, 3.0), (None, 1, 1, 4.0)), KEY, PART)
    update = rows(spark, ("a", 2, 1, 20.0), ("a", 3, 1, 30.0), ("b", 1, None, None), (None, 1, 1, 5.0))
    for _ in range(2):
        store.upsert_by_key(spark, scratch, update, KEY, PART, delete_keys=rows(spark, ("a", 1, 1, None), ("a", 2, 1, None)))
        assert stored(spark, scratch) == [("a", 2, 1, 20.0), ("a", 3, 1, 30.0), ("b", 1, None, None), (None, 1, 1, 5.0)]


def test_random_writes_equal_a_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "MOST_CHANGES", 3)
    rng, expected = random.Random(6), {}
    for _ in range(9):
        new = {(rng.choice("abc"), rng.randrange(4), 1): rng.random() for _ in range(rng.randrange(5))}
        gone = [(rng.choice("abc"), rng.randrange(4), 1) for _ in range(rng.randrange(3))]
        expected = {k: v for k, v in expected.items() if k not in gone} | new
        store.upsert_by_key(spark, scratch, rows(spark, *[(*k, v) for k, v in new.items()]), KEY, PART, rows(spark, *[(*k, None) for k in gone]))
        assert stored(spark, scratch) == sorted(((*k, v) for k, v in expected.items()), key=str)


def test_a_stop_before_the_switch_leaves_the_old_table(spark, scratch, monkeypatch):
    store.upsert_by_key(spark, scratch, rows(spark, ("a", 1, 1, 1.0)), KEY, PART)
    before = store.read_keyed(spark, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.upsert_by_key(spark, scratch, rows(spark, ("a", 1, 1, 2.0)), KEY, PART)
    open(f"{scratch}/_versions/.left.json", "w").close()  # as a stop while the version's file is written leaves it
    assert stored(spark, scratch) == [("a", 1, 1, 1.0)]
    store.upsert_by_key(spark, scratch, rows(spark, ("a", 1, 1, 3.0)), KEY, PART)
    with monkeypatch.context() as patched:
        patched.setattr(store, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.compact(spark, scratch)
    assert stored(spark, scratch) == [("a", 1, 1, 3.0)]
    assert [tuple(r) for r in before.collect()] == [("a", 1, 1, 1.0)]  # an older version stays readable


def test_a_small_update_writes_only_its_rows(spark, scratch):
    store.upsert_by_key(spark, scratch, rows(spark, *[(p, s, 1, 1.0) for p in "ab" for s in range(500)]), KEY, PART)
    base = store.current_version(spark, scratch)["base"]
    store.upsert_by_key(spark, scratch, rows(spark, ("a", 7, 1, 2.0)), KEY, PART)
    version = store.current_version(spark, scratch)
    assert version["base"] == base and len(version["changes"]) == 1
    assert spark.read.parquet(f"{scratch}/{version['changes'][0]}").count() == 1
    store.compact(spark, scratch)
    version = store.current_version(spark, scratch)
    assert not version["changes"] and [p for p in version["base"] if "=b" in p] == [p for p in base if "=b" in p]
    assert len(stored(spark, scratch)) == 1000


def test_two_writers_from_one_version(spark, scratch):
    store.upsert_by_key(spark, scratch, rows(spark, ("a", 1, 1, 1.0)), KEY, PART)
    version = store.current_version(spark, scratch)
    store._switch(spark, scratch, version | {"number": 2})
    with pytest.raises(RuntimeError, match="another job"):
        store._switch(spark, scratch, version | {"number": 2})
    assert len(os.listdir(f"{scratch}/_versions")) >= 2
