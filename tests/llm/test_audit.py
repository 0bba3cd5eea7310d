"""The audit of filter orders against plain Python, order by order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from aircast.llm import audit
from tests.llm.rows import ODD, documents, text


def fails(texts: dict[int | None, str | None]) -> dict[int | None, set[str]]:
    out = {}
    for i, t in texts.items():
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        found = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and any((u or "") == t for j, u in texts.items() if j is not None and j < i),
        }
        out[i] = {letter for letter, failed in found.items() if failed}
    return out


def test_all_orders_equal_brute_force(spark):
    rng = random.Random(3)
    texts = dict(enumerate(ODD)) | {20 + i: rng.choice([text(120, i % 9), text(40, i % 5), "AB c " * 30, text(130, i) + " #1", text(110, i).upper()]) for i in range(60)}
    docs = documents(spark, texts | {98: "word"}, mask="int", n="string").withColumn("doc_id", F.expr("nullif(doc_id, 98)"))
    texts[None] = "word"
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 80, 2)] + [(4, None, 1), (None, 1, 1), (6, 1, None)]
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    filters = audit.text_filters(F.col("text"))
    got = {(r.part, r.filter_order, r.step): r for r in audit.audit_orders(audit.failure_cells(docs, labelled, filters), "ABCDE").collect()}

    failed = fails(texts)
    good, toxic = ({i for i, *x in labels if x[k] == 1 and i is not None} for k in (0, 1))
    parts = {r.doc_id: r.lang or "" for r in docs.collect()}
    orders = ["".join(p) for p in permutations("ABCDE")]
    assert len(got) == len(set(parts.values())) * 600
    for part in set(parts.values()):
        own = [i for i in texts if parts[i] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = list(own)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                failing = [i for i in own if letter in failed[i]]
                shapley[letter] += len(gone)
                expected = (len(left), len(gone), len(failing) - len(gone), sum(failed[i] == {letter} for i in own), len(good & set(gone)), len(toxic & set(gone)))
                assert tuple(got[part, order, step][m] for m in audit.MEASURES) == expected
        for order in orders:
            assert all(got[part, order, k].shapley == shapley[letter] for k, letter in enumerate(order, 1))


def test_rows_that_share_an_id_are_no_copies_of_each_other(spark):
    docs = documents(spark, {1: "a", 8: "a"}).union(documents(spark, {1: "a"}))
    cells = audit.failure_cells(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), audit.text_filters(F.col("text")))
    assert sorted((r.mask >> 4, r.n) for r in cells.collect()) == [(0, 2), (1, 1)]


def test_no_documents(spark):
    none = audit.failure_cells(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int"), audit.text_filters(F.col("text")))
    assert audit.audit_orders(none, "ABCDE").count() == 0
