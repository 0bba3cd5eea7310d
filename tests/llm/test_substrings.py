"""Repeated byte strings against brute force on small texts."""

from __future__ import annotations

import random

import pytest

from aircast.llm import substrings
from tests.llm.rows import ODD, documents, text


def brute_force(texts: dict[int | None, str | None], length: int) -> dict[int | None, tuple[int, int, int, bytes]]:
    raw = {i: (t or "").encode() for i, t in texts.items()}
    lowest: dict[bytes, float] = {}
    number = {i: float("inf") if i is None else i for i in raw}
    for i, t in raw.items():
        for k in range(len(t) - length + 1):
            w = t[k : k + length]
            lowest[w] = min(lowest.get(w, number[i]), number[i])
    out = {}
    for i, t in raw.items():
        seen, gone = set(), bytearray(len(t))
        for k in range(len(t) - length + 1):
            w = t[k : k + length]
            if w in seen or lowest[w] < number[i]:
                gone[k : k + length] = b"\1" * length
            seen.add(w)
        spans = sum(g and not b for g, b in zip(gone, b"\0" + gone))
        out[i] = len(t), sum(gone), spans, bytes(x for x, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("length, most", [(100, 50_000), (100, 3), (40, 50_000), (20, 50_000)])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, length, most):
    monkeypatch.setattr(substrings, "MOST_PIECES", most)
    rng = random.Random(length + most)
    base = [text(60, i) + " é漢 " for i in range(4)]
    texts = dict(enumerate(ODD))
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            s = rng.choice(base)
            a = rng.randrange(len(s) - 130)
            s = list(s[a : a + rng.randrange(length - 5, 260)])
            for _ in range(rng.choice([0, 0, 1, 3])):
                s[rng.randrange(len(s))] = rng.choice("xyé")
            parts.append("".join(s))
        texts[20 + i] = rng.choice(["", "|", "\n"]).join(parts)
    texts |= {90: base[0], 91: base[0], 92: base[1] * 3, 93: "ab" * 300, 94: "ab" * 80 + "c" + "ab" * 60, 95: "x" * 150, 5000: texts[30], 17: text(30, 1)}
    got = substrings.remove_repeated_strings(documents(spark, texts, doc="int", gone="string").repartition(5), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute_force(texts, length)


def test_repeated_ids_and_missing_ones(spark):
    shared = text(40, 1)
    docs = documents(spark, {1: shared, 2: text(50, 2)})
    docs = docs.union(docs).union(docs.selectExpr("cast(null AS long)", "text", "lang", "source", "n_chars"))
    got = sorted((r.doc_id or 99, r.n_removed) for r in substrings.remove_repeated_strings(docs).collect())
    n = [len(shared), len(text(50, 2))]
    assert got == sorted([(1, 0), (1, 0), (2, 0), (2, 0), (99, n[0]), (99, n[1])])


def test_no_documents(spark):
    assert substrings.remove_repeated_strings(documents(spark, [])).count() == 0
