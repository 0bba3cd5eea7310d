"""Divergence of sources against plain Python with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aircast.llm import divergence
from tests.llm.rows import ODD, documents, words


def brute_force(rows: list[tuple[str, str, str]], listed: int) -> set[tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    found = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))) for lang, source, text in rows]
    out = set()
    for lang in {x[0] for x in found}:
        own = [(source, terms) for l, source, terms in found if l == lang]
        in_docs = Counter(t for _, terms in own for t in set(terms))
        kept = {t for t, n in in_docs.items() if n >= 3}
        counts = defaultdict(Counter)
        for source, terms in own:
            counts[source].update(t for t in terms if t in kept)
        everywhere = sum(counts.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        q = share(everywhere)
        shares = {source: share(c) for source, c in counts.items()}
        for source, p in shares.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other.encode()) for other, o in shares.items() if other != source]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[source][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("sources, terms", [(32, 8192), (2, 5)])
def test_divergence_equals_brute_force(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    rng = random.Random(8)
    name = lambda w: "".join(chr(97 + int(d)) for d in w[1:]) + rng.choice(["", "É", "é漢"])
    texts = [*ODD, *[rng.choice([" ", "-", " ", "1"]).join(name(w).title() if rng.random() < 0.3 else name(w) for w in words(60, i, 40)) for i in range(70)], "only here", "1 2 3"]
    docs = documents(spark, texts, term="int", p="string").withColumnRenamed("lang", "language").selectExpr("*", "CASE WHEN doc_id > 76 THEN 'xx' ELSE language END AS lang")
    rows = [(r.lang or "", r.source or "", r.text or "") for r in docs.collect()]
    assert {tuple(r) for r in divergence.compare_sources(docs, listed=9).collect()} == brute_force(rows, 9)


def test_no_documents(spark):
    assert divergence.compare_sources(documents(spark, [])).count() == 0
