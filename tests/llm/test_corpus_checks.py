"""Benchmark leaks and language scores against plain Python, and all operators on irregular tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from aircast.llm import language, leaks, lines, mixing, near, passages, quality, rules, secrets
from tests.llm.rows import ODD, documents, text, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_changed_copies_are_found_and_other_texts_are_not(spark):
    items = {i: " ".join(words(12 + 3 * i, 500 + i, 10**6)) for i in range(12)} | {90: None, 91: "", 92: "two words"}
    rng, texts, expected = random.Random(9), list(ODD), set()
    for i in range(12):
        for _ in range(5):
            copy = items[i].upper().split() if rng.random() < 0.3 else items[i].split()
            for k in range(int(leaks.allowed_edits(len(copy)))):
                copy[rng.randrange(len(copy))] = f"other{k}"
            expected.add((len(texts), i))
            texts.append(f"{text(rng.randrange(30), i)}\n{' '.join(copy)} {text(rng.randrange(3), i)}")
    texts += [text(200, i) for i in range(20)] + ["here two words are"]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(documents(spark, texts, item_id="int"), benchmark).collect()}
    assert found - expected == {(len(texts) - 1, 92)}
    assert len(expected - found) <= 1


def test_no_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_leaks(documents(spark, ["a b c"]), none).count() == 0
    assert leaks.find_leaks(documents(spark, []), none.union(spark.createDataFrame([(1, "a")], none.schema))).count() == 0
    assert language.score_language(documents(spark, [])).count() == 0


def test_language_scores_equal_plain_counts(spark):
    texts = [*ODD, *[" ".join(words(30, i, 12)) for i in range(15)]]
    found = [WORD.findall(t or "") for t in texts]
    runs = lambda t, n: Counter(tuple(t[k : k + n]) for k in range(len(t) - n + 1))
    count = sum((runs(t, n) for t in found for n in (1, 2, 3)), Counter())
    total = sum(map(len, found))
    got = {r.doc_id: r for r in language.score_language(documents(spark, texts, n="int")).collect()}
    for i, t in enumerate(found):
        others = count - sum((runs(t, n) for n in (1, 2, 3)), Counter())
        score = 0.0
        for k in range(len(t)):
            run, factor = tuple(t[max(0, k - 2) : k + 1]), 1.0
            while len(run) > 1 and not others[run]:
                run, factor = run[1:], factor * 0.4
            score += math.log(factor * (others[run] / others[run[:-1]] if len(run) > 1 else max(others[run], 1) / total))
        assert (got[i].n_words, got[i].log_score) == (len(t), pytest.approx(score))


def test_irregular_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "1 AS line", "'x' AS word")
    n, labels = docs.count(), spark.read.parquet(f"{odd}/labels.parquet")
    every_row = [
        rules.rule_ledger(docs), secrets.find_secrets(docs), quality.score_quality(docs, labels), mixing.mix_sources(docs),
        near.near_duplicates(docs), passages.remove_repeated_passages(docs), lines.remove_repeated_lines(docs),
    ]
    assert [df.count() for df in every_row] == [n] * len(every_row)
    assert language.score_language(docs).count() == docs.select("doc_id").distinct().count()
    assert leaks.find_leaks(docs, spark.read.parquet(f"{odd}/benchmark.parquet")).count() > 0
