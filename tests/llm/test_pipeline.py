"""Stages of the corpus pipeline keep what only they could lose."""

from __future__ import annotations

import corpus_pipeline
from aircast.llm import quality
from tests.llm.rows import documents, text


def test_the_quality_stage_keeps_what_the_verdict_accepts(spark, sf0001, monkeypatch):
    scores = spark.createDataFrame([(0, 0.4), (1, 0.6), (2, 0.7), (3, 0.9)], "doc_id long, score double")
    monkeypatch.setattr(quality, "score_quality", lambda docs, labels: scores)
    verdicts = {r.doc_id for r in quality.document_quality(spark, sf0001).where("predicted = 1").collect()}
    kept = corpus_pipeline.keep_good(spark, documents(spark, [text(5, i) for i in range(4)]), sf0001)
    assert {r.doc_id for r in kept.collect()} == verdicts == {2, 3}


def test_short_documents_keep_the_lines_that_only_they_have(spark):
    shared = text(8, 1)
    docs = documents(spark, [shared, f"{shared}\nonly here", shared, f"{shared}\n\n \u3000", "two words", None])
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {0: (shared, len(shared)), 1: ("only here", 9), 4: ("two words", 9), 5: (None, None)}


def test_rows_that_share_an_id_keep_their_texts(spark):
    shared = text(8, 1)
    docs = documents(spark, {0: shared, 1: f"{shared}\nfirst"}).union(documents(spark, {1: f"second\n{shared}", 2: shared}))
    got = sorted((r.doc_id, r.text) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect())
    assert got == sorted([(0, shared), (1, f"{shared}\nfirst"), (1, f"second\n{shared}")])


def test_one_row_of_each_group_stays(spark):
    a, b = text(60, 1), text(60, 2)
    near_a = " ".join(a.split()[:58])
    docs = documents(spark, {3: a, 5: near_a, 7: b, 8: None, 9: " "}, id="int", copy="int", known="string", row="int")
    docs = docs.union(docs).union(docs.selectExpr("cast(null AS long) AS doc_id", *docs.columns[1:]))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1] * 5 + [3, 7, 8, 8, 9, 9]


def test_documents_with_an_item_go(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first().text
    docs = documents(spark, {1: f"{text(9, 1)} {item} {text(5, 2)}", 2: text(50, 3), 3: None, 4: ""}, item_id="int", edits="int")
    kept = corpus_pipeline.drop_leaks(spark, docs.union(docs), sf0001)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 3, 4, 4]


def test_every_stage_takes_irregular_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("*", "1 AS score", "2 AS kept", "3 AS count")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, odd).checkpoint()
        assert 0 < docs.count() <= before.count() and set(before.columns) <= set(docs.columns), name
    assert stage(spark, docs.limit(0), odd).count() == 0
