"""The corpus pipeline on a small folder: every stage's decisions take effect."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_stages(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns, name
        seen.append(docs.count())
    assert seen[0] > seen[1] > seen[2] >= seen[3] and seen[4] > 0
    got = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert got.count() == seen[4]
    total = got.selectExpr("sum(n_tokens)", "max(start + n_tokens)").first()
    assert total[0] == total[1]


def test_repeated_and_missing_ids(spark):
    text = lambda k: " ".join(hashlib.sha256(f"{k} {n}".encode()).hexdigest()[:7] for n in range(80))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (2, text(3)), (3, text(1)), (None, text(4)), (None, text(4)), (None, text(5)), (None, text(1))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").cache()
    assert sorted(r.text for r in kept.collect()) == sorted([text(1), min(text(2), text(3)), text(4), text(5)])
    assert {r.doc_id for r in kept.collect() if r.text == text(1)} == {1}
    assert kept.select("doc_id").where("doc_id is not null").distinct().count() == 4
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert {r.text for r in mixed.collect()} == {r.text for r in kept.collect()}


def test_columns_named_like_working_columns_stay(spark):
    text = lambda k: " ".join(hashlib.sha256(f"{k} {n}".encode()).hexdigest()[:7] for n in range(80))
    rows = [(k, text(k), "web", place, 7 + k, k) for k, place in enumerate(["Rome", "Oslo", "Rome"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string, copy long, size long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, "")
        assert sorted(map(tuple, docs.distinct().collect())) == rows


def test_no_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.count() == 0
