"""Each stage of the corpus pipeline on a few documents: what has to go goes, clean documents stay."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

WORDS = "the river ran past seven quiet mills while every miller slept and dreamt of bread that nobody had baked".split()
ITEM = "which of these four metals melts first when all are heated slowly in one open pan"
# A made-up key, not a real credential.
KEY = "ghp_" + "a1B2c3D4e5F6" * 3


@pytest.fixture()
def docs(spark):
    clean = " ".join(WORDS * 3)
    rows = [
        (1, clean), (2, clean), (3, clean + " again"), (4, "an answer sheet: " + ITEM + " and so on"), (5, f"token = {KEY} end"),
        (6, " ".join(reversed(WORDS))), (7, None), (8, ""),
    ]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def _ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_one_of_each_group_of_near_duplicates_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == [1, 4, 5, 6, 7, 8]


def test_documents_with_benchmark_items_go(spark, docs, scratch_dir):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and _ids(kept) == [1, 2, 3, 5, 6, 7, 8]


def test_secrets_are_masked_and_nothing_else_changes(spark, docs):
    masked = {r["doc_id"]: r["text"] for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert KEY not in masked[5] and masked[5].endswith(" end")
    assert {k: v for k, v in masked.items() if k != 5} == {k: v for k, v in before.items() if k != 5}


def test_toxic_documents_go(spark, scratch_dir):
    # Made-up texts, toxic only by their label.
    rows = [(i, f"{'you vile thing' if i % 2 else 'a fine calm day'} number {i}") for i in range(80)]
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch_dir)
    assert _ids(kept) == list(range(0, 80, 2))


def test_every_document_is_encoded(spark, docs):
    assert _ids(corpus_pipeline.encode(spark, docs, "")) == list(range(1, 9))
