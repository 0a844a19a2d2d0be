"""The class model against plain counts, and on held-out sentences."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from admart.llm import class_model
from admart.llm.class_model import score_texts


def _words(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")] + [None]


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_counts_and_base_score_match_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(class_model, "BLOCK_BYTES", block_bytes)
    texts = ["The cat sat", "the dog\tsat\n on É", "", None, "  ", "a a a a", "unseen words 99", "cat É é", "x" * 5000]
    rows = [(i, t, i % 4 != 2, "other") for i, t in enumerate(texts * 3)] + [(None, "no key", None, ""), (0, texts[0], True, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, used boolean, words string").repartition(3)
    count = Counter(w for _, t, used, _ in rows if used for w in _words(t))
    total, distinct = sum(count.values()), len(count)
    want = []
    for key, text, used, _ in rows:
        words = _words(text)
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        want.append((key, bool(used), len(words), sum(count[w] > 0 for w in words), total, round(base, 6)))
    found = score_texts(docs, "used").collect()
    assert sorted(((*r[:5], round(r[5], 6)) for r in found), key=str) == sorted(want, key=str)
    assert all(r["score"] < 0 for r in found)


def _sentences(n, seed):
    rng, out = np.random.default_rng(seed), []
    for _ in range(n):
        parts = []
        for kind in ("det", "noun", "verb") * 4:
            parts.append(f"{kind}{int(rng.zipf(1.4)) % 60}{kind[-2:]}")
        out.append(" ".join(parts))
    return out


def test_classes_predict_held_out_sentences_better_than_frequencies(spark):
    rows = [(i, t, i % 5 > 0) for i, t in enumerate(_sentences(2000, 1))]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, used boolean"), "used")
    base, score, n = found.where("NOT used").selectExpr("sum(base_score)", "sum(score)", "sum(n_tokens)").first()
    assert (score - base) / n > 0.3


def test_without_training_texts_all_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "some words", False), (2, None, None)], "doc_id long, text string, used boolean")
    assert [tuple(r) for r in score_texts(docs, "used").orderBy("doc_id").collect()] == [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), "used").count() == 0
