"""The toxicity network: its gradients, its accuracy on held-out documents, and odd texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from admart.llm import queries, toxicity


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(5, 4, 3)).astype(np.float32), np.array([0, 1, 1, 0])

    def loss(net):
        p = 1 / (1 + np.exp(-net.read(x).astype(float)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name in toxicity.Network().w:
        net = toxicity.Network()
        net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
        moments = {}
        base = {k: v.copy() for k, v in net.w.items()}
        net.learn(x, y, moments, 0.0)
        gradient = moments[name][0] / 0.1
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        sides = []
        for step in (1e-3, -1e-3):
            net.w = {k: v.copy() for k, v in base.items()}
            net.w[name][at] += step
            sides.append(loss(net))
        assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=0.02, abs=1e-5)


def test_held_out_documents(spark, sf001):
    rows = queries.document_toxicity(spark, sf001).collect()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert len(rows) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    right = sum(r["predicted"] == labels[r["doc_id"]] for r in held)
    assert right >= 0.85 * len(held)


def test_odd_texts_and_missing_labels(spark):
    texts = pa.array(["you vile thing", "a fine day", "so vile a man", "what a day", "vile", "fine"] * 5)
    model = toxicity.fit(texts, np.array([1, 0] * 15))
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "vile " * 3000, "z")], "doc_id long, text string, toxicity string")
    rows = {r["doc_id"]: r["toxicity"] for r in toxicity.with_scores(docs, model).collect()}
    assert rows[1] == rows[2] < 0.5 < rows[3]
    assert toxicity.with_scores(docs.where("false"), model).count() == 0
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    assert {r["toxicity"] for r in toxicity.with_scores(docs, toxicity.fit_on(docs, labels)).collect()} == {0.0}
