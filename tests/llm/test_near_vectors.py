"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from admart.llm import near_vectors


def test_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    rng = np.random.default_rng(4)
    # Made-up vectors: clusters around centres, with cosines on both sides of the threshold, and copies.
    centres = rng.normal(size=(12, 32))
    x = np.concatenate([centres[i % 12] + rng.normal(size=32) * rng.choice([0.05, 0.1, 0.13]) for i in range(500)]).reshape(500, 32)
    x = np.concatenate([x, x[:40], rng.normal(size=(200, 32))])
    label = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None), (2001, [1.0, 2.0], 1), (2002, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumnRenamed("x", "twin")
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() and true.sum() > 1000
    assert len(got) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in [*range(1000, 1006), 2000])
    assert (got[2002]["n_links"], got[2002]["component_id"]) == (1, 2001)
    assert near_vectors.near_duplicate_vectors(table.where("false")).count() == 0
