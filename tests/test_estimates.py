"""Queries without an exact answer: checked against brute force or held-out data."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from admart.operators import approx, identity, models
from admart.operators import detail as detail_ops
from admart.operators import engagement, marts
from admart.operators.common import hot_keys, skewed_join
from admart.operators.graph import connected_components
from admart.plans import queries
from admart.sources import tables


def _position_ok(sorted_vals, value, q, tol=0.01):
    """The value occupies a 1-based position within tol * n of ceil(q * n)."""
    n = len(sorted_vals)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(p - target) <= tol * n for p in positions)


def test_approx_channel_devices_within_stated_error(spark, sf001):
    mi = detail_ops.mart_input(detail_ops.customer_detail(tables.sessions(spark, sf001)))
    exact = {tuple(r[:4]): (r["user_count"], r["total_count"]) for r in
             marts.channel_mart(mi).select("bdp_day", *marts.CHANNEL_KEYS, "user_count", "total_count").collect()}
    est = {tuple(r[:4]): (r["approx_user_count"], r["total_count"]) for r in
           approx.approx_channel_devices(mi).select("bdp_day", *marts.CHANNEL_KEYS, "approx_user_count", "total_count").collect()}
    assert exact.keys() == est.keys()
    big = []
    for k, (u, t) in exact.items():
        a, t2 = est[k]
        assert t == t2
        assert abs(a - u) <= max(2, 0.15 * u)
        if u >= 100:
            big.append(abs(a - u) / u)
    assert not big or sum(big) / len(big) <= 0.05


def test_approx_age_quantiles_within_rank_error(spark, sf001):
    d = detail_ops.customer_detail(tables.sessions(spark, sf001))
    groups = defaultdict(list)
    for r in d.where(F.col("age").between(1, 100)).select("bdp_day", "sources", "age").collect():
        groups[(r["bdp_day"], r["sources"])].append(r["age"])
    out = approx.approx_age_quantiles(d).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r["bdp_day"], r["sources"])])
        assert r["n"] == len(vals)
        assert _position_ok(vals, r["p50_age"], 0.5) and _position_ok(vals, r["p90_age"], 0.9)


def test_approx_score_quantiles_within_rank_error(spark, sf001):
    scores = engagement.user_scores(engagement.scored_actions(tables.actions(spark, sf001)))
    groups = defaultdict(list)
    for r in scores.where("user IS NOT NULL AND uscore IS NOT NULL").collect():
        groups[r["bdp_day"]].append(r["uscore"])
    for r in approx.approx_user_score_quantiles(scores).collect():
        vals = sorted(groups[r["bdp_day"]])
        assert r["users"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _position_ok(vals, r[col], q), (r["bdp_day"], col)


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_id = defaultdict(list)
    for d, i in pairs:
        by_id[i].append(d)
        find(d)
    for devs in by_id.values():
        for other in devs[1:]:
            a, b = find(devs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for d in parent:
        members[find(d)].add(d)
    out = {}
    for devs in members.values():
        ids = {i for d, i in pairs if d in devs}
        for d in devs:
            out[d] = (min(devs), len(devs), len(ids))
    return out


def test_identity_components_match_union_find(spark, odd):
    s = tables.sessions(spark, odd)
    pairs = [(r[0], r[1]) for r in identity.device_id_edges(s).collect()]
    expected = _brute_components(pairs)
    got = {r["device_num"]: (r["component_id"], r["component_devices"], r["component_ids"])
           for r in identity.device_identity_components(s).collect()}
    assert got == expected


def test_skewed_join_equals_plain_join(spark):
    # Made-up rows: key 'h' is hot, 'n' is not, 'x' has no partner.
    rows = [("h", i) for i in range(30_000)] + [(f"k{i}", i) for i in range(15_000)] + [("x", 3), (None, 4)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("h", "H"), ("k7", "N"), ("other", "O")], "k string, w string")
    assert [r["k"] for r in hot_keys(big, "k").collect()] == ["h"]
    for how in ("inner", "left"):
        plain, split = big.join(small, "k", how), skewed_join(big, small, "k", how)
        assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()


def test_hot_keys_of_an_empty_table(spark):
    assert hot_keys(spark.createDataFrame([], "k string"), "k").count() == 0


@pytest.mark.parametrize("order", ["ascending", "descending", "random"])
def test_components_follow_long_chains_in_few_rounds(spark, order, monkeypatch):
    # A made-up chain of 1,000 nodes, numbered along the chain, against it or at random.
    n = 1000
    names = list(range(n))
    if order == "descending":
        names.reverse()
    elif order == "random":
        random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long").coalesce(1)
    checkpoints = []
    frame = type(edges)
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: checkpoints.append(1) or real(self, *a))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(range(n), 0)
    assert len(checkpoints) <= 1 + 3 * 14


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (None, 4), (5, None), (3, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (2, 2), (3, 2), (9, 2)}
    assert connected_components(edges.where("a > 100")).count() == 0


def _auc(labels, probs):
    pos = [p for p, y in zip(probs, labels) if y == 1]
    neg = [p for p, y in zip(probs, labels) if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_click_propensity_quality(spark, sf001):
    out = queries.click_propensity(spark, sf001).collect()
    days = {r["bdp_day"] for r in out}
    assert min(days) >= "20260624"
    assert len({r["release_session"] for r in out}) == len(out)
    labels = [r["label"] for r in out]
    probs = [r["probability"] for r in out]
    assert all(0.0 <= p <= 1.0 for p in probs)
    if labels.count(1) >= 50 and labels.count(0) >= 50:
        assert _auc(labels, probs) >= 0.55
        assert abs(sum(probs) / len(probs) - sum(labels) / len(labels)) <= 0.03


def test_forecast_beats_zero_in_backtest(spark, sf001):
    scores = engagement.user_scores(engagement.scored_actions(tables.actions(spark, sf001))).cache()
    actual = {(r["user"], r["bdp_day"]): (r["uscore"] or 0) for r in scores.where("user IS NOT NULL").collect()}
    model_abs = model_sq = zero_abs = zero_sq = n = 0
    for held, prev in (("20260626", "20260625"), ("20260627", "20260626"), ("20260628", "20260627"),
                       ("20260629", "20260628"), ("20260630", "20260629")):
        history = scores.where(F.col("bdp_day") < held)
        for r in models.user_score_forecast(history, prev).collect():
            truth = actual.get((r["user"], held), 0)
            model_abs += abs(r["forecast_uscore"] - truth)
            model_sq += (r["forecast_uscore"] - truth) ** 2
            zero_abs += abs(truth)
            zero_sq += truth**2
            n += 1
    assert n > 0
    assert model_abs < zero_abs and model_sq < zero_sq


def test_behavior_clusters_cover_every_device(spark, sf001):
    s = tables.sessions(spark, sf001)
    out = models.device_behavior_clusters(s, k=4)
    n_devices = s.where("device_num IS NOT NULL").select("device_num").distinct().count()
    rows = out.collect()
    assert len(rows) == n_devices == len({r["device_num"] for r in rows})
    assert {r["cluster"] for r in rows} <= set(range(4))
    assert any(r["bot_like"] for r in rows)
    heaviest = max(rows, key=lambda r: r["rows"])
    assert heaviest["bot_like"]


def test_forecast_counts_old_scores(spark):
    rows = [("u", "20260629", 4), ("v", "20260629", 4), ("v", "20260601", 1000)]
    scores = spark.createDataFrame(rows, "user string, bdp_day string, uscore int")
    got = {r["user"]: r["forecast_uscore"] for r in models.user_score_forecast(scores, "20260630").collect()}
    assert got["v"] > got["u"] == 1.0
