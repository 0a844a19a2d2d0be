"""Property tests of the custom operators against brute force on random small inputs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from admart.operators.audience import cohort_retention, _first_days
from admart.operators.ranking import rank_with_ties

GROUPS = st.sampled_from(["g1", "g2", None])
VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(GROUPS, st.text(alphabet="abcdef", min_size=1, max_size=3), VALUES), max_size=40),
       k=st.integers(min_value=1, max_value=5))
def test_rank_with_ties_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, member string, v int")
    got = sorted(
        (r["g"] or "", r["member"], -1 if r["v"] is None else r["v"], r["rank"])
        for r in rank_with_ties(df, ["g"], "v", k).collect()
    )
    expected = []
    for g, member, v in rows:
        same = [w for gg, _, w in rows if gg == g]
        if v is None:
            higher = sum(1 for w in same if w is not None)
        else:
            higher = sum(1 for w in same if w is not None and w > v)
        if higher + 1 <= k:
            expected.append((g or "", member, -1 if v is None else v, higher + 1))
    assert got == sorted(expected)


DAYS = [(dt.date(2026, 6, 1) + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(12)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "U1", "u1 "]), st.sampled_from(DAYS)), min_size=1, max_size=30))
def test_cohort_retention_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(sorted(set(pairs)), "user string, bdp_day string")
    got = {(r["cohort_day"], r["day_n"]): (r["cohort_size"], r["retained"])
           for r in cohort_retention(_first_days(df, "user")).collect()}
    pdf = pd.DataFrame(sorted(set(pairs)), columns=["user", "bdp_day"])
    first = pdf.groupby("user")["bdp_day"].min()
    active = set(map(tuple, pdf.values.tolist()))
    expected = {}
    for cohort in sorted(set(first.values)):
        members = [u for u, d in first.items() if d == cohort]
        for n in range(1, 8):
            day = (dt.datetime.strptime(cohort, "%Y%m%d") + dt.timedelta(days=n)).strftime("%Y%m%d")
            expected[(cohort, n)] = (len(members), sum(1 for u in members if (u, day) in active))
    assert got == expected
