"""Guards around broadcasts and hot keys."""

from __future__ import annotations

from admart.operators.common import code_list, null_safe_join


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_code_list_broadcast_only_within_bound(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("cast(id % 7 as string) as code", "id")
        codes = spark.createDataFrame([(str(i), f"name{i}") for i in range(7)], "code string, name string")
        small = facts.join(code_list(codes), "code", "left")
        large = facts.join(code_list(codes, max_rows=3), "code", "left")
        assert "BroadcastHashJoin" in _plan(small, capsys)
        assert "BroadcastHashJoin" not in _plan(large, capsys)
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, "n"), ("a", "x"), ("b", "y")], "k string, w string")
    got = {tuple(r) for r in null_safe_join(left, right, ["k"]).select("k", "v", "w").collect()}
    assert got == {(None, 1, "n"), ("a", 2, "x")}
