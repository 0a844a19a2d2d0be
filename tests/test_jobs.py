"""Jobs that write tables: partition overwrite, idempotency, ranges and loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from admart import schemas
from admart.plans import action_jobs, raw_layer
from admart.sources.sinks import append_table, overwrite_days, read_table
from admart.sources.tables import MissingColumnError
from tests.helpers import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_SESSIONS)


def _raw_rows():
    # Invented sessions, devices and ID numbers, made up for the test.
    exts = '{"idcard":"990000199001010015","area_code":"990000","aid":"a1","matter_id":"m1"}'
    rows = []
    for day, n in (("20260601", 3), ("20260602", 2), ("20260603", 4)):
        for i in range(n):
            rows.append((f"s{day}{i}", "01", f"d{i % 2}", "1", "src", "ch01", exts, T0, day))
    rows.append(("s-x", "01", None, None, None, None, "not json", None, "20260602"))
    rows.append(("s-x", "01", None, None, None, None, "not json", None, "20260602"))
    rows.append(("s-y", " 01", "d5", "2", "src", "ch01", exts, T0, "20260602"))
    rows.append(("s-z", "03", "d5", "2", "src", "ch01", exts, T0, "20260603"))
    return rows


def _days(df, col="bdp_day"):
    return sorted({r[col] for r in df.select(col).distinct().collect()})


def test_overwrite_replaces_only_written_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    schema = schemas.USER_ACTIONS
    a = spark.createDataFrame([("u1", "01", "20260601"), ("u2", "02", "20260602")], schema)
    overwrite_days(a, path, schema)
    b = spark.createDataFrame([("u3", "03", "20260602")], schema)
    overwrite_days(b, path, schema)
    overwrite_days(b, path, schema)
    got = rows_of_spark(read_table(spark, path, schema))
    assert sorted(got) == [("u1", "01", "20260601"), ("u3", "03", "20260602")]
    # Columns in another order land by name.
    swapped = spark.createDataFrame([("20260602", "04", "u4")], "bdp_day string, action string, user string")
    overwrite_days(swapped, path, schema)
    got = rows_of_spark(read_table(spark, path, schema))
    assert sorted(got) == [("u1", "01", "20260601"), ("u4", "04", "20260602")]
    # Rewriting with no rows leaves the old partitions.
    overwrite_days(spark.createDataFrame([], schema), path, schema)
    assert len(rows_of_spark(read_table(spark, path, schema))) == 2


def test_day_ranges_hold_only_real_days(spark):
    from admart.operators.common import in_days
    from admart.plans.days import data_day_span

    keys = ["20260601", "2026061", "20260631", "20260615", "2026-06-10", "20260701", "20260530"]
    df = spark.createDataFrame([(k,) for k in keys], "bdp_day string")
    got = sorted(r["bdp_day"] for r in in_days(df, "20260601", "20260701").collect())
    assert got == ["20260601", "20260615"]
    assert [r["bdp_day"] for r in in_days(df, "20260615", "20260615").collect()] == ["20260615"]
    assert data_day_span(df) == ("20260530", "20260702")


def test_append_never_touches_existing_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    schema = schemas.USER_ACTIONS
    a = spark.createDataFrame([("u1", "01", "20260601")], schema)
    append_table(a, path, schema)
    append_table(a, path, schema)
    assert rows_of_spark(read_table(spark, path, schema)) == [("u1", "01", "20260601")] * 2


def test_action_backfill_counts_match_tables(spark, scratch_dir):
    rows = [("u1", "01", "20260601"), ("u1", "05", "20260601"), ("u1", None, "20260601"),
            ("U1", "99", "20260602"), (None, "02", "20260602"), ("u1 ", "01 ", "20260602")]
    actions = spark.createDataFrame(rows, schemas.USER_ACTIONS)
    wh = os.path.join(scratch_dir, "wh")
    got = sorted(rows_of_spark(action_jobs.action_backfill(spark, actions, wh, "20260601", "20260603")))
    assert got == [
        ("scored_actions", "20260601", 3), ("scored_actions", "20260602", 3),
        ("user_scores", "20260601", 1), ("user_scores", "20260602", 3),
    ]
    scores = sorted(rows_of_spark(action_jobs.read_user_scores(spark, wh)), key=str)
    assert ("u1", 6, "20260601") in scores and ("U1", None, "20260602") in scores and (None, 2, "20260602") in scores


def test_snapshot_overwrite_keeps_only_second_range(spark, scratch_dir):
    rows = [("u1", "01", "20260601"), ("u1", "01", "20260601"), ("u2", "04", "20260603")]
    actions = spark.createDataFrame(rows, schemas.USER_ACTIONS)
    path = os.path.join(scratch_dir, "snap")
    out = action_jobs.snapshot_overwrite(spark, actions, path, ("20260601", "20260604"), ("20260601", "20260602"))
    assert rows_of_spark(out) == [("u1", 1, "20260601")] * 2


def test_ods_loads_require_declared_columns(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad.parquet")
    spark.createDataFrame([("x", "01", "20260601")], "person string, action string, bdp_day string").write.parquet(bad)
    with pytest.raises(MissingColumnError):
        raw_layer.load_raw_actions(spark, bad, os.path.join(scratch_dir, "ods"))
    src = os.path.join(scratch_dir, "src.parquet")
    _sessions(spark, _raw_rows()).drop("exts").write.parquet(src)
    with pytest.raises(MissingColumnError):
        raw_layer.load_raw_sessions(spark, src, os.path.join(scratch_dir, "ods2"))


def test_ods_load_checks_every_file_before_writing(spark, scratch_dir):
    folder, table = os.path.join(scratch_dir, "raw data"), os.path.join(scratch_dir, "ods")
    rows = _sessions(spark, _raw_rows()).coalesce(1)
    rows.write.parquet(folder)
    assert raw_layer.load_raw_sessions(spark, folder, os.path.join(scratch_dir, "good")).count() == rows.count()
    rows.drop("exts").write.mode("append").parquet(folder)
    with pytest.raises(MissingColumnError, match="exts"):
        raw_layer.load_raw_sessions(spark, folder, table)
    assert not os.path.exists(table)


def test_ods_session_load_keeps_values_and_day_text(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src.parquet")
    raw = _sessions(spark, _raw_rows())
    raw.write.parquet(src)
    table = os.path.join(scratch_dir, "ods")
    first = rows_of_spark(raw_layer.load_raw_sessions(spark, src, table))
    second = raw_layer.load_raw_sessions(spark, src, table)
    assert dict(second.dtypes)["bdp_day"] == "string"
    assert_same_rows(rows_of_spark(second), first, "reload")
    assert_same_rows(first, rows_of_spark(raw), "values")


def test_dedup_rewrite_touches_only_its_day(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src.parquet")
    rows = _raw_rows()
    raw = _sessions(spark, rows + [rows[0]])
    raw.write.parquet(src)
    table = os.path.join(scratch_dir, "ods")
    raw_layer.load_raw_sessions(spark, src, table)
    out = rows_of_spark(raw_layer.rewrite_day_deduplicated(spark, table, "20260602"))
    again = rows_of_spark(raw_layer.rewrite_day_deduplicated(spark, table, "20260602"))
    assert_same_rows(again, out, "rerun")
    expected = [r for r in rows_of_spark(raw) if r[-1] != "20260602"]
    expected += list(set(r for r in rows_of_spark(raw) if r[-1] == "20260602"))
    assert_same_rows(out, expected, "dedup")
    unchanged = rows_of_spark(raw_layer.rewrite_day_deduplicated(spark, table, "20260615"))
    assert_same_rows(unchanged, out, "empty day")


def test_preview_is_a_sample_of_one_day(spark, odd):
    from collections import Counter

    from admart.operators.detail import customer_detail
    from admart.sources import tables

    s = _sessions(spark, _raw_rows())
    prev = raw_layer.detail_preview(s, "20260603", n=2).collect()
    assert len(prev) == 2 and {r["bdp_day"] for r in prev} == {"20260603"}
    assert raw_layer.detail_preview(s, "20260603").count() == 4
    raw = tables.sessions(spark, odd)
    day = "20260615"
    sample = Counter(rows_of_spark(raw_layer.detail_preview(raw, day)))
    whole = Counter(rows_of_spark(customer_detail(raw, day, day)))
    assert sum(sample.values()) == min(10, sum(whole.values()))
    assert not sample - whole
