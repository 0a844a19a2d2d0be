"""Frequency caps, traffic alerts and user segments on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from admart import schemas
from admart.operators.delivery_watch import frequency_cap_effect, traffic_alerts
from admart.operators.engagement import user_value_segments


def _row(session, status, device="d", source="a", minute=0, day="20260601"):
    return (session, status, device, "1", source, "x", None, dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute), day)


def test_a_cap_keeps_the_first_impressions_of_a_device_and_day(spark):
    rows = [_row(f"s{i:02d}", "03", source="a" if i < 8 else "b", minute=i) for i in range(12)] * 2
    rows += [_row("s11", "04"), _row("s03", "04"), _row("s03", "06"), _row("s99", "03", minute=1440), _row("s98", "03", device="")]
    df = spark.createDataFrame(rows, schemas.RAW_SESSIONS)
    got = {(r["sources"], r["cap"]): tuple(r)[2:] for r in frequency_cap_effect(df).collect()}
    assert len(got) == 20
    assert got["a", 3] == (4, 5, 1, 1) and got["a", 4] == (5, 4, 0, 0) and got["a", 10] == (9, 0, 0, 0)
    assert got["b", 8] == (0, 4, 1, 0) and got["b", 10] == (2, 2, 1, 0)
    assert frequency_cap_effect(df.where("false")).count() == 0


def test_silence_and_jumps_raise_alerts(spark):
    rows = [_row(f"{source}{day}-{i}", "04", source=source, day=f"202606{day:02d}") for source in "ab" for day in range(1, 16) for i in range(10)]
    rows = [r for r in rows if not (r[4] == "a" and r[8] == "20260615")] + [_row("n", "00", day="20260620"), _row("n", "01", day="20260631")]
    df = spark.createDataFrame(rows, schemas.RAW_SESSIONS)
    got = {r["sources"]: tuple(r) for r in traffic_alerts(df).collect()}
    assert got == {"a": ("20260615", "a", "04", 0, 10.0, 0.0, -10.0, True), "b": ("20260615", "b", "04", 10, 10.0, 0.0, 0.0, False)}
    assert traffic_alerts(df.where("bdp_day < '20260610'")).count() == 0 and traffic_alerts(df.where("false")).count() == 0


def test_equal_figures_get_equal_ratings(spark):
    rows = [(f"u{i}", i, "20260601") for i in range(9)] + [("top", None, "20260602"), ("top", 100, "20260601"), (None, 5, "20260603")]
    df = spark.createDataFrame(rows, "user string, uscore int, bdp_day string")
    got = {r["user"]: (r["uscore"], r["segment"]) for r in user_value_segments(df).collect()}
    assert got == {"top": (100, "555"), **{f"u{i}": (i, f"55{i // 2 + 1}") for i in range(9)}}
    assert user_value_segments(df.where("false")).count() == 0
