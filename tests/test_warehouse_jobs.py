"""Catalog refresh, queued requests, erasure and profile history: hand-worked rows, reruns and stops."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest

from admart import schemas
from admart.operators.common import DayBoundError
from admart.operators.detail import customer_detail, mart_input
from admart.operators.marts import channel_mart
from admart.plans import catalog_jobs, profile_history
from admart.sources.catalog import OVERWRITE_MODE, MissingTableError, create_table, replace_days
from admart.sources.sinks import read_table
from admart.sources.tables import MissingColumnError
from tests.helpers import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def _payload(idcard, area="990000"):
    return f'{{"idcard":"{idcard}","area_code":"{area}"}}'


# Invented sessions, devices and ID numbers, made up for the test.
ANN, BOB = "990000199001010015", "99000019800101002X"


def _row(session, device, exts, day, status="01"):
    return (session, status, device, "1", "src", "ch01", exts, T0, day)


ROWS = [
    _row("s1", "d1", _payload(ANN), "20260601"),
    _row("s1", "d1", _payload(ANN), "20260601"),
    _row("s2", "d2", _payload(BOB), "20260601"),
    _row("s3", "d1", _payload(ANN), "20260602"),
    _row("s4", "d2", _payload(BOB), "20260603"),
    _row("s4", "d2", _payload(BOB), "20260603"),
    _row("s5", "d1", f"broken {ANN}", "20260603", "03"),
]


def _sessions(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.RAW_SESSIONS)


@pytest.fixture()
def named(spark, scratch_dir):
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_dir}'")
    names = catalog_jobs.ReleaseTables(*(f"{database}.{t}" for t in ("raw", "detail", "channel", "demographic")))
    # The raw table's columns stand in another order than declared.
    shuffled = schemas.T.StructType(sorted(schemas.RAW_SESSIONS.fields, key=lambda f: (f.name == "bdp_day", f.name)))
    for name, schema in zip(names, (shuffled, schemas.CUSTOMER_DETAIL, schemas.CHANNEL_MART, schemas.DEMOGRAPHIC_MART)):
        create_table(spark, name, schema)
    replace_days(_sessions(spark), names.raw, ["20260601", "20260602", "20260603"], schemas.RAW_SESSIONS)
    return names


def test_refresh_replaces_only_the_days_in_range(spark, named):
    before = spark.conf.get(OVERWRITE_MODE)
    assert catalog_jobs.refresh(spark, named, "20260601", "20260604") == ["20260601", "20260602", "20260603"]
    raw = _sessions(spark)
    assert_same_rows(rows_of_spark(spark.table(named.raw).select(*raw.columns)), rows_of_spark(raw), "raw by name")
    catalog_jobs.drop_repeated_rows(spark, named, "20260601", "20260602")
    catalog_jobs.refresh(spark, named, "20260601", "20260602")
    want = channel_mart(mart_input(customer_detail(_sessions(spark, ROWS[1:]))))
    found = rows_of_spark(spark.table(named.channel).select(*want.columns))
    assert_same_rows(found, rows_of_spark(want), "distinct rows in range, repeats elsewhere")
    both = rows_of_spark(catalog_jobs.both_marts(spark, named))
    catalog_jobs.drop_repeated_rows(spark, named, "20260601", "20260602")
    catalog_jobs.refresh(spark, named, "20260601", "20260602")
    assert_same_rows(rows_of_spark(catalog_jobs.both_marts(spark, named)), both, "again")
    assert spark.conf.get(OVERWRITE_MODE) == before and OVERWRITE_MODE not in spark.conf.getAll


def test_refresh_empties_days_that_lost_all_rows(spark, named):
    catalog_jobs.refresh(spark, named, "20260601", "20260604")
    replace_days(_sessions(spark, []), named.raw, ["20260602"], schemas.RAW_SESSIONS)
    catalog_jobs.refresh(spark, named, "20260602", "20260602")
    for name in named:
        assert {r[0] for r in spark.table(name).select("bdp_day").distinct().collect()} == {"20260601", "20260603"}


def test_refresh_checks_tables_before_writing(spark, named):
    with pytest.raises(DayBoundError):
        catalog_jobs.refresh(spark, named, "2026061", "20260602")
    with pytest.raises(MissingTableError):
        catalog_jobs.refresh(spark, named._replace(demographic=f"{named.demographic}_gone"), "20260601", "20260604")
    create_table(spark, f"{named.channel}_short", schemas.T.StructType([f for f in schemas.CHANNEL_MART.fields if f.name != "user_count"]))
    with pytest.raises(MissingColumnError, match="user_count"):
        catalog_jobs.refresh(spark, named._replace(channel=f"{named.channel}_short"), "20260601", "20260604")
    assert spark.table(named.detail).count() == 0


REQUESTS = [
    (1, "mart_job", "20260601", "20260603", T0),
    (2, "detail_job", "20260601", "20260602", T0),
    (3, "detail_job", "20260601", "20260601", T0),
    (4, "user_score_job", "20260601", "20260602", T0),
    (5, "action_score_job", "20260601", "20260603", T0),
    (6, "detail_job", "20260631", "20260603", T0),
    (7, "Detail_job", "20260601", "20260603", T0),
    (8, "mart_job", "20260601", None, T0),
    (9, "mart_job", "20260609", "20260601", T0),
]
ACTIONS = [("u1", "01", "20260601"), ("u1", "05", "20260601"), ("u2", "01", "20260603")]


def test_history_day_by_day_equals_history_at_once(spark, scratch_dir):
    old, young = _payload(ANN), _payload("990000201001010015")
    rows = [
        _row("a", "d1", old, "20260601"), _row("b", "d1", old, "20260603"), _row("c", "d1", young, "20260604"), _row("d", "d1", old, "20260606"),
        _row("e", "d2", None, "20260603"), _row("f", "", young, "20260604"), _row("g", None, young, "20260604"),
        # On ties the greatest profile counts.
        _row("h", "d3", _payload(ANN, "1"), "20260604"), _row("i", "d3", _payload(ANN, "2"), "20260604"),
    ]
    detail = customer_detail(_sessions(spark, rows))
    at_once = rows_of_spark(profile_history.device_profile_history(profile_history.daily_profiles(detail)))
    assert ("d1", "1", "3", 1, "990000", "20260601", "20260604") in [(*r[:2], "3", *r[3:]) for r in at_once]
    assert [r[4:] for r in at_once if r[0] == "d3"] == [("2", "20260604", None)]
    for day in ("20260601", "20260603", "20260604", "20260604", "20260605", "20260606"):
        profile_history.add_day(spark, scratch_dir, detail, day)
    assert_same_rows(rows_of_spark(profile_history.read_history(spark, scratch_dir)), at_once, "day by day")
