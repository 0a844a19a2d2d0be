"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from admart.functions import idcard, payload
from admart.functions import (
    action_score,
    age_band,
    day_key,
    id_age,
    id_class,
    id_gender,
    parse_day,
    payload_field,
    register_age_band,
    shift_day,
    utc_day_key,
    utc_hour,
    utc_hour_of_day,
    week_start,
)
from admart.operators import marts
from admart.operators.requests import day_range


def test_id_number_to_age_gender_and_band(spark):
    # Invented ID numbers, made up for the test.
    cases = [
        ("990000199001010015", 34, 1, "3"),
        ("99000020060101002X", 18, 0, "2"),
        ("990000200612310020", 18, 0, "2"),
        ("id:990000199001010015", 34, 1, "3"),
        ("990000202401010015", 0, 1, ""),
        ("990000900101001", -6977, None, ""),
        ("12345", None, None, ""),
        (None, None, None, ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "idcard string")
    out = df.select(
        "idcard",
        id_age("idcard", 2024).alias("age"),
        id_gender("idcard").alias("gender"),
    ).select("idcard", "age", "gender", age_band("age").alias("band"))
    got = {r["idcard"]: (r["age"], r["gender"], r["band"]) for r in out.collect()}
    for idcard, age, gender, band in cases:
        assert got[idcard] == (age, gender, band), idcard


def test_age_band_edges_and_junk(spark):
    rows = [(str(a),) for a in [1, 17, 18, 25, 26, 35, 36, 45, 46, 100, -1, 0, 101]] + [("abc",), ("18.5",), (None,)]
    df = spark.createDataFrame(rows, "age string")
    got = {r["age"]: r["band"] for r in df.select("age", age_band("age").alias("band")).collect()}
    assert [got[str(a)] for a in [1, 17, 18, 25, 26, 35, 36, 45, 46, 100]] == list("1122334455")
    assert all(got[a] == "" for a in ["-1", "0", "101", "abc", "18.5", None])


def test_age_band_callable_from_sql(spark):
    register_age_band(spark)
    rows = spark.sql(
        "SELECT age_band(1) a, age_band(25) b, age_band(100) c, age_band(101) d, age_band(NULL) e, age_band('x') f,"
        " age_band(' 18') g, age_band('18.5') h, age_band('-3') i, age_band('46') j"
    ).first()
    assert tuple(rows) == ("1", "2", "5", "", "", "", "", "", "", "5")


def test_action_scores_exact_codes(spark):
    codes = ["01", "02", "03", "04", "05", "1", "99", "01 ", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "action string")
    got = [r["s"] for r in df.select(action_score("action").alias("s")).collect()]
    assert got == [1, 2, 2, 3, 5, None, None, None, None, None]


def test_payload_fields(spark):
    texts = [None, "", "not json", "{}", '{"aid":null}', '{"longitude":116.40}', '{"longitude":"116.40"}',
             '{"aid":"x","aid":"y"}', '{"idcard":"1"', '{"a":{"aid":"inner"},"aid":"top"}']
    df = spark.createDataFrame([(t,) for t in texts], "exts string")
    got = [
        (r["aid"], r["longitude"])
        for r in df.select(payload_field("exts", "aid").alias("aid"), payload_field("exts", "longitude").alias("longitude")).collect()
    ]
    assert got == [
        (None, None), (None, None), (None, None), (None, None), (None, None),
        (None, "116.4"), (None, "116.40"), ("x", None), (None, None), ("top", None),
    ]


def test_single_parse_fields_equal_per_field_parse(spark):
    from admart.functions import with_payload_fields

    # Made-up payloads covering repeats, nesting, numbers, nulls and broken text.
    texts = [None, "", "not json", "{}", '{"aid":null}', '{"longitude":116.40,"latitude":"0.0"}',
             '{"idcard":"a","idcard":"b","aid":"x"}', '{"a":{"idcard":"inner"},"idcard":"top"}',
             '{"idcard":"1"', '{ "idcard" : "x\\u00e9", "aid": 7 }', '{"aid":"x","aid":"y"}', '[1,2]',
             '{"\\u0069dcard":"esc","idcard":"plain"}', '{"idcard":"plain","\\u0069dcard":"esc"}',
             '{"idcard":"1"} junk', "{'idcard':'q'}", '{"note":"say \\"idcard\\"","idcard":"v"}',
             '{"idcard":"2","x":{"idcard":"3"}}', '{"aid":"z","idcard":"4","aid":"w"}']
    df = spark.createDataFrame([(t,) for t in texts], "exts string")
    names = ["idcard", "longitude", "latitude", "aid"]
    one = with_payload_fields(df, names=names).select(*names).collect()
    each = df.select(*[payload_field("exts", n).alias(n) for n in names]).collect()
    assert one == each


def test_id_class(spark):
    # Invented ID numbers, made up for the test.
    vals = [None, "99000019900101001X", "990000199001010015", "990000900101001", "99000019900101001x", " ", "unknown", "123"]
    df = spark.createDataFrame([(v,) for v in vals], "idcard string")
    got = [r["c"] for r in df.select(id_class("idcard").alias("c")).collect()]
    assert got == ["missing", "eighteen", "eighteen", "fifteen", "other", "other", "other", "other"]


def test_day_keys(spark):
    vals = ["20240229", "2024018", "20230230", None, " 20240101", "2024-01-01", ""]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r["k"] for r in df.select(day_key("d").alias("k")).collect()]
    assert got == ["20240229", None, None, None, None, None, None]
    shifts = spark.createDataFrame(
        [("20240228", 1), ("20231231", 1), ("20240301", -1), ("", 1), ("20260601", -1)], "d string, n int"
    )
    got = [r["s"] for r in shifts.select(shift_day("d", F.col("n")).alias("s")).collect()]
    assert got == ["20240229", "20240101", "20240229", None, "20260531"]
    weeks = spark.createDataFrame([("20260601",), ("20260607",), ("20260608",)], "d string")
    assert [r["w"] for r in weeks.select(week_start("d").alias("w")).collect()] == ["20260601", "20260601", "20260608"]


def test_day_range_half_open(spark):
    df = spark.createDataFrame(
        [("20240101", "20240101"), ("20240101", "20240104"), ("20240104", "20240101")], "b string, e string"
    )
    out = df.select(day_range(parse_day("b"), parse_day("e")).alias("r")).collect()
    days = [[d.strftime("%Y%m%d") for d in r["r"]] for r in out]
    assert days == [["20240101"], ["20240101", "20240102", "20240103"], []]


def test_utc_buckets_do_not_depend_on_session_zone(spark):
    instant = dt.datetime(2026, 6, 1, 23, 30, 5, tzinfo=dt.timezone.utc)
    micros = int(instant.timestamp()) * 1_000_000
    hour_micros = int(dt.datetime(2026, 6, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = (
            spark.range(1)
            .select(F.timestamp_micros(F.lit(micros)).alias("ct"))
            .select(
                utc_day_key("ct").alias("d"),
                F.unix_micros(utc_hour("ct")).alias("h"),
                utc_hour_of_day("ct").alias("hod"),
                F.date_format("ct", "yyyyMMdd").alias("local_day"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["local_day"] == "20260602"
    assert row["d"] == "20260601"
    assert row["h"] == hour_micros
    assert row["hod"] == 23


def test_device_counts_rules(spark):
    rows = [("20260601", "s", "c", "1", d) for d in ["d1", "d1", "d2", None, ""]] + [
        ("20260601", "s", "c", "2", None),
        ("20260601", None, "c", "1", "d9"),
    ]
    df = spark.createDataFrame(rows, "bdp_day string, sources string, channels string, device_type string, device_num string")
    got = {(r["sources"], r["device_type"]): (r["user_count"], r["total_count"]) for r in marts.channel_mart(df).collect()}
    assert got == {("s", "1"): (3, 4), ("s", "2"): (0, 0), (None, "1"): (1, 1)}


def test_detail_single_parse_equals_per_field(spark, odd):
    from admart.operators.detail import customer_detail
    from admart.sources import tables
    from tests.helpers import assert_same_rows, rows_of_spark

    s = tables.sessions(spark, odd)
    assert_same_rows(
        rows_of_spark(customer_detail(s, single_parse=True)), rows_of_spark(customer_detail(s)), "detail"
    )


def test_only_whole_strict_json_objects_hold_fields(spark):
    # Payload texts made up for this test; the last two are deliberately malformed.
    texts = ['{"idcard":"1"}', ' {"idcard" : "1"} ', '{"idcard":"1"} junk', "{'idcard':'1'}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, exts string")
    one = df.select("i", payload.payload_field("exts", "idcard").alias("v"), payload.is_json_object("exts").alias("ok"))
    assert sorted(map(tuple, one.collect())) == [(0, "1", True), (1, "1", True), (2, None, False), (3, None, False)]
    all_fields = payload.with_payload_fields(df).select("i", "idcard")
    assert sorted(map(tuple, all_fields.collect())) == [(0, "1"), (1, "1"), (2, None), (3, None)]


def test_resident_ids_do_not_end_in_a_newline(spark):
    row = spark.range(1).select(idcard.id_class(F.lit("1" * 18 + "\n")), idcard.id_class(F.lit("1" * 15 + "\n")), idcard.id_class(F.lit("1" * 18)))
    assert tuple(row.first()) == ("other", "other", "eighteen")


def test_null_as_first_of_repeated_keys(spark):
    # Made-up payloads: a key that occurs twice, once with null.
    rows = [(1, '{"idcard":null,"idcard":"x"}'), (2, '{"idcard":"x","idcard":null}'), (3, '{"aid":1,"aid":2,"idcard":"y"}')]
    df = spark.createDataFrame(rows, "i int, exts string")
    expected = [(1, None), (2, "x"), (3, "y")]
    assert sorted(map(tuple, df.select("i", payload.payload_field("exts", "idcard")).collect())) == expected
    assert sorted(map(tuple, payload.with_payload_fields(df).select("i", "idcard").collect())) == expected
