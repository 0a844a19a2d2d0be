"""Click credit, session repair and churn estimates on hand-worked and real rows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from admart import schemas
from admart.operators.attribution import creative_click_lift, registration_attribution
from admart.operators.churn import user_churn_risk
from admart.operators.repair import repair_session_rows
from admart.sources import tables
from tests.helpers import assert_same_rows, rows_of_spark


def _event(session, status, device, minute, source="a", channel="x", exts=None):
    at = None if minute is None else dt.datetime(2026, 6, 1) + dt.timedelta(minutes=minute)
    return (session, status, device, "1", source, channel, exts, at, "20260601")


def test_credit_of_hand_worked_clicks(spark):
    # Invented events, made up for the test.
    rows = [
        _event("s1", "04", "d", 10, "a"), _event("s1", "04", "d", 10, "a"), _event("s2", "04", "d", 10, "b"),
        _event("s3", "04", "d", 200, "c"), _event("s4", "06", "d", 5), _event("s5", "06", "d", 100),
        _event("s6", "06", "d", 200), _event("s7", "06", "d", 5000), _event("s7", "06", "d", 5000),
        _event("s8", "04", "d", 6000, None, None), _event("s9", "04", None, 1), _event("s9", "06", "other", 9),
    ]
    found = {r[0]: [round(v, 9) for v in r[2:]] for r in rows_of_spark(registration_attribution(spark.createDataFrame(rows, schemas.RAW_SESSIONS)))}
    third = round(2 / 3, 9)
    even = round(0.5 + third, 9)
    assert found == {"a": [1, 1.5, 0.5, even], "b": [1, 1.5, 0.5, even], "c": [1, 0, 2, third], None: [1, 0, 0, 0]}


def test_credits_sum_to_the_registrations_with_clicks(spark, sf001):
    sessions = tables.sessions(spark, sf001).where("device_num IS NOT NULL AND ct IS NOT NULL")
    first = sessions.where("release_status = '04'").groupBy("device_num").agg(F.min("ct").alias("since"))
    n = sessions.where("release_status = '06'").select("release_session", "device_num", "ct").distinct().join(first, "device_num").where("ct >= since").count()
    sums = registration_attribution(sessions).selectExpr("sum(first_credit)", "sum(last_credit)", "sum(even_credit)").first()
    assert n > 0 and all(abs(s - n) < 1e-6 for s in sums)


def test_lift_is_null_without_others_or_without_a_difference(spark):
    shown = lambda session, source, creative: _event(session, "03", "d", 1, source, exts=f'{{"matter_id":"{creative}"}}')
    rows = [shown("s1", "alone", "m1"), shown("s2", "none", "m1"), shown("s3", "none", "m2"), shown("s4", "all", "m1"), shown("s5", "all", "m2")]
    rows += [_event(s, "04", "d", 2) for s in ("s1", "s4", "s5")]
    rows += [shown(f"t{i}", None, "m1" if i < 4 else "m2") for i in range(8)] + [_event(f"t{i}", "04", "d", 2) for i in (0, 1, 2, 4)]
    found = {(r[0], r[1]): r[2:] for r in rows_of_spark(creative_click_lift(spark.createDataFrame(rows, schemas.RAW_SESSIONS)))}
    assert found["alone", "m1"] == (1, 1, 1.0, None, None)
    assert found["none", "m1"] == (1, 0, 0.0, 0.0, None) and found["all", "m2"] == (1, 1, 1.0, 1.0, None)
    assert found[None, "m1"] == (4, 3, 0.75, 0.25, round(0.5 / (0.25 * 0.5) ** 0.5, 9))


def test_repairing_twice_changes_nothing(spark, odd):
    once = repair_session_rows(tables.sessions(spark, odd))
    assert_same_rows(rows_of_spark(repair_session_rows(once)), rows_of_spark(once), "again")


def test_churn_estimates_rank_users_and_ignore_what_comes_later(spark, sf001):
    actions = tables.actions(spark, sf001.replace("sf0.01", "sf0.1"))
    found = user_churn_risk(actions, "20260624").cache()
    share, mean, silent, active = found.selectExpr("avg(churned)", "avg(probability)", "sum(churned)", "sum(1 - churned)").first()
    assert min(silent, active) >= 200 and abs(share - mean) < 0.06
    rated = found.select(F.col("churned").cast("double").alias("label"), array_to_vector(F.array("probability")).alias("one"), F.col("probability"))
    rated = rated.select("label", array_to_vector(F.array(1 - F.col("probability"), "probability")).alias("rawPrediction"))
    assert BinaryClassificationEvaluator().evaluate(rated) > 0.6
    later = user_churn_risk(actions.where("bdp_day < '20260624'"), "20260624")
    joined = found.join(later.withColumnsRenamed({"probability": "p", "churned": "c"}), "user")
    assert joined.where("abs(p - probability) > 1e-9").count() == 0 and joined.count() == found.count()
    assert later.where("churned = 0").count() == 0


def test_churn_without_history(spark):
    actions = spark.createDataFrame([("u", "01", "20260610"), (None, "01", "20260610")], schemas.USER_ACTIONS)
    assert rows_of_spark(user_churn_risk(actions, "20260611")) == [("u", 1, 0.5)]
    assert user_churn_risk(actions.limit(0), "20260611").count() == 0
