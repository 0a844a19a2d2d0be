"""Reports that judge delivery itself: what a cap on impressions would change, and which sources behave unusually."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.codes import CLICK_STAGE, IMPRESSION_STAGE, STAGE_CODES
from admart.functions.days import format_day, parse_day, utc_date
from admart.operators.common import DAY, exact_in

REGISTRATION_STAGE = "06"
#: Largest daily cap on impressions per device that the report tries.
LARGEST_CAP = 10
#: Parts in which a device's impressions of one day are numbered before their first ones are numbered together.
PARTS = 64
#: Earlier days that tell a group's usual level.
USUAL_DAYS = 14
#: Scores further from 0 than this raise an alert.
ALERT_SCORE = 3.5


def _numbered_impressions(sessions: DataFrame) -> DataFrame:
    """Distinct impressions with ``nr``, their place in the device's UTC day; null beyond ``LARGEST_CAP``.

    One device may hold a large share of all impressions, so its day is first
    numbered in parts. What is not among the first of its part is not among the
    first of the day, and only the first of all parts meet in one window.
    """
    shown = sessions.where((F.col("release_status") == IMPRESSION_STAGE) & F.col("ct").isNotNull() & (F.col("device_num") != ""))
    shown = shown.groupBy("release_session", "device_num", "sources").agg(F.min("ct").alias("ct"))
    shown = shown.withColumns({"day": utc_date("ct"), "part": F.pmod(F.xxhash64("release_session", "sources"), F.lit(PARTS))})
    order = [F.col("ct"), F.col("release_session"), F.col("sources").asc_nulls_first()]
    in_part = F.row_number().over(Window.partitionBy("device_num", "day", "part").orderBy(*order))
    shown = shown.withColumn("early", in_part <= LARGEST_CAP)
    # Later impressions are spread by session, as their order no longer matters.
    own = F.when(~F.col("early"), F.col("release_session"))
    place = F.row_number().over(Window.partitionBy("device_num", "day", "early", own).orderBy(*order))
    return shown.select("release_session", "sources", F.when(F.col("early") & (place <= LARGEST_CAP), place).alias("nr"))


def frequency_cap_effect(sessions: DataFrame) -> DataFrame:
    """Per source and daily cap of 1 to 10 impressions a device: impressions shown and avoided, and what those led to.

    Impressions count over all sources in order of time. An avoided one costs
    a click or registration if its session has a row of that stage.
    """
    status = F.col("release_status")
    later = sessions.where(exact_in(status, [CLICK_STAGE, REGISTRATION_STAGE])).groupBy("release_session").agg(
        F.max((status == CLICK_STAGE).cast("int")).alias("clicked"), F.max((status == REGISTRATION_STAGE).cast("int")).alias("registered")
    )
    by_place = _numbered_impressions(sessions).join(later, "release_session", "left").groupBy("sources", "nr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("clicked").alias("clicks"), F.sum("registered").alias("registrations")
    )
    caps = by_place.withColumn("cap", F.explode(F.sequence(F.lit(1), F.lit(LARGEST_CAP))))
    kept = F.coalesce(F.col("nr") <= F.col("cap"), F.lit(False))
    total = lambda rows, value: F.coalesce(F.sum(F.when(rows, F.col(value))), F.lit(0)).cast("long")
    return caps.groupBy("sources", "cap").agg(
        total(kept, "n").alias("shown"),
        total(~kept, "n").alias("avoided"),
        total(~kept, "clicks").alias("clicks_lost"),
        total(~kept, "registrations").alias("registrations_lost"),
    )


def _median(values):
    """The median of an array of ``USUAL_DAYS`` numbers."""
    in_order = F.array_sort(values)
    return (F.get(in_order, F.lit(USUAL_DAYS // 2 - 1)) + F.get(in_order, F.lit(USUAL_DAYS // 2))) / 2


def traffic_alerts(sessions: DataFrame) -> DataFrame:
    """Per day, source and stage, how far the sessions are from the median of the 14 days before.

    Days without rows count as 0, so that a source that falls silent shows.
    The distance is measured in median deviations, which a single odd day
    among the earlier ones hardly moves. Non-target sessions are left out.
    """
    rows = sessions.where(exact_in(F.col("release_status"), [s for s in STAGE_CODES if s != "00"]))
    rows = rows.select("sources", "release_status", "release_session", parse_day(DAY).alias("day")).where("day IS NOT NULL").distinct()
    daily = rows.groupBy("sources", "release_status", "day").agg(F.count(F.lit(1)).alias("n"))
    # One entry per calendar day, so the maps stay small whatever the number of sessions.
    groups = daily.groupBy("sources", "release_status").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    everything = Window.partitionBy(F.lit(0))
    begin, end = F.date_add(F.min("first").over(everything), USUAL_DAYS), F.max("last").over(everything)
    days = groups.withColumns({"begin": begin, "end": end}).where("begin <= end").withColumn("day", F.explode(F.sequence("begin", "end")))
    on = lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0))
    days = days.withColumns({"sessions": on(F.col("day")), "usual": F.transform(F.sequence(F.lit(1), F.lit(USUAL_DAYS)), lambda i: on(F.date_sub("day", i)))})
    days = days.withColumn("expected", _median(F.col("usual")))
    days = days.withColumn("spread", _median(F.transform("usual", lambda n: F.abs(n - F.col("expected")))))
    score = (F.col("sessions") - F.col("expected")) / F.greatest(1.4826 * F.col("spread"), F.lit(1.0))
    return days.select(
        format_day("day").alias(DAY), "sources", "release_status", "sessions", "expected", "spread", score.alias("score"), (F.abs(score) > ALERT_SCORE).alias("alert")
    )
