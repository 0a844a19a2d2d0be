"""Audience reports over the customer detail: reach, shares, retention and ranks.

Device counts are exact. Because distinct counts do not add, each report
first makes its (keys, device) pairs distinct, which also collapses the hot
device before the shuffle, and counts those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.codes import REGISTRATION_STAGE, TARGET_STAGE
from admart.functions.bands import age_band
from admart.functions.days import format_day, parse_day
from admart.functions.idcard import id_age, id_gender, is_resident_id
from admart.functions.payload import payload_field
from admart.operators.common import DAY, per_day
from admart.operators.detail import as_of

def _device():
    return F.col("device_num")


def top_channels_per_source(detail: DataFrame, top: int = 3) -> DataFrame:
    """Per day and source, the channels with the most distinct devices (ranks up to ``top``, ties kept).

    Channels per source are few, so the window over (day, source) holds a
    small aggregated group.
    """
    per = detail.groupBy(DAY, "sources", "channels").agg(F.count_distinct("device_num").alias("devices"))
    w = Window.partitionBy(DAY, "sources").orderBy(F.col("devices").desc())
    ranked = per.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(DAY, "sources", "channels", "devices", "rank")


def rolling_7day_devices(detail: DataFrame) -> DataFrame:
    """Per source and day present, distinct devices over that day and the six before.

    Each distinct (source, day, device) is sent to the seven windows it
    belongs to and counted there once; only days present in the detail are
    reported. The expansion is of distinct triples, never of raw rows.
    """
    triples = detail.select("sources", DAY, "device_num").distinct().withColumn("__d", parse_day(DAY))
    spread = triples.select(
        "sources",
        "device_num",
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("__off"),
        "__d",
    ).select(
        "sources",
        "device_num",
        F.col("__off"),
        format_day(F.date_add("__d", F.col("__off"))).alias(DAY),
    )
    days = per_day(triples.select(DAY).distinct())
    in_days = spread.join(days, DAY, "left_semi")
    per_device = in_days.groupBy(DAY, "sources", "device_num").agg(
        F.max(F.col("__off") == 0).alias("today")
    )
    return per_device.groupBy(DAY, "sources").agg(
        F.count(F.when(F.col("today"), _device())).alias("devices_1d"),
        F.count("device_num").alias("devices_7d"),
    )


def _first_days(pairs: DataFrame, entity: str) -> DataFrame:
    """Distinct (entity, day) pairs with each entity's first day.

    The window over an entity holds one row per active day, however many
    raw rows the entity has.
    """
    w = Window.partitionBy(entity)
    return pairs.withColumn("first_day", F.min(DAY).over(w))


def _device_days(rows: DataFrame) -> DataFrame:
    """Distinct (device, day) pairs with each device's first day."""
    pairs = rows.where(_device().isNotNull()).select("device_num", DAY).distinct()
    return _first_days(pairs, "device_num")


def new_devices_daily(sessions: DataFrame) -> DataFrame:
    """Per day: active devices, devices seen for the first time, and returning devices."""
    pairs = _device_days(sessions)
    out = pairs.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count(F.when(F.col(DAY) == F.col("first_day"), F.lit(1))).alias("new_devices"),
    )
    return out.withColumn("returning_devices", F.col("active_devices") - F.col("new_devices"))


def cohort_retention(pairs: DataFrame, horizon: int = 7) -> DataFrame:
    """Retention of cohorts by first day, from pairs carrying ``first_day``.

    Every cohort gets rows for N = 1..horizon; cohort sizes are expanded over
    the horizon with ``sequence``, not by a cross join.
    """
    pairs = pairs.withColumn("day_n", F.datediff(parse_day(DAY), parse_day("first_day")))
    sizes = pairs.where(F.col(DAY) == F.col("first_day")).groupBy(
        F.col("first_day").alias("cohort_day")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        pairs.where(F.col("day_n").between(1, horizon))
        .groupBy(F.col("first_day").alias("cohort_day"), "day_n")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = sizes.select(
        "cohort_day", "cohort_size", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_n")
    )
    out = grid.join(retained, ["cohort_day", "day_n"], "left")
    return out.select(
        "cohort_day",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_size",
        F.coalesce(F.col("retained"), F.lit(0)).cast("long").alias("retained"),
        (F.coalesce(F.col("retained"), F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def device_retention(detail: DataFrame, horizon: int = 7) -> DataFrame:
    """Cohorts of target-customer devices by first targeted day, targeted again N days later."""
    return cohort_retention(_device_days(detail), horizon)


def user_action_retention(actions: DataFrame, horizon: int = 7) -> DataFrame:
    """Cohorts of users by first action day: how many act again N days later.

    Users are compared exactly; NULL users are left out.
    """
    pairs = actions.where(F.col("user").isNotNull()).select("user", DAY).distinct()
    return cohort_retention(_first_days(pairs, "user"), horizon)


def source_device_share(detail: DataFrame) -> DataFrame:
    """Each source's distinct devices against the day's distinct devices.

    One aggregation over grouping sets (day and source; day alone) counts both
    in one pass over the distinct devices of each source; a window over the few
    counts of a day then sets its total beside its sources.
    """
    pairs = detail.select(DAY, "sources", "device_num").distinct()
    counts = pairs.groupingSets([[DAY, "sources"], [DAY]], DAY, "sources").agg(
        F.grouping_id().alias("gid"), F.count_distinct("device_num").alias("devices")
    )
    day_devices = F.max(F.when(F.col("gid") == 1, F.col("devices"))).over(Window.partitionBy(DAY))
    out = counts.withColumn("day_devices", day_devices).where(F.col("gid") == 0)
    return out.select(
        DAY,
        "sources",
        "devices",
        "day_devices",
        F.when(F.col("day_devices") > 0, F.col("devices") / F.col("day_devices")).alias("share"),
    )


def person_daily_reach(detail: DataFrame) -> DataFrame:
    """Per day and source: distinct people (well-formed 18-character IDs) beside distinct devices.

    Rows are counted per device and person first, so that the two distinct
    counts do not each repeat every row.
    """
    rows = detail.select(
        DAY,
        "sources",
        "device_num",
        F.when(is_resident_id("idcard"), F.col("idcard")).alias("person"),
    )
    pairs = rows.groupBy(DAY, "sources", "device_num", "person").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(DAY, "sources").agg(
        F.count_distinct("person").alias("persons"),
        F.count_distinct("device_num").alias("devices"),
        F.sum(F.when(F.col("person").isNull(), F.col("n")).otherwise(0)).alias("rows_without_person"),
    )


def area_daily_reach(detail: DataFrame) -> DataFrame:
    """Per day and payload area code: distinct devices, distinct people and rows.

    People are well-formed 18-character ID numbers, as in
    ``person_daily_reach``; NULL area codes form their own group.
    """
    rows = detail.select(
        DAY,
        "area_code",
        "device_num",
        F.when(is_resident_id("idcard"), F.col("idcard")).alias("person"),
    )
    pairs = rows.groupBy(DAY, "area_code", "device_num", "person").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(DAY, "area_code").agg(
        F.count_distinct("device_num").alias("devices"),
        F.count_distinct("person").alias("persons"),
        F.sum("n").alias("rows"),
    )


def area_mismatch_report(detail: DataFrame) -> DataFrame:
    """Per day and payload area: devices, and devices whose ID belongs to another area."""
    rows = detail.where(F.col("area_code").isNotNull() & F.col("idcard").rlike("^[0-9]{6}")).select(
        DAY,
        "area_code",
        "device_num",
        (F.substring("idcard", 1, 6) != F.col("area_code")).alias("mismatch"),
    )
    per_device = rows.groupBy(DAY, "area_code", "device_num").agg(F.max("mismatch").alias("mismatch"))
    return per_device.groupBy(DAY, "area_code").agg(
        F.count("device_num").alias("devices"),
        F.count(F.when(F.col("mismatch") & _device().isNotNull(), F.lit(1))).alias("mismatched_devices"),
    )


# Sort key of a row's event time: epoch microseconds, NULL times last.
LAST = 2**63 - 1


def time_key(ct: str = "ct"):
    return F.coalesce(F.unix_micros(F.col(ct)), F.lit(LAST))


def registration_rate_by_band(sessions: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Share of target sessions that register, by day, age band and gender.

    A session takes day, band and gender from its '01' row with the earliest
    time (NULL last), then the smallest day; it is registered when any of its
    rows is a '06'. The ID is parsed only for '01' rows. Rows are first
    collapsed per (session, day, band, gender) with a hash aggregate on
    fixed-width buffers; only that small result is reduced per session with
    a struct minimum, which needs sort-based aggregation.
    """
    status = F.col("release_status")
    target = status == TARGET_STAGE
    idcard = F.when(target, payload_field("exts", "idcard"))
    rows = sessions.select(
        "release_session",
        F.when(target, F.col(DAY)).alias("t_day"),
        F.when(target, age_band(id_age(idcard, as_of(as_of_year)))).alias("t_band"),
        F.when(target, id_gender(idcard)).alias("t_gender"),
        F.when(target, time_key()).alias("t_key"),
        (status == REGISTRATION_STAGE).alias("is_reg"),
    )
    per = rows.groupBy("release_session", "t_day", "t_band", "t_gender").agg(
        F.min("t_key").alias("t_key"), F.max("is_reg").alias("is_reg")
    )
    pick = F.when(
        F.col("t_day").isNotNull(),
        F.struct(
            "t_key",
            F.col("t_day").alias(DAY),
            F.col("t_band").alias("age_range"),
            F.col("t_gender").alias("gender"),
        ),
    )
    per_session = per.groupBy("release_session").agg(
        F.min(pick).alias("pick"), F.max("is_reg").alias("registered")
    )
    targets = per_session.where(F.col("pick").isNotNull()).select(
        F.col("pick.bdp_day").alias(DAY),
        F.col("pick.age_range").alias("age_range"),
        F.col("pick.gender").alias("gender"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )
    out = targets.groupBy(DAY, "age_range", "gender").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("registered"), F.lit(1))).alias("registered"),
    )
    return out.withColumn("rate", F.col("registered") / F.col("sessions"))


def source_overlap(detail: DataFrame) -> DataFrame:
    """How many devices were targeted through exactly which set of sources.

    A device's set holds each source once, however many rows it has, and is
    built from partial sets of each task. The share is taken over one row for
    each set that occurs.
    """
    rows = detail.where(F.col("device_num").isNotNull() & F.col("sources").isNotNull())
    sets = rows.groupBy("device_num").agg(F.sort_array(F.collect_set("sources")).alias("source_set"))
    counts = sets.groupBy("source_set").agg(F.count(F.lit(1)).alias("devices"))
    return counts.withColumn("share", F.col("devices") / F.sum("devices").over(Window.partitionBy()))
