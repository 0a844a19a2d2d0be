"""Reports over the raw session log: stages, paths, timing, quality and top lists.

Stage codes are compared exactly: NULL, '1' and ' 01' are not stages.
Distinct counts are taken over rows first made distinct on their keys, and
hot keys (one device holds about a tenth of all rows) are collapsed by
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.codes import CLICK_STAGE, IMPRESSION_STAGE, PAYLOAD_FIELDS, STAGE_CODES
from admart.functions.days import parse_day, shift_day, utc_date, utc_day_key, utc_hour, week_start
from admart.functions.idcard import has_birth_year, id_class
from admart.functions.payload import is_json_object, payload_field, with_payload_fields
from admart.operators.common import DAY, code_list, exact_in, per_day
from admart.operators.ranking import rank_with_ties
from admart.sources.tables import ensure_checkpoint_dir

RAW_COLUMNS = [
    "release_session",
    "release_status",
    "device_num",
    "device_type",
    "sources",
    "channels",
    "exts",
    "ct",
    DAY,
]

FUNNEL_STAGES = STAGE_CODES[1:]


def stage_funnel(sessions: DataFrame) -> DataFrame:
    """Daily funnel per source and channel: sessions reaching each stage '01'..'06'.

    Each group gets all six stages. Sessions are made distinct per stage
    first; the six counts are then taken in one pass and unpivoted, so no
    group is crossed with the stage list.
    """
    rows = sessions.where(exact_in(F.col("release_status"), FUNNEL_STAGES))
    distinct = rows.select(DAY, "sources", "channels", "release_status", "release_session").distinct()
    counts = distinct.groupBy(DAY, "sources", "channels").agg(
        *[
            F.count(F.when(F.col("release_status") == code, F.lit(1))).alias(f"s{code}")
            for code in FUNNEL_STAGES
        ]
    )
    stacked = counts.select(
        DAY,
        "sources",
        "channels",
        F.col(f"s{FUNNEL_STAGES[0]}").alias("__target"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(code).alias("stage_code"), F.col(f"s{code}").alias("sessions"))
                    for code in FUNNEL_STAGES
                ]
            )
        ).alias("__s"),
    )
    return stacked.select(
        DAY,
        "sources",
        "channels",
        F.col("__s.stage_code").alias("stage_code"),
        F.col("__s.sessions").alias("sessions"),
        F.when(F.col("__target") > 0, F.col("__s.sessions") / F.col("__target")).alias("from_target_rate"),
    )


def session_stage_labels(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Every raw row with its stage's name and funnel position (NULL when no stage matches).

    ``stages`` is the seven-row stage list, broadcast after a size check, so
    the raw rows never shuffle.
    """
    s = code_list(stages.select(F.col("stage_code").alias("release_status"), "stage_name", "stage_order"))
    out = sessions.join(s, "release_status", "left")
    return out.select("release_session", "release_status", "stage_name", "stage_order", "device_num", DAY)


def _agreed(col: str):
    """The column's value if all non-NULL values agree, else NULL."""
    return F.when(F.min(col) == F.max(col), F.min(col))


def _stage_mask():
    """Bit ``i`` set when the row's stage is ``STAGE_CODES[i]``; 0 for other codes."""
    status = F.col("release_status")
    expr = None
    for i, code in enumerate(STAGE_CODES):
        expr = F.when(status == code, F.lit(1 << i)) if expr is None else expr.when(status == code, F.lit(1 << i))
    return expr.otherwise(F.lit(0))


def session_stage_paths(sessions: DataFrame) -> DataFrame:
    """One row per session: stages reached, deepest stage, time span, first day, rows, source.

    Rows are first collapsed per (session, source, day) with a hash
    aggregate whose buffers are fixed-width (a stage bitmask, times, a
    count); only that small result is grouped per session, where the text
    minimum and maximum need sort-based aggregation.
    """
    per = sessions.groupBy("release_session", "sources", DAY).agg(
        F.bit_or(_stage_mask()).alias("mask"),
        F.min("ct").alias("first_ct"),
        F.max("ct").alias("last_ct"),
        F.count(F.lit(1)).alias("rows"),
    )
    out = per.groupBy("release_session").agg(
        F.bit_or("mask").alias("mask"),
        F.min("first_ct").alias("first_ct"),
        F.max("last_ct").alias("last_ct"),
        F.min(DAY).alias("first_day"),
        F.sum("rows").cast("long").alias("rows"),
        _agreed("sources").alias("sources"),
    )
    stages = F.array_compact(
        F.array(*[F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(STAGE_CODES)])
    )
    return out.select(
        "release_session",
        stages.alias("stages"),
        "first_ct",
        "last_ct",
        "first_day",
        "rows",
        "sources",
    ).withColumn("deepest_stage", F.get(F.col("stages"), F.size("stages") - 1)).select(
        "release_session", "stages", "deepest_stage", "first_ct", "last_ct", "first_day", "rows", "sources"
    )


def stage_dropoff(sessions: DataFrame, by: str = "channels", weekly: bool = False) -> DataFrame:
    """Sessions by the deepest stage they reached, per first day (or week) and ``by``.

    A session's ``by`` value is its value when all its non-NULL values
    agree, else NULL; its first day is its smallest day, and with ``weekly``
    the Monday of that day's week. Sessions without a valid stage are left
    out. ``share`` is the part of the group's sessions that stopped at that
    stage, showing where traffic leaves the funnel. Built on the same
    two-step aggregation as ``session_stage_paths``.
    """
    period = "week_start" if weekly else "first_day"
    per = sessions.groupBy("release_session", by, DAY).agg(F.bit_or(_stage_mask()).alias("mask"))
    per = per.groupBy("release_session").agg(
        F.bit_or("mask").alias("mask"), F.min(DAY).alias("first_day"), _agreed(by).alias(by)
    )
    if weekly:
        per = per.withColumn("week_start", week_start("first_day"))
    deepest = None
    for i, code in enumerate(STAGE_CODES):
        deepest = F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.lit(code)).otherwise(
            deepest if deepest is not None else F.lit(None)
        )
    stopped = per.where(F.col("mask") != 0).select(period, by, deepest.alias("deepest_stage"))
    counts = stopped.groupBy(period, by, "deepest_stage").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy(period, by)
    return counts.withColumn("share", F.col("sessions") / F.sum("sessions").over(w))


def stage_dropoff_by_channel(sessions: DataFrame) -> DataFrame:
    """Per first day and channel: sessions by the deepest stage they reached (see ``stage_dropoff``)."""
    return stage_dropoff(sessions, "channels")


def source_dropoff_weekly(sessions: DataFrame) -> DataFrame:
    """Per week of the first day and source: sessions by the deepest stage they reached."""
    return stage_dropoff(sessions, "sources", weekly=True)


def time_to_click(sessions: DataFrame) -> DataFrame:
    """Seconds from a session's first impression to its first click.

    Same two-step shape as ``session_stage_paths``: first impression and
    click times per (session, source) with a hash aggregate, then the
    per-session source agreement over that small result.
    """
    status = F.col("release_status")
    per = sessions.groupBy("release_session", "sources").agg(
        F.min(F.when(status == IMPRESSION_STAGE, F.col("ct"))).alias("impression_ct"),
        F.min(F.when(status == CLICK_STAGE, F.col("ct"))).alias("click_ct"),
    )
    per = per.groupBy("release_session").agg(
        _agreed("sources").alias("sources"),
        F.min("impression_ct").alias("impression_ct"),
        F.min("click_ct").alias("click_ct"),
    )
    both = per.where(F.col("impression_ct").isNotNull() & F.col("click_ct").isNotNull())
    seconds = (F.unix_micros("click_ct") - F.unix_micros("impression_ct")) / F.lit(1_000_000.0)
    return both.select("release_session", "sources", "impression_ct", "click_ct", seconds.alias("seconds"))


def hourly_stage_counts(sessions: DataFrame) -> DataFrame:
    """Rows and distinct devices per UTC hour of event time and stage as stored."""
    rows = sessions.where(F.col("ct").isNotNull()).select(
        utc_hour("ct").alias("hour_start"), "release_status", "device_num"
    )
    per_device = rows.groupBy("hour_start", "release_status", "device_num").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("hour_start", "release_status").agg(
        F.sum("n").cast("long").alias("rows"), F.count("device_num").alias("devices")
    )


def late_row_report(sessions: DataFrame) -> DataFrame:
    """Rows and sessions per delivery day by whole days between event date and delivery day."""
    rows = sessions.where(F.col("ct").isNotNull()).select(
        DAY,
        F.datediff(parse_day(DAY), utc_date("ct")).alias("lag_days"),
        "release_session",
    )
    per = rows.groupBy(DAY, "lag_days", "release_session").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(DAY, "lag_days").agg(
        F.sum("n").cast("long").alias("rows"), F.count("release_session").alias("sessions")
    )


def dedup_raw_sessions(sessions: DataFrame) -> DataFrame:
    """Each distinct raw row once (all nine columns, NULL equal to NULL)."""
    return sessions.select(*RAW_COLUMNS).distinct()


def row_digest(cols: list[str] = RAW_COLUMNS) -> F.Column:
    """SHA-256 of a row's values, as its identity for counting distinct rows.

    NULL and the empty string stay apart, and timestamps enter as epoch
    microseconds, so the digest does not depend on the session time zone.
    A collision would need two different rows with equal SHA-256 digests.
    """
    fields = [F.unix_micros(F.col(c)).alias(c) if c == "ct" else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def session_quality_report(sessions: DataFrame) -> DataFrame:
    """Per business day: rows and the kinds of defects the detail job meets.

    Defect flags are evaluated where the rows are read. Rows are then
    collapsed by their digest, so the shuffle carries 64 characters and a few
    flags per row instead of the whole row with its payload; the difference
    between rows and distinct digests is the number of repeated rows.
    """
    idcard = payload_field("exts", "idcard")
    flags = sessions.select(
        DAY,
        row_digest().alias("row"),
        F.col("device_num").isNull().alias("null_device"),
        (~exact_in(F.col("release_status"), STAGE_CODES)).alias("bad_status"),
        (~is_json_object("exts")).alias("bad_exts"),
        (~has_birth_year(idcard)).alias("no_age"),
        (F.col("ct").isNotNull() & (utc_day_key("ct") != F.col(DAY))).alias("late"),
    )
    flag_names = ["null_device", "bad_status", "bad_exts", "no_age", "late"]
    per_row = flags.groupBy(DAY, "row").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in flag_names],
    )
    return per_row.groupBy(DAY).agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        *[F.sum(f).cast("long").alias(f"{f}_rows") for f in flag_names],
    )


def exts_field_coverage(sessions: DataFrame) -> DataFrame:
    """Per day and payload field: rows, rows where the field has a value, and the share."""
    fields = with_payload_fields(sessions.select(DAY, "exts"))
    per_day = fields.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(f).alias(f) for f in PAYLOAD_FIELDS],
    )
    stacked = per_day.select(
        DAY,
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in PAYLOAD_FIELDS])
        ).alias("__f"),
    )
    return stacked.select(
        DAY,
        F.col("__f.field").alias("field"),
        "rows",
        F.col("__f.filled").alias("filled_rows"),
        (F.col("__f.filled") / F.col("rows")).alias("share"),
    )


def idcard_quality_report(sessions: DataFrame) -> DataFrame:
    """Per day and ID form: rows and distinct ID numbers."""
    rows = sessions.select(DAY, payload_field("exts", "idcard").alias("idcard"))
    per = rows.groupBy(DAY, "idcard").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.withColumn("id_class", id_class("idcard"))
        .groupBy(DAY, "id_class")
        .agg(F.sum("n").cast("long").alias("rows"), F.count("idcard").alias("distinct_ids"))
    )


def heavy_devices_daily(sessions: DataFrame, top: int = 5) -> DataFrame:
    """Per day, the devices with the most raw rows (ranks up to ``top`` with ties).

    Rows per device are counted with map-side combining, so the hot device
    costs one row per map task; the ranking runs on the count histogram. The
    day totals (NULL devices included) are summed from the same per-device
    counts, which are checkpointed so that the log is read once.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    per_device_all = sessions.groupBy(DAY, "device_num").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("release_session").alias("sessions")
    ).checkpoint()
    day_rows = per_device_all.groupBy(DAY).agg(F.sum("rows").alias("day_rows"))
    per_device = per_device_all.where(F.col("device_num").isNotNull())
    ranked = rank_with_ties(per_device, [DAY], "rows", top, groups_are_days=True)
    out = ranked.join(per_day(day_rows), DAY)
    return out.select(
        DAY, "device_num", "rows", "sessions", (F.col("rows") / F.col("day_rows")).alias("share"), "rank"
    )


def exposure_frequency(sessions: DataFrame) -> DataFrame:
    """Per day and source, devices by number of distinct impressed sessions ('10+' capped label)."""
    imp = sessions.where((F.col("release_status") == IMPRESSION_STAGE) & F.col("device_num").isNotNull())
    per_device = imp.groupBy(DAY, "sources", "device_num").agg(
        F.count_distinct("release_session").alias("impressions")
    )
    freq = F.when(F.col("impressions") >= 10, F.lit("10+")).otherwise(F.col("impressions").cast("string"))
    return (
        per_device.withColumn("frequency", freq)
        .groupBy(DAY, "sources", "frequency")
        .agg(F.count(F.lit(1)).alias("devices"), F.sum("impressions").cast("long").alias("impressions"))
    )


def creative_daily_performance(sessions: DataFrame) -> DataFrame:
    """Daily impressions, clicks and click-through rate per creative (``matter_id``).

    The stage filter runs before the JSON is parsed, so only impression and
    click rows pay for it.
    """
    status = F.col("release_status")
    rows = sessions.where(exact_in(status, [IMPRESSION_STAGE, CLICK_STAGE])).select(
        DAY, payload_field("exts", "matter_id").alias("matter_id"), "release_status", "release_session"
    )
    distinct = rows.where(F.col("matter_id").isNotNull()).distinct()
    out = distinct.groupBy(DAY, "matter_id").agg(
        F.count(F.when(status == IMPRESSION_STAGE, F.lit(1))).alias("impressions"),
        F.count(F.when(status == CLICK_STAGE, F.lit(1))).alias("clicks"),
    )
    return out.withColumn(
        "ctr", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    )


# Stages of the creative funnel, with the output column of each.
CREATIVE_FUNNEL = (("03", "impressions"), ("04", "clicks"), ("05", "arrivals"), ("06", "registrations"))


def creative_funnel_daily(sessions: DataFrame) -> DataFrame:
    """Per day and creative: sessions reaching impression, click, arrival and registration.

    The creative is the payload's ``matter_id`` on each stage row (rows
    without one are left out); a session counts once per stage however often
    its row repeats. Rates are taken against impressions, NULL without any.
    """
    status = F.col("release_status")
    codes = [code for code, _ in CREATIVE_FUNNEL]
    rows = sessions.where(exact_in(status, codes)).select(
        DAY, payload_field("exts", "matter_id").alias("matter_id"), "release_status", "release_session"
    )
    distinct = rows.where(F.col("matter_id").isNotNull()).distinct()
    out = distinct.groupBy(DAY, "matter_id").agg(
        *[F.count(F.when(status == code, F.lit(1))).alias(name) for code, name in CREATIVE_FUNNEL]
    )
    imp = F.col("impressions")
    return out.select(
        DAY,
        "matter_id",
        *[name for _, name in CREATIVE_FUNNEL],
        F.when(imp > 0, F.col("clicks") / imp).alias("click_rate"),
        F.when(imp > 0, F.col("registrations") / imp).alias("registration_rate"),
    )


def top_ads_by_clicks(sessions: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ads with the most clicked sessions (ranks up to ``top`` with ties)."""
    clicks = sessions.where(F.col("release_status") == CLICK_STAGE).select(
        DAY, payload_field("exts", "aid").alias("aid"), "release_session"
    )
    per_ad = (
        clicks.where(F.col("aid").isNotNull())
        .groupBy(DAY, "aid")
        .agg(F.count_distinct("release_session").alias("clicks"))
    )
    return rank_with_ties(per_ad, [DAY], "clicks", top, groups_are_days=True).select(DAY, "aid", "clicks", "rank")


def day_key_shift(sessions: DataFrame) -> DataFrame:
    """Each day present with its previous, next and week-ago day keys."""
    days = sessions.select(DAY).distinct()
    return days.select(
        DAY,
        shift_day(DAY, -1).alias("prev_day"),
        shift_day(DAY, 1).alias("next_day"),
        shift_day(DAY, -7).alias("week_ago_day"),
    )
