"""Channel and demographic marts and the reports built on the same counts.

Counting rules shared by every mart:

* ``user_count``: distinct non-NULL ``device_num`` (the empty string is a device);
* ``total_count``: rows whose ``device_num`` is not NULL, repeats counted;
* group keys are compared exactly and NULL is its own group; a group whose
  devices are all NULL is kept with 0 and 0.

Distinct counts do not add across groups, so coarser marts are never summed
from finer ones. Instead both marts start from one *device grain*: rows
collapsed to one per (keys, device) with their event count. The grain is
what crosses the shuffle, a device that holds a tenth of all rows shrinks to
one row per group and map task, and both marts are cheap aggregations of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.common import DAY, code_list
from admart.functions.days import parse_day, shift_day, week_start

CHANNEL_KEYS = ["sources", "channels", "device_type"]
DEMOGRAPHIC_KEYS = ["sources", "channels", "device_type", "age_range", "gender", "area_code"]
CHANNEL_COLUMNS = [*CHANNEL_KEYS, "user_count", "total_count", DAY]
DEMOGRAPHIC_COLUMNS = [*DEMOGRAPHIC_KEYS, "user_count", "total_count", DAY]


def device_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """user_count and total_count per ``(bdp_day, *keys)`` straight from rows."""
    return df.groupBy(DAY, *keys).agg(
        F.count_distinct("device_num").alias("user_count"),
        F.count("device_num").alias("total_count"),
    )


def device_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``(bdp_day, *keys, device_num)`` with its non-NULL event count."""
    return df.groupBy(DAY, *keys, "device_num").agg(F.count("device_num").alias("events"))


def counts_from_grain(grain: DataFrame, keys: list[str], unique_devices: bool) -> DataFrame:
    """Mart counts from a device grain.

    ``unique_devices`` says that ``keys`` are the grain's own keys, so each
    device occurs once per group and a plain count is its distinct count.
    """
    devices = F.count("device_num") if unique_devices else F.count_distinct("device_num")
    return grain.groupBy(DAY, *keys).agg(
        devices.alias("user_count"),
        F.sum("events").cast("long").alias("total_count"),
    )


def channel_mart(mart_input: DataFrame) -> DataFrame:
    """Channel mart: counts per day, source, channel and device type."""
    return device_counts(mart_input, CHANNEL_KEYS).select(*CHANNEL_COLUMNS)


def demographic_mart(mart_input: DataFrame) -> DataFrame:
    """Demographic mart: counts per day, source, channel, device type, age band, gender and area.

    A plain group-by: there are no subtotal rows.
    """
    return device_counts(mart_input, DEMOGRAPHIC_KEYS).select(*DEMOGRAPHIC_COLUMNS)


def marts_from_grain(grain: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both marts from the demographic device grain (see ``device_grain``)."""
    channel = counts_from_grain(grain, CHANNEL_KEYS, unique_devices=False).select(*CHANNEL_COLUMNS)
    demographic = counts_from_grain(grain, DEMOGRAPHIC_KEYS, unique_devices=True).select(
        *DEMOGRAPHIC_COLUMNS
    )
    return channel, demographic


def channel_cube_subtotals(mart_input: DataFrame) -> DataFrame:
    """Counts per day over every subset of (sources, channels, device_type).

    ``grouping_id`` is 4 when sources is rolled up, plus 2 for channels, plus
    1 for device type, so a real NULL key and a subtotal stay apart. The day
    is part of every grouping set. The sets expand the device grain, not the
    raw rows.
    """
    from itertools import combinations

    grain = device_grain(mart_input, CHANNEL_KEYS)
    sets = [
        [DAY, *kept]
        for n in range(len(CHANNEL_KEYS), -1, -1)
        for kept in combinations(CHANNEL_KEYS, n)
    ]
    out = grain.groupingSets(sets, DAY, *CHANNEL_KEYS).agg(
        # The day belongs to every set, so its bit (8) is always 0.
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count_distinct("device_num").alias("user_count"),
        F.sum("events").cast("long").alias("total_count"),
    )
    return out.select(DAY, *CHANNEL_KEYS, "grouping_id", "user_count", "total_count")


def device_type_pivot(mart_input: DataFrame) -> DataFrame:
    """Distinct devices per day and source, one column per device type.

    Rows are first made distinct per (day, source, type class, device), so
    the pivot counts rows of a small set; rows with a NULL device keep their
    group alive and count nothing, so such groups get zeros.
    """
    dt = F.col("device_type")
    cls = (
        F.when(dt == "1", "type1_devices")
        .when(dt == "2", "type2_devices")
        .when(dt == "3", "type3_devices")
        .otherwise("other_devices")
    )
    distinct = mart_input.select(DAY, "sources", cls.alias("cls"), "device_num").distinct()
    classes = ["type1_devices", "type2_devices", "type3_devices", "other_devices"]
    pivoted = distinct.groupBy(DAY, "sources").pivot("cls", classes).agg(F.count("device_num"))
    return pivoted.select(
        DAY, "sources", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in classes]
    )


def demographic_age_gender_summary(mart_input: DataFrame) -> DataFrame:
    """Counts per day, age band and gender across all sources and channels."""
    return device_counts(mart_input, ["age_range", "gender"]).select(
        DAY, "age_range", "gender", "user_count", "total_count"
    )


def channel_mart_day_over_day(mart: DataFrame) -> DataFrame:
    """Each channel mart row beside the same group on the previous calendar day.

    A window per group ordered by day number with a frame of exactly one day
    back finds the previous day's row, if any, without joining the mart to
    itself. Window partitions hold one row per day of a group, and NULL keys
    form their own group.
    """
    day_n = F.unix_date(parse_day(DAY))
    m = mart.withColumn("__d", day_n)
    w = Window.partitionBy(*CHANNEL_KEYS).orderBy("__d").rangeBetween(-1, -1)
    valid = F.col("__d").isNotNull()
    prev_user = F.when(valid, F.max("user_count").over(w))
    prev_total = F.when(valid, F.max("total_count").over(w))
    out = m.select(
        DAY,
        *CHANNEL_KEYS,
        "user_count",
        shift_day(DAY, -1).alias("prev_day"),
        prev_user.alias("prev_user_count"),
        prev_total.alias("prev_total_count"),
    )
    return out.withColumn("user_change", F.col("user_count") - F.col("prev_user_count"))


def cube_band_labels(demographic: DataFrame, bands: DataFrame) -> DataFrame:
    """Demographic mart rows labelled with their age band's name and bounds.

    ``bands`` is the five-row band list, broadcast after a size check. The
    empty band matches nothing and gets NULL labels.
    """
    b = code_list(bands.select(F.col("band_code").alias("age_range"), "band_name", "min_age", "max_age"))
    out = demographic.join(b, "age_range", "left")
    return out.select(
        "sources",
        "channels",
        "device_type",
        "age_range",
        "band_name",
        "min_age",
        "max_age",
        "gender",
        "area_code",
        "user_count",
        "total_count",
        DAY,
    )


def channel_mart_weekly(mart_input: DataFrame) -> DataFrame:
    """Channel mart counts per Monday-to-Sunday week.

    Distinct devices of a week are counted from the week's rows, not summed
    from daily marts, since a device active on several days counts once.
    """
    weekly = mart_input.withColumn("week_start", week_start(DAY))
    # Days of the week as bits, so that only devices need a distinct count.
    days = F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday(parse_day(DAY))))
    devices = weekly.groupBy("week_start", *CHANNEL_KEYS, "device_num").agg(F.count("device_num").alias("n"), days.alias("days"))
    out = devices.groupBy("week_start", *CHANNEL_KEYS).agg(
        F.count("device_num").alias("user_count"),
        F.sum("n").alias("total_count"),
        F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).alias("active_days"),
    )
    return out.select("week_start", *CHANNEL_KEYS, "user_count", "total_count", "active_days")


def model_version_mix(detail: DataFrame) -> DataFrame:
    """Per day and source, target-customer devices and rows by client model and version.

    ``model_code`` and ``model_version`` come from the payload; NULL values
    form their own groups, so rows without a model stay visible.
    """
    keys = ["sources", "model_code", "model_version"]
    out = detail.groupBy(DAY, *keys).agg(
        F.count_distinct("device_num").alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(DAY, *keys, "devices", "rows")
