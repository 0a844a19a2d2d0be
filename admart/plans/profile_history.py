"""A history of device profiles: one row per period in which nothing about a device changed.

The table is partitioned by the day on which a period ended. A further day
writes the periods that it ends and rewrites the open ones; older partitions
are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.operators import detail as detail_ops
from admart.operators.common import DAY, check_day
from admart.sources.sinks import read_if_written
from admart.sources.tables import ensure_checkpoint_dir

PROFILE = ["device_type", "age_range", "gender", "area_code"]
UNTIL = "valid_until"
HISTORY = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "gender" else T.StringType()) for c in ("device_num", *PROFILE, "valid_from", UNTIL)]
)


def daily_profiles(detail: DataFrame) -> DataFrame:
    """``(device_num, bdp_day, profile)``: the profile of each device's latest row of the day, the greatest on ties.

    NULL event times count as earliest and NULL values as lowest, as in the
    order of structs. A device with many rows a day is reduced in each task.
    """
    rows = detail.where(F.col("device_num").isNotNull()).select("*", detail_ops.age_band("age", text=False).alias("age_range"))
    latest = rows.groupBy("device_num", DAY).agg(F.max(F.struct("ct", F.struct(*PROFILE).alias("profile"))).alias("latest"))
    return latest.select("device_num", DAY, "latest.profile")


def device_profile_history(daily: DataFrame) -> DataFrame:
    """All periods of all devices at once; a device has at most one row for each day to sort."""
    days = Window.partitionBy("device_num").orderBy(DAY)
    marked = daily.select("*", F.row_number().over(days).alias("nth"), F.lag("profile").over(days).alias("last"))
    starts = marked.where((F.col("nth") == 1) | ~F.col("profile").eqNullSafe(F.col("last")))
    return starts.select("device_num", "profile.*", F.col(DAY).alias("valid_from"), F.lead(DAY).over(days).alias(UNTIL))


def write_history(history: DataFrame, path: str) -> None:
    """Store periods, replacing only the partitions that they belong to."""
    history.hint("rebalance", UNTIL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(UNTIL).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_if_written(spark, path, HISTORY)


def add_day(spark: SparkSession, path: str, detail: DataFrame, day: str) -> None:
    """Add a day later than all others to the history; adding it again changes nothing."""
    check_day(day)
    ensure_checkpoint_dir(spark)
    profiles = daily_profiles(detail.where(F.col(DAY) == day)).select("device_num", "profile")
    present = read_history(spark, path).where(F.col(UNTIL).isNull()).select("device_num", F.struct(*PROFILE).alias("old"), "valid_from")
    both = present.join(profiles, "device_num", "full")
    known, seen = F.col("valid_from").isNotNull(), F.col("profile").isNotNull()
    changed = seen & ~F.coalesce(F.col("old").eqNullSafe(F.col("profile")) & known, F.lit(False))
    period = lambda profile, start, end: F.struct(F.col(profile).alias("profile"), start.alias("valid_from"), end.cast("string").alias(UNTIL))
    kept = F.when(known, period("old", F.col("valid_from"), F.when(changed, F.lit(day))))
    new = F.when(changed, period("profile", F.lit(day), F.lit(None)))
    periods = both.select("device_num", F.explode(F.array_compact(F.array(kept, new))).alias("p"))
    write_history(periods.select("device_num", "p.profile.*", "p.valid_from", f"p.{UNTIL}").checkpoint(), path)
