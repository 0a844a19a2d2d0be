"""Job requests: validate their day bounds and expand them into runs.

A bound is valid only when it is exactly eight ASCII digits forming a real
date. Ranges are half-open ``[begin, end)``; equal bounds mean that one day
and reversed bounds mean none. Expansion uses ``sequence`` per request, a
narrow operation, so requests are never crossed with a calendar table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.days import format_day, parse_day


def _bounds(requests: DataFrame) -> DataFrame:
    return requests.withColumn("__b", parse_day("begin_day")).withColumn("__e", parse_day("end_day"))


def day_count(b, e):
    """Days a valid range covers: 1 for equal bounds, 0 when reversed."""
    return F.when(b.isNull() | e.isNull(), F.lit(None)).when(b == e, 1).when(b > e, 0).otherwise(F.datediff(e, b))


def request_validation(requests: DataFrame) -> DataFrame:
    """Per request: normalised bounds, whether they are reversed, and the days covered."""
    r = _bounds(requests)
    b, e = F.col("__b"), F.col("__e")
    return r.select(
        "request_id",
        format_day(b).alias("begin_norm"),
        format_day(e).alias("end_norm"),
        (b > e).alias("reversed"),
        day_count(b, e).cast("int").alias("n_days"),
    )


def day_range(begin, end):
    """Dates of ``[begin, end)`` as an array; the one day for equal bounds; empty when reversed."""
    last = F.greatest(begin, F.date_sub(end, 1))
    return F.when(begin <= end, F.sequence(begin, last)).otherwise(F.array().cast("array<date>"))


def request_day_calendar(requests: DataFrame) -> DataFrame:
    """One row per request and business day it covers; invalid requests give none."""
    r = _bounds(requests).where(F.col("__b").isNotNull() & F.col("__e").isNotNull())
    days = r.select(
        "request_id", "app_name", "requested_at", F.explode(day_range(F.col("__b"), F.col("__e"))).alias("__d")
    )
    return days.select("request_id", "app_name", format_day(F.col("__d")).alias("run_day"), "requested_at")


def requested_runs(requests: DataFrame) -> DataFrame:
    """Distinct (job, day) runs with how many requests cover each and the earliest request time."""
    cal = request_day_calendar(requests)
    return cal.groupBy("app_name", "run_day").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")
    )
