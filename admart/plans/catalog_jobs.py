"""The ad-delivery jobs over catalog tables: detail and both marts refreshed for a range of days."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas
from admart.operators import detail as detail_ops
from admart.operators import marts
from admart.operators.common import DAY, in_days
from admart.operators.sessions import RAW_COLUMNS
from admart.plans.days import days_present
from admart.plans.release_jobs import validate_bounds
from admart.sources.catalog import check_table, read_named, replace_days
from admart.sources.tables import ensure_checkpoint_dir


class ReleaseTables(NamedTuple):
    """Catalog names of the raw table, the detail and both marts."""

    raw: str
    detail: str
    channel: str
    demographic: str

    def check(self, spark: SparkSession) -> None:
        """Raise if any of the tables, or any of their columns, is missing."""
        for name, schema in zip(self, (schemas.RAW_SESSIONS, schemas.CUSTOMER_DETAIL, schemas.CHANNEL_MART, schemas.DEMOGRAPHIC_MART)):
            check_table(spark, name, schema)


def _days_to_replace(spark: SparkSession, tables: ReleaseTables, begin_day: str, end_day: str) -> list[str]:
    """Days of the range that any of the tables holds: a correction may have emptied a raw day that the others still have."""
    found: set[str] = set()
    for name in tables:
        found.update(days_present(in_days(spark.table(name).select(DAY), begin_day, end_day)))
    return sorted(found)


def refresh(spark: SparkSession, tables: ReleaseTables, begin_day: str, end_day: str, as_of_year: int | None = None) -> list[str]:
    """Bring detail and marts in line with the raw table for ``[begin_day, end_day)``; returns the days replaced.

    Bounds, tables and columns are checked before anything is written. Other
    days keep their files. Refreshing again changes nothing.
    """
    validate_bounds(begin_day, end_day)
    tables.check(spark)
    days = _days_to_replace(spark, tables, begin_day, end_day)
    raw = read_named(spark, tables.raw, schemas.RAW_SESSIONS).where(F.col(DAY).isin(days) if days else F.lit(False))
    replace_days(detail_ops.customer_detail(raw, as_of_year=as_of_year, single_parse=True), tables.detail, days, schemas.CUSTOMER_DETAIL)
    detail = read_named(spark, tables.detail, schemas.CUSTOMER_DETAIL).where(F.col(DAY).isin(days) if days else F.lit(False))
    grain = marts.device_grain(detail_ops.mart_input(detail), marts.DEMOGRAPHIC_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        channel, demographic = marts.marts_from_grain(grain)
        replace_days(channel, tables.channel, days, schemas.CHANNEL_MART)
        replace_days(demographic, tables.demographic, days, schemas.DEMOGRAPHIC_MART)
    finally:
        grain.unpersist()
    return days


def drop_repeated_rows(spark: SparkSession, tables: ReleaseTables, begin_day: str, end_day: str) -> None:
    """Replace the raw rows of ``[begin_day, end_day)`` by their distinct rows."""
    validate_bounds(begin_day, end_day)
    ensure_checkpoint_dir(spark)
    rows = in_days(read_named(spark, tables.raw, schemas.RAW_SESSIONS), begin_day, end_day)
    distinct = rows.select(*RAW_COLUMNS).distinct().checkpoint()  # a table cannot be read while it is overwritten
    replace_days(distinct, tables.raw, days_present(distinct), schemas.RAW_SESSIONS)


def both_marts(spark: SparkSession, tables: ReleaseTables) -> DataFrame:
    """The rows of both marts in one table; ``mart`` tells them apart, and the channel mart has no age, gender and area."""
    channel = read_named(spark, tables.channel, schemas.CHANNEL_MART).withColumn("mart", F.lit("channel"))
    demographic = read_named(spark, tables.demographic, schemas.DEMOGRAPHIC_MART).withColumn("mart", F.lit("demographic"))
    return demographic.unionByName(channel, allowMissingColumns=True).select("mart", *schemas.DEMOGRAPHIC_MART.names)
