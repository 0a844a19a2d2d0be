"""Warehouse tables read and written by their catalog name.

Spark inserts into a catalog table by position and decides by a session
setting whether an overwrite spares other partitions. These functions place
values by column name, whatever the table's column order, replace whole days
and leave the session's settings as they found them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.sources.sinks import DAY
from admart.sources.tables import MissingColumnError

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class MissingTableError(ValueError):
    """The catalog has no table of that name."""


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty day-partitioned table unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({DAY})")


def check_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Raise unless the table exists with every declared column, and no column besides that a write could not fill."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"no table {name} in the catalog")
    stored, declared = set(spark.table(name).columns), set(schema.names)
    if declared - stored:
        raise MissingColumnError(f"{name} lacks declared column(s): {', '.join(sorted(declared - stored))}")
    if stored - declared:
        raise MissingColumnError(f"no values for column(s) of {name}: {', '.join(sorted(stored - declared))}")


def read_named(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The table's declared columns in declared order."""
    check_table(spark, name, schema)
    return spark.table(name).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the time of a block, put back or removed afterwards."""
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def replace_days(df: DataFrame, name: str, days: list[str], schema: T.StructType) -> None:
    """Make the rows of ``df`` the content of ``days`` in the table; all other days keep their files.

    A day without rows is emptied, which a dynamic overwrite alone would not do.
    ``df`` must not read the partitions that it replaces.
    """
    spark = df.sparkSession
    check_table(spark, name, schema)
    rows = df.where(F.col(DAY).isin(days) if days else F.lit(False)).select(*spark.table(name).columns)
    found = {r[0] for r in rows.select(DAY).distinct().collect()}  # at most one row for each of the days
    with _setting(spark, OVERWRITE_MODE, "dynamic"):
        if found:
            rows.hint("rebalance", DAY).write.mode("overwrite").insertInto(name)
    stored = {r[0] for r in spark.table(name).select(DAY).where(F.col(DAY).isin(days)).distinct().collect()} if days else set()
    with _setting(spark, OVERWRITE_MODE, "static"):
        for day in sorted(stored - found):
            nothing = ", ".join(f"CAST(NULL AS {kind})" for column, kind in spark.table(name).dtypes if column != DAY)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({DAY} = '{day}') SELECT {nothing} WHERE false")
