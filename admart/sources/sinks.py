"""Writers for warehouse tables stored as Parquet folders.

* ``overwrite_days`` replaces only the ``bdp_day`` partitions present in the
  data (dynamic partition overwrite) and leaves every other day alone. A
  rerun replaces the same partitions again, so it is idempotent, and a job
  stopped midway is finished by running it again.
* ``overwrite_table`` replaces an unpartitioned table as a whole.
* ``append_table`` adds rows without touching the existing ones.

Columns are selected by name in the table's declared order before writing,
so data whose columns come in another order still lands in the right place.
Files are spread by day with a rebalance hint: adaptive execution splits a
large day over several writers instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admart.sources.tables import MissingColumnError

DAY = "bdp_day"


def _aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"data lacks table column(s): {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_days(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the day partitions of ``path`` that occur in ``df``."""
    (
        _aligned(df, schema)
        .hint("rebalance", DAY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def clear_days(spark: SparkSession, path: str, schema: T.StructType, days: list[str]) -> None:
    """Leave ``days`` of the table without rows, which a dynamic overwrite cannot do; other days are untouched."""
    nothing = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != DAY]))
    for day in days:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DAY}={day}")


def append_table(df: DataFrame, path: str, schema: T.StructType, partitioned: bool = True) -> None:
    """Append rows; existing files are never rewritten."""
    data = _aligned(df, schema)
    writer = data.hint("rebalance", DAY).write.mode("append") if partitioned else data.write.mode("append")
    if partitioned:
        writer = writer.partitionBy(DAY)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the whole unpartitioned table at ``path``."""
    _aligned(df, schema).hint("rebalance").write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a warehouse table back with its declared schema.

    The schema keeps ``bdp_day`` text; partition discovery would otherwise
    read ``20260601`` as a number.
    """
    return spark.read.schema(schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``read_table``, or an empty table where no job has written yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
