"""Raw-layer jobs: landing raw files, rewriting a day, appending and previewing detail.

The raw tables are day-partitioned Parquet folders with the declared schemas
of ``admart.schemas``; ``bdp_day`` is always text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas
from admart.operators import detail as detail_ops
from admart.operators.common import DAY, check_day
from admart.operators.sessions import RAW_COLUMNS
from admart.sources.sinks import append_table, overwrite_days, read_table
from admart.sources.tables import check_every_file, ensure_checkpoint_dir, read_declared

REQUIRED_ACTION_COLUMNS = ["user", "action", DAY]


def load_raw_sessions(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Land raw session files into the raw table; replace only the days they hold.

    Every declared column must exist in every file, which is checked before
    anything is written. Values are copied as they are: nothing is trimmed,
    recased or parsed, and repeated rows stay. Returns the table as stored
    afterwards.
    """
    check_every_file(spark, source_path, schemas.RAW_SESSIONS.names)
    data = read_declared(spark, source_path, schemas.RAW_SESSIONS)
    overwrite_days(data, table_path, schemas.RAW_SESSIONS)
    return read_table(spark, table_path, schemas.RAW_SESSIONS)


def load_raw_actions(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Land raw action files into the raw action table; replace only the days they hold.

    A file without a ``user`` or ``action`` column is an error, never a NULL
    column (nor a silent ``current_user()``).
    """
    check_every_file(spark, source_path, REQUIRED_ACTION_COLUMNS)
    data = read_declared(spark, source_path, schemas.USER_ACTIONS, REQUIRED_ACTION_COLUMNS)
    overwrite_days(data, table_path, schemas.USER_ACTIONS)
    return read_table(spark, table_path, schemas.USER_ACTIONS)


def rewrite_day_deduplicated(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """Replace partition ``day`` of the raw session table by its distinct rows.

    The distinct rows are checkpointed to the shared checkpoint folder before
    the write, because a dynamic overwrite must not read the partition it is
    replacing. A day without rows leaves the table unchanged, and running it
    again changes nothing. Returns the whole table afterwards.
    """
    check_day(day, "day")
    ensure_checkpoint_dir(spark)
    table = read_table(spark, table_path, schemas.RAW_SESSIONS)
    distinct = table.where(F.col(DAY) == day).select(*RAW_COLUMNS).distinct().checkpoint()
    if not distinct.isEmpty():
        overwrite_days(distinct, table_path, schemas.RAW_SESSIONS)
    return read_table(spark, table_path, schemas.RAW_SESSIONS)


def append_detail_day(
    spark: SparkSession, sessions: DataFrame, table_path: str, day: str, as_of_year: int | None = None
) -> DataFrame:
    """Append the customer detail of ``day`` to the detail table; existing rows are untouched.

    Appending is not idempotent: a second append of the same day doubles it.
    Returns the table afterwards.
    """
    check_day(day, "day")
    rows = detail_ops.customer_detail(sessions, day, day, as_of_year, single_parse=True)
    append_table(rows, table_path, schemas.CUSTOMER_DETAIL)
    return read_table(spark, table_path, schemas.CUSTOMER_DETAIL)


def detail_preview(sessions: DataFrame, day: str, n: int = 10, as_of_year: int | None = None) -> DataFrame:
    """Up to ``n`` customer detail rows of ``day`` for checking by eye.

    The limit is the point of the query; which rows come back is open.
    """
    check_day(day, "day")
    return detail_ops.customer_detail(sessions, day, day, as_of_year).limit(n)
