"""The user-action jobs: scoring, daily totals, their backfill and snapshot.

Layout of a warehouse folder::

    <warehouse>/scored_actions/bdp_day=YYYYMMDD/...
    <warehouse>/user_scores/bdp_day=YYYYMMDD/...
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas
from admart.operators import engagement
from admart.operators.common import DAY, in_days
from admart.plans.days import days_present
from admart.plans.release_jobs import empty_counts, validate_bounds, written_counts
from admart.sources.sinks import overwrite_days, overwrite_table, read_table

SCORED = "scored_actions"
SCORES = "user_scores"


def _dir(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, name)


def _days(df: DataFrame, days: list[str]) -> DataFrame:
    return df.where(F.col(DAY).isin(days) if days else F.lit(False))


def run_scoring_job(actions: DataFrame, warehouse: str, begin_day: str | None, end_day: str | None) -> list[str]:
    """Write scored actions for the range; return the days that received rows."""
    days = days_present(in_days(actions.select(DAY), begin_day, end_day))
    if days:
        scored = engagement.scored_actions(actions, begin_day, end_day)
        overwrite_days(scored, _dir(warehouse, SCORED), schemas.SCORED_ACTIONS)
    return days


def read_scored(spark: SparkSession, warehouse: str, days: list[str] | None = None) -> DataFrame:
    df = read_table(spark, _dir(warehouse, SCORED), schemas.SCORED_ACTIONS)
    return df if days is None else _days(df, days)


def run_user_score_job(spark: SparkSession, warehouse: str, days: list[str]) -> None:
    """Total the written scored actions of ``days`` per user and day."""
    if not days:
        return
    totals = engagement.user_scores(read_scored(spark, warehouse, days))
    overwrite_days(totals, _dir(warehouse, SCORES), schemas.USER_SCORES)


def read_user_scores(spark: SparkSession, warehouse: str, days: list[str] | None = None) -> DataFrame:
    df = read_table(spark, _dir(warehouse, SCORES), schemas.USER_SCORES)
    return df if days is None else _days(df, days)


def action_score_job(actions: DataFrame, warehouse: str, begin_day: str, end_day: str) -> list[str]:
    """The scoring job alone over ``[begin_day, end_day)``; returns the days written."""
    validate_bounds(begin_day, end_day)
    return run_scoring_job(actions, warehouse, begin_day, end_day)


def user_score_job(spark: SparkSession, warehouse: str, begin_day: str, end_day: str) -> list[str]:
    """Daily totals for the days of ``[begin_day, end_day)`` that have scored actions; returns these days."""
    validate_bounds(begin_day, end_day)
    days = days_present(in_days(read_scored(spark, warehouse), begin_day, end_day))
    run_user_score_job(spark, warehouse, days)
    return days


def action_backfill(
    spark: SparkSession, actions: DataFrame, warehouse: str, begin_day: str, end_day: str
) -> DataFrame:
    """Scoring, then daily totals, for every day of ``[begin_day, end_day)`` as one job.

    Returns ``(table_name, bdp_day, row_count)`` per table and day written.
    """
    validate_bounds(begin_day, end_day)
    days = run_scoring_job(actions, warehouse, begin_day, end_day)
    if not days:
        return empty_counts(spark)
    run_user_score_job(spark, warehouse, days)
    return written_counts(
        [(SCORED, read_scored(spark, warehouse, days)), (SCORES, read_user_scores(spark, warehouse, days))]
    )


def snapshot_overwrite(
    spark: SparkSession,
    actions: DataFrame,
    path: str,
    first: tuple[str, str],
    second: tuple[str, str],
) -> DataFrame:
    """Write an unpartitioned snapshot of scored actions for ``first``, then replace it with ``second``.

    Returns the snapshot as stored afterwards.
    """
    for begin_day, end_day in (first, second):
        validate_bounds(begin_day, end_day)
        overwrite_table(engagement.scored_actions(actions, begin_day, end_day), path, schemas.SCORED_ACTIONS)
    return read_table(spark, path, schemas.SCORED_ACTIONS)
