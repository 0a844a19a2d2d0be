"""Top-k per group with ties, without sorting whole groups in one task.

A window ordered over every member of a group sends the whole group to one
task: a day with a billion users would be ranked by a single core. Ranks that
count strictly larger values only depend on how many members hold each value,
so the value histogram is ranked instead. It is small (one row per distinct
value per group), the threshold it yields is joined back on (group, value),
and the members never leave their hash partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.operators.common import null_safe_join, per_day


def rank_with_ties(
    df: DataFrame,
    group: list[str],
    value: str,
    k: int,
    rank_col: str = "rank",
    groups_are_days: bool = False,
) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``.

    rank = 1 + number of rows of the group with a strictly larger ``value``;
    ties at the boundary are all kept. Group keys match NULL to NULL. Rows
    with a NULL value are ranked after all others.

    The kept histogram has at most ``k`` rows per group. When the groups are
    days (``groups_are_days``) it is bounded by the calendar and is
    broadcast, so the members never shuffle; a common value (say a score of 1
    held by most users) would otherwise be a hot join key.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__members"))
    w = (
        Window.partitionBy(*group)
        .orderBy(F.col(value).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = hist.select(
        *group,
        value,
        (F.coalesce(F.sum("__members").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    ).where(F.col(rank_col) <= k)
    if groups_are_days:
        ranked = per_day(ranked)
    return null_safe_join(df, ranked, [*group, value])
