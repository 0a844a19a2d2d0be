"""Small helpers shared by the operators."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.functions.days import parse_day

DAY = "bdp_day"
_DAY_TEXT = re.compile(r"^[0-9]{8}$")


class DayBoundError(ValueError):
    """A job bound is not a real ``yyyyMMdd`` date."""


def check_day(day: str, what: str = "day") -> date:
    """Parse a job bound strictly, raising ``DayBoundError`` when malformed."""
    if not isinstance(day, str) or not _DAY_TEXT.match(day):
        raise DayBoundError(f"{what} must be eight digits yyyyMMdd, got {day!r}")
    try:
        return datetime.strptime(day, "%Y%m%d").date()
    except ValueError as exc:
        raise DayBoundError(f"{what} is not a real date: {day!r}") from exc


def day_range_condition(col: Column, begin_day: str | None, end_day: str | None) -> Column:
    """Rows whose day key lies in ``[begin_day, end_day)``.

    Equal bounds select that one day; reversed bounds select none. Both None
    selects every day. Bounds are validated before any plan is built. The
    condition compares the bare column with literals, so it prunes day
    partitions and reaches the Parquet scan as a pushed filter; keys that
    sort inside the range without being real dates (``2026061``,
    ``20260631``) are not days and stay out.
    """
    if begin_day is None and end_day is None:
        return F.lit(True)
    if begin_day is None or end_day is None:
        raise DayBoundError("give both begin_day and end_day, or neither")
    b = check_day(begin_day, "begin_day")
    e = check_day(end_day, "end_day")
    if b == e:
        return col == F.lit(begin_day)
    if b > e:
        return F.lit(False)
    return (col >= F.lit(begin_day)) & (col < F.lit(end_day)) & parse_day(col).isNotNull()


def in_days(df: DataFrame, begin_day: str | None, end_day: str | None) -> DataFrame:
    cond = day_range_condition(F.col(DAY), begin_day, end_day)
    return df if begin_day is None and end_day is None else df.where(cond)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def per_day(df: DataFrame) -> DataFrame:
    """Mark a frame with at most a few rows per calendar day as a broadcast side.

    Such a frame's size is bounded by the calendar (days in the data times a
    small constant such as a top-k size), never by the number of rows, so
    broadcasting it is safe at any scale. Joining big data with it on the day
    alone would otherwise hash-partition by a key with only as many values as
    there are days, sending each day to a single task.
    """
    return F.broadcast(df)


# Largest code list broadcast after a row count; larger ones are joined by shuffle.
CODE_LIST_MAX_ROWS = 100_000


def code_list(df: DataFrame, max_rows: int = CODE_LIST_MAX_ROWS) -> DataFrame:
    """A code-list table prepared as a join side, broadcast only after its size is checked.

    Code lists (stages, age bands, action weights) have a handful of rows;
    joining them by shuffle would hash-partition the data on a key with a
    handful of values and send each code to one task. The rows are counted
    first (a tiny job) and the list is broadcast when within ``max_rows``;
    a larger table is returned as it is and joined by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def exact_in(col: Column, values) -> Column:
    """Exact membership that is false, not NULL, for a NULL input."""
    return F.coalesce(col.isin(list(values)), F.lit(False))


# A key is hot when it holds more than this share of a frame's rows, so fewer
# than 1 / HOT_SHARE keys can be hot, however large the frame grows.
HOT_SHARE = 1 / 10_000


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys holding more than ``HOT_SHARE`` of the rows of ``df``: fewer than 10,000, by arithmetic.

    Counts per key are combined before the shuffle, and so is the total.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return counts.join(F.broadcast(total), F.col("__n") > F.col("__total") * F.lit(HOT_SHARE)).select(key)


def skewed_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join (``inner`` or ``left``) on ``key`` where ``small`` has one row per key and ``big`` may hold hot keys.

    Rows of hot keys stay where they are and meet the fewer than 10,000
    matching rows of ``small`` by broadcast; all other rows are joined by
    shuffle. Both frames are read twice, so a costly one should be
    checkpointed or persisted first.
    """
    hot = hot_keys(big, key)
    hot_rows = big.join(F.broadcast(hot), key, "left_semi")
    rest = big.join(F.broadcast(hot), key, "left_anti")
    hot_small = small.join(F.broadcast(hot), key, "left_semi")
    return hot_rows.join(F.broadcast(hot_small), key, how).unionByName(rest.join(small, key, how))
