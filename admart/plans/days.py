"""Day bookkeeping for jobs: spans of the data and the days a run touches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.days import parse_day
from admart.operators.common import DAY, check_day


def data_day_span(df: DataFrame) -> tuple[str, str] | None:
    """``(first_day, day_after_last)`` of the day keys in ``df``, or None when empty.

    Only the day column is read; on a day-partitioned table that is the
    partition listing. Keys that are not real dates are ignored.
    """
    valid = df.select(DAY).where(parse_day(F.col(DAY)).isNotNull())
    row = valid.select(F.min(DAY).alias("lo"), F.max(DAY).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    end = check_day(row["hi"], "last day") + timedelta(days=1)
    return row["lo"], end.strftime("%Y%m%d")


def days_present(df: DataFrame) -> list[str]:
    """Distinct day keys of ``df``, sorted.

    The result is bounded by the calendar days of a job's range, never by
    the number of rows, so it is safe to bring to the driver.
    """
    return sorted(r[DAY] for r in df.select(DAY).distinct().collect())


def last_days(day_after_last: str, n: int) -> tuple[str, str]:
    """The range of the ``n`` days ending just before ``day_after_last``."""
    end = check_day(day_after_last, "end_day")
    return (end - timedelta(days=n)).strftime("%Y%m%d"), day_after_last
