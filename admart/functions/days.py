"""Business-day keys (``yyyyMMdd`` text) and UTC calendar helpers.

Day keys are parsed strictly: only eight ASCII digits forming a real date are
a day; blanks, dashes, seven digits and impossible dates give NULL. Event
times are bucketed in UTC from their epoch value, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.codes import DAY_FORMAT

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(day: Column | str) -> Column:
    """Date of a day key, NULL unless it is exactly eight digits and a real date."""
    c = _c(day)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, DAY_FORMAT))


def format_day(date: Column) -> Column:
    """A date printed as a day key."""
    return F.date_format(date, DAY_FORMAT)


def day_key(day: Column | str) -> Column:
    """A day key reprinted in canonical form, NULL when malformed."""
    return format_day(parse_day(day))


def shift_day(day: Column | str, n: int | Column) -> Column:
    """The day key ``n`` calendar days away; NULL for a malformed key."""
    days = n if isinstance(n, Column) else F.lit(int(n))
    return format_day(F.date_add(parse_day(day), days))


def day_after(begin: Column | str, end: Column | str) -> Column:
    """True when ``begin`` is a later day than ``end``; NULL if either is malformed."""
    return parse_day(begin) > parse_day(end)


def week_start(day: Column | str) -> Column:
    """The Monday on or before the day, as a day key."""
    return format_day(F.date_trunc("week", parse_day(day)).cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_day_key(ts: Column | str) -> Column:
    return format_day(utc_date(ts))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR
    return F.timestamp_micros(micros)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")
