"""Age, gender and form of the ID numbers found in session payloads.

The rules read digits, not dates: the birth year is digits 7-10 of the first
run of at least ten digits, and the gender digit is digit 17 of the first run
of at least seventeen digits. Length, birthday and check digit are not
verified, so a 15-digit number yields a nonsense age and no gender.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leftmost run of at least ten digits; group 1 holds its digits 7-10.
_BIRTH_YEAR = r"[0-9]{6}([0-9]{4})"
# Leftmost run of at least seventeen digits; group 1 holds its digit 17.
_GENDER_DIGIT = r"[0-9]{16}([0-9])"
# Second-generation resident ID: 17 digits then a digit or upper-case X.
_EIGHTEEN = r"^[0-9]{17}[0-9X]\z"
_FIFTEEN = r"^[0-9]{15}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_int(c: Column) -> Column:
    # A regex miss gives '', which try_cast turns into NULL under ANSI mode.
    return c.try_cast("int")


def birth_year(idcard: Column | str) -> Column:
    return _try_int(F.regexp_extract(_c(idcard), _BIRTH_YEAR, 1))


def id_age(idcard: Column | str, as_of_year: Column | int) -> Column:
    """``as_of_year`` minus the birth year read from the ID; NULL without one."""
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(int(as_of_year))
    return (year - birth_year(idcard)).cast("int")


def id_gender(idcard: Column | str) -> Column:
    """Parity of the gender digit: 1 odd, 0 even, NULL without one."""
    return (_try_int(F.regexp_extract(_c(idcard), _GENDER_DIGIT, 1)) % 2).cast("int")


def is_resident_id(idcard: Column | str) -> Column:
    """True for an 18-character ID: 17 digits then a digit or upper-case X."""
    c = _c(idcard)
    return F.coalesce(c.rlike(_EIGHTEEN), F.lit(False))


def id_class(idcard: Column | str) -> Column:
    """Form of an ID: 'missing', 'eighteen', 'fifteen' or 'other'."""
    c = _c(idcard)
    return (
        F.when(c.isNull(), "missing")
        .when(c.rlike(_EIGHTEEN), "eighteen")
        .when(c.rlike(_FIFTEEN), "fifteen")
        .otherwise("other")
    )


def has_birth_year(idcard: Column | str) -> Column:
    """True when the ID holds a run of ten digits, so an age can be derived."""
    return F.coalesce(_c(idcard).rlike("[0-9]{10}"), F.lit(False))
