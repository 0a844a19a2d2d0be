"""Raw ad sessions to the target-customer detail table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.codes import PAYLOAD_FIELDS, TARGET_STAGE
from admart.functions.bands import age_band
from admart.functions.days import parse_day
from admart.functions.idcard import id_age, id_gender
from admart.functions.payload import payload_field, with_payload_fields
from admart.operators.common import DAY, in_days

DETAIL_COLUMNS = [
    "release_session",
    "release_status",
    "device_num",
    "device_type",
    "sources",
    "channels",
    "idcard",
    "age",
    "gender",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
    "ct",
    "bdp_day",
]

# Columns the marts read from the detail table.
MART_INPUT_COLUMNS = [
    "sources",
    "channels",
    "device_type",
    "device_num",
    "age",
    "gender",
    "area_code",
    "bdp_day",
]


def as_of(as_of_year: int | None) -> Column:
    """Year ages are counted from: a fixed year, or each row's business-day year.

    Using the business day instead of the wall clock makes a rerun of an old
    day give the same ages as the first run.
    """
    if as_of_year is not None:
        return F.lit(int(as_of_year))
    return F.coalesce(F.year(parse_day(F.col(DAY))), F.year(F.current_date()))


def unpack_sessions(sessions: DataFrame, as_of_year: int | None = None, single_parse: bool = False) -> DataFrame:
    """Detail columns for every given session row: payload fields, age and gender.

    With ``single_parse`` the payload is parsed once for all fields (see
    ``with_payload_fields``), the cheaper choice when every field is kept, as
    when the detail table is written. Otherwise each field is its own
    extraction, which the optimizer drops when a report does not use the
    field, the cheaper choice for reports that read one or two fields. Age
    and gender are derived from the extracted ID column.
    """
    raw = sessions.select(
        "release_session",
        "release_status",
        "device_num",
        "device_type",
        "sources",
        "channels",
        "exts",
        "ct",
        DAY,
    )
    if single_parse:
        with_fields = with_payload_fields(raw)
    else:
        with_fields = raw.select(*raw.columns, *[payload_field("exts", f).alias(f) for f in PAYLOAD_FIELDS])
    return with_fields.select(
        "release_session",
        "release_status",
        "device_num",
        "device_type",
        "sources",
        "channels",
        "idcard",
        id_age("idcard", as_of(as_of_year)).alias("age"),
        id_gender("idcard").alias("gender"),
        *PAYLOAD_FIELDS[1:],
        "ct",
        DAY,
    )


def target_rows(sessions: DataFrame, begin_day: str | None = None, end_day: str | None = None) -> DataFrame:
    """Raw rows of target customers (stage exactly '01') in ``[begin_day, end_day)``."""
    return in_days(sessions, begin_day, end_day).where(F.col("release_status") == F.lit(TARGET_STAGE))


def customer_detail(
    sessions: DataFrame,
    begin_day: str | None = None,
    end_day: str | None = None,
    as_of_year: int | None = None,
    single_parse: bool = False,
) -> DataFrame:
    """The 18-column detail table: one row per target-customer session row.

    Repeated raw rows stay repeated. The stage and day filters run before the
    JSON is parsed and reach the scan as pushed filters. ``single_parse`` as
    in ``unpack_sessions``.
    """
    return unpack_sessions(target_rows(sessions, begin_day, end_day), as_of_year, single_parse)


def mart_input(detail: DataFrame) -> DataFrame:
    """Detail columns the marts need, with the age band attached."""
    return detail.select(
        "sources",
        "channels",
        "device_type",
        "device_num",
        age_band("age", text=False).alias("age_range"),
        "gender",
        "area_code",
        DAY,
    )
