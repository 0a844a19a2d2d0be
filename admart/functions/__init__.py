"""Column functions: pure ``Column -> Column`` builders on Spark built-ins.

Nothing here evaluates Python per row; every function returns a Catalyst
expression that stays inside whole-stage code generation.
"""

from admart.functions.bands import age_band, register_age_band
from admart.functions.days import (
    day_after,
    day_key,
    format_day,
    parse_day,
    shift_day,
    utc_date,
    utc_day_key,
    utc_hour,
    utc_hour_of_day,
    week_start,
)
from admart.functions.idcard import id_age, id_class, id_gender, is_resident_id
from admart.functions.payload import (
    has_repeated_key,
    is_json_object,
    payload_field,
    payload_fields,
    with_payload_fields,
)
from admart.functions.scoring import action_score

__all__ = [
    "action_score",
    "age_band",
    "day_after",
    "day_key",
    "format_day",
    "has_repeated_key",
    "id_age",
    "id_class",
    "id_gender",
    "is_json_object",
    "is_resident_id",
    "parse_day",
    "payload_field",
    "payload_fields",
    "register_age_band",
    "shift_day",
    "utc_date",
    "utc_day_key",
    "utc_hour",
    "utc_hour_of_day",
    "week_start",
    "with_payload_fields",
]
