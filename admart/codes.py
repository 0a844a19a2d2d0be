"""Fixed code lists of the warehouse.

The values are the business rules themselves; tables with the same content
(release_stages, age_bands, action_weights) may be joined instead where a job
reads them.
"""

from __future__ import annotations

# Delivery stages: code, English label, funnel position.
RELEASE_STAGES: tuple[tuple[str, str, int], ...] = (
    ("00", "non-target", 0),
    ("01", "target customer", 1),
    ("02", "bid", 2),
    ("03", "impression", 3),
    ("04", "click", 4),
    ("05", "arrival", 5),
    ("06", "registration", 6),
)

STAGE_CODES: tuple[str, ...] = tuple(code for code, _, _ in RELEASE_STAGES)
TARGET_STAGE = "01"
IMPRESSION_STAGE = "03"
CLICK_STAGE = "04"
REGISTRATION_STAGE = "06"

# Age bands: code, label, inclusive lower and upper age.
AGE_BANDS: tuple[tuple[str, str, int, int], ...] = (
    ("1", "1-17", 1, 17),
    ("2", "18-25", 18, 25),
    ("3", "26-35", 26, 35),
    ("4", "36-45", 36, 45),
    ("5", "46-100", 46, 100),
)

# Band given to ages outside every band, and to unknown ages.
NO_BAND = ""

# Action code to score.
ACTION_WEIGHTS: dict[str, int] = {"01": 1, "02": 2, "03": 2, "04": 3, "05": 5}

# Fields read from the JSON payload of a session row, in detail-table order.
PAYLOAD_FIELDS: tuple[str, ...] = (
    "idcard",
    "area_code",
    "longitude",
    "latitude",
    "matter_id",
    "model_code",
    "model_version",
    "aid",
)

# Application names accepted by job requests.
APP_NAMES: tuple[str, ...] = ("detail_job", "mart_job", "action_score_job", "user_score_job")

# Day keys are business days printed as yyyyMMdd.
DAY_FORMAT = "yyyyMMdd"
