"""Declared schemas of the warehouse tables.

Reads bind to these schemas by name so that day keys stay text and a column
that is missing from the files is an error instead of a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

RAW_SESSIONS = T.StructType(
    [
        T.StructField("release_session", S),
        T.StructField("release_status", S),
        T.StructField("device_num", S),
        T.StructField("device_type", S),
        T.StructField("sources", S),
        T.StructField("channels", S),
        T.StructField("exts", S),
        T.StructField("ct", T.TimestampType()),
        T.StructField("bdp_day", S),
    ]
)

USER_ACTIONS = T.StructType(
    [T.StructField("user", S), T.StructField("action", S), T.StructField("bdp_day", S)]
)

JOB_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("app_name", S),
        T.StructField("begin_day", S),
        T.StructField("end_day", S),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

RELEASE_STAGES = T.StructType(
    [
        T.StructField("stage_code", S),
        T.StructField("stage_name", S),
        T.StructField("stage_order", T.IntegerType()),
    ]
)

AGE_BANDS = T.StructType(
    [
        T.StructField("band_code", S),
        T.StructField("band_name", S),
        T.StructField("min_age", T.IntegerType()),
        T.StructField("max_age", T.IntegerType()),
    ]
)

ACTION_WEIGHTS = T.StructType(
    [T.StructField("action", S), T.StructField("weight", T.IntegerType())]
)

CUSTOMER_DETAIL = T.StructType(
    [
        T.StructField("release_session", S),
        T.StructField("release_status", S),
        T.StructField("device_num", S),
        T.StructField("device_type", S),
        T.StructField("sources", S),
        T.StructField("channels", S),
        T.StructField("idcard", S),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("area_code", S),
        T.StructField("longitude", S),
        T.StructField("latitude", S),
        T.StructField("matter_id", S),
        T.StructField("model_code", S),
        T.StructField("model_version", S),
        T.StructField("aid", S),
        T.StructField("ct", T.TimestampType()),
        T.StructField("bdp_day", S),
    ]
)

CHANNEL_MART = T.StructType(
    [
        T.StructField("sources", S),
        T.StructField("channels", S),
        T.StructField("device_type", S),
        T.StructField("user_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("bdp_day", S),
    ]
)

DEMOGRAPHIC_MART = T.StructType(
    [
        T.StructField("sources", S),
        T.StructField("channels", S),
        T.StructField("device_type", S),
        T.StructField("age_range", S),
        T.StructField("gender", T.IntegerType()),
        T.StructField("area_code", S),
        T.StructField("user_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("bdp_day", S),
    ]
)

SCORED_ACTIONS = T.StructType(
    [T.StructField("user", S), T.StructField("uscore", T.IntegerType()), T.StructField("bdp_day", S)]
)

USER_SCORES = T.StructType(
    [T.StructField("user", S), T.StructField("uscore", T.LongType()), T.StructField("bdp_day", S)]
)

# Tables by the name under which they are stored.
BY_NAME: dict[str, T.StructType] = {
    "release_sessions": RAW_SESSIONS,
    "user_actions": USER_ACTIONS,
    "job_requests": JOB_REQUESTS,
    "release_stages": RELEASE_STAGES,
    "age_bands": AGE_BANDS,
    "action_weights": ACTION_WEIGHTS,
}
