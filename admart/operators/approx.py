"""Cheap estimates with stated error: HyperLogLog device counts and quantile sketches.

Both aggregate with fixed-size sketches merged map-side, so their cost per
group does not grow with the group's size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.common import DAY
from admart.operators.marts import CHANNEL_KEYS

# Relative standard deviation of the HyperLogLog++ device estimate: 2% keeps the
# mean relative error near 1.6%, far inside a 5% budget, with 4 KB sketches.
DEVICE_RSD = 0.02
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_channel_devices(mart_input: DataFrame, rsd: float = DEVICE_RSD) -> DataFrame:
    """Channel mart groups with an estimated device count and the exact event count."""
    out = mart_input.groupBy(DAY, *CHANNEL_KEYS).agg(
        F.approx_count_distinct("device_num", rsd).alias("approx_user_count"),
        F.count("device_num").alias("total_count"),
    )
    return out.select(*CHANNEL_KEYS, "approx_user_count", "total_count", DAY)


def approx_age_quantiles(detail: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile age per day and source, over ages 1-100."""
    rows = detail.where(F.col("age").between(1, 100))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    out = rows.groupBy(DAY, "sources").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(
        DAY,
        "sources",
        "n",
        F.col("__q")[0].cast("int").alias("p50_age"),
        F.col("__q")[1].cast("int").alias("p90_age"),
    )


def approx_user_score_quantiles(scores: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily user scores per day."""
    rows = scores.where(F.col("user").isNotNull() & F.col("uscore").isNotNull())
    q = F.percentile_approx("uscore", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("users"), q.alias("__q"))
    return out.select(
        DAY,
        "users",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )
