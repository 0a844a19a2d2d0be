"""Which users are about to fall silent, learned from how earlier activity went on."""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions.days import parse_day
from admart.operators.common import DAY, check_day

#: Days without an action that make a user churned, and days of history that the features look at.
SILENT_DAYS, HISTORY_DAYS = 7, 14
FEATURES = ["last_day", "last_3_days", "last_week", "earlier", "active_week", "active_earlier", "log_actions"]


def _activity(daily: DataFrame, cutoff: str) -> DataFrame:
    """Per user with an action before ``cutoff``: features of that time, and ``churned`` from the days after it."""
    ago = F.datediff(F.lit(check_day(cutoff)), parse_day(DAY))  # 1 for the day before the cutoff
    rows = daily.select("user", "n", ago.alias("ago")).where(F.col("ago") > -SILENT_DAYS)
    recent = lambda a, b: F.col("ago").between(a, b)
    share = lambda a, b: F.sum(F.when(recent(a, b), 1).otherwise(0)) / (b - a + 1)
    return (
        rows.groupBy("user")
        .agg(
            F.max(recent(1, 1).cast("double")).alias("last_day"),
            F.max(recent(1, 3).cast("double")).alias("last_3_days"),
            F.max(recent(1, 7).cast("double")).alias("last_week"),
            F.max(recent(8, HISTORY_DAYS).cast("double")).alias("earlier"),
            share(1, 7).alias("active_week"),
            share(8, HISTORY_DAYS).alias("active_earlier"),
            F.log1p(F.sum(F.when(recent(1, HISTORY_DAYS), F.col("n")).otherwise(0))).alias("log_actions"),
            F.max(F.col("ago") > 0).alias("known"),
            F.min(F.when(F.col("ago") <= 0, 0).otherwise(1)).alias("churned"),
        )
        .where("known")
    )


def user_churn_risk(actions: DataFrame, cutoff: str) -> DataFrame:
    """``(user, churned, probability)`` for every user who acted before ``cutoff``.

    ``churned`` is 1 for users without an action on the cutoff day and the six
    days after it. The probability comes from a logistic regression that was
    fitted on a cutoff one week earlier, whose outcome lies before this one, so
    no later row has a part in it. The regression's mean estimate equals the
    churn of that week, which keeps estimates calibrated. Users compare exactly.
    """
    before = (check_day(cutoff, "cutoff") - timedelta(days=SILENT_DAYS)).strftime("%Y%m%d")
    daily = actions.where(F.col("user").isNotNull()).groupBy("user", DAY).agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        past = vectors.transform(_activity(daily.where(F.col(DAY) < cutoff), before)).select("features", F.col("churned").cast("double").alias("label"))
        users, churned = past.agg(F.count(F.lit(1)), F.sum("label")).first()
        now = _activity(daily, cutoff)
        if not users or churned in (0, users):
            return now.select("user", "churned", F.lit(churned / users if users else 0.5).alias("probability"))
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(past)
        return model.transform(vectors.transform(now)).select("user", "churned", vector_to_array("probability")[1].alias("probability"))
    finally:
        daily.unpersist()
