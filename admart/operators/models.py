"""Learned reports: click propensity, device behaviour clusters, score forecasts.

Features are built with DataFrame aggregations; models are Spark MLlib
estimators, which train with distributed passes over the data, so nothing is
collected to the driver but model coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.codes import CLICK_STAGE, IMPRESSION_STAGE, STAGE_CODES, TARGET_STAGE
from admart.functions.bands import age_band
from admart.functions.days import parse_day, utc_hour_of_day
from admart.functions.idcard import id_age, id_gender
from admart.functions.payload import payload_field
from admart.operators.common import DAY
from admart.operators.audience import LAST, time_key
from admart.operators.detail import as_of
from admart.sources.tables import ensure_checkpoint_dir

CLICK_FEATURES = ["sources", "channels", "device_type", "age_range", "gender", "area_code", "hour"]
# L2 strength of the click model; 0.05 scored the latest week at least as well
# as 0.01 and better than adding crossed features, which overfit.
CLICK_REG = 0.05


def impressed_sessions(sessions: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """One row per impressed session with its features and click label.

    The session takes day, time, source, channel and device type from its
    earliest impression row (NULL time last, then smallest day), and age
    band, gender and area from its earliest target-customer row; label is 1
    when any row of the session is a click. Rows are first collapsed per
    session and attribute values with a hash aggregate; the per-session
    choice runs on that small result.
    """
    status = F.col("release_status")
    imp = status == IMPRESSION_STAGE
    tgt = status == TARGET_STAGE
    idcard = F.when(tgt, payload_field("exts", "idcard"))
    i_cols = {"i_day": DAY, "i_sources": "sources", "i_channels": "channels", "i_device_type": "device_type"}
    rows = sessions.select(
        "release_session",
        *[F.when(imp, F.col(src)).alias(name) for name, src in i_cols.items()],
        F.when(imp, time_key()).alias("i_key"),
        F.when(tgt, F.col(DAY)).alias("t_day"),
        F.when(tgt, age_band(id_age(idcard, as_of(as_of_year)))).alias("t_band"),
        F.when(tgt, id_gender(idcard).cast("string")).alias("t_gender"),
        F.when(tgt, payload_field("exts", "area_code")).alias("t_area"),
        F.when(tgt, time_key()).alias("t_key"),
        (status == CLICK_STAGE).alias("click"),
    )
    keys = ["release_session", *i_cols, "t_day", "t_band", "t_gender", "t_area"]
    per = rows.groupBy(*keys).agg(
        F.min("i_key").alias("i_key"), F.min("t_key").alias("t_key"), F.max("click").alias("click")
    )
    i_pick = F.when(F.col("i_day").isNotNull(), F.struct("i_key", *i_cols))
    t_pick = F.when(F.col("t_day").isNotNull(), F.struct("t_key", "t_day", "t_band", "t_gender", "t_area"))
    per_session = per.groupBy("release_session").agg(
        F.min(i_pick).alias("imp"), F.min(t_pick).alias("tgt"), F.max("click").alias("click")
    )
    imp_hour = F.when(
        F.col("imp.i_key") != F.lit(LAST), utc_hour_of_day(F.timestamp_micros(F.col("imp.i_key")))
    )
    return per_session.where(F.col("imp").isNotNull()).select(
        "release_session",
        F.col("imp.i_day").alias(DAY),
        F.col("imp.i_sources").alias("sources"),
        F.col("imp.i_channels").alias("channels"),
        F.col("imp.i_device_type").alias("device_type"),
        F.col("tgt.t_band").alias("age_range"),
        F.col("tgt.t_gender").alias("gender"),
        F.col("tgt.t_area").alias("area_code"),
        imp_hour.cast("string").alias("hour"),
        F.coalesce(F.col("click"), F.lit(False)).cast("int").alias("label"),
    )


def category(name: str) -> F.Column:
    """A feature value as a category label; NULL and the empty string get labels of their own."""
    c = F.col(name)
    return F.when(c.isNull(), F.lit("<null>")).when(c == "", F.lit("<empty>")).otherwise(c)


def click_propensity(sessions: DataFrame, score_from_day: str, as_of_year: int | None = None) -> DataFrame:
    """Train on impressions before ``score_from_day``; score those on or after it.

    Categorical features are one-hot encoded with unseen and NULL values
    mapped to a reserved slot; a regularised logistic regression gives the
    click probability, 0.5 where there are no earlier impressions.
    """
    data = impressed_sessions(sessions, as_of_year)
    filled = data.select(
        "release_session",
        DAY,
        "label",
        *[category(c).alias(c) for c in CLICK_FEATURES],
    )
    ensure_checkpoint_dir(sessions.sparkSession)
    filled = filled.checkpoint()  # read by every stage of the pipeline and again for scoring
    train = filled.where(F.col(DAY) < score_from_day)
    test = filled.where(F.col(DAY) >= score_from_day)
    if train.isEmpty():
        return test.select("release_session", DAY, "label", F.lit(0.5).alias("probability"))
    indexed = [f"{c}__i" for c in CLICK_FEATURES]
    encoded = [f"{c}__v" for c in CLICK_FEATURES]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=CLICK_FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=CLICK_REG, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "release_session",
        DAY,
        "label",
        vector_to_array("probability")[1].cast("double").alias("probability"),
    )


def device_behavior(sessions: DataFrame) -> DataFrame:
    """Per device: volume, stage mix, night-time share, source spread and activity span."""
    status = F.col("release_status")
    hour = utc_hour_of_day("ct")
    rows = sessions.where(F.col("device_num").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("release_session").alias("sessions"),
        F.count_distinct(DAY).alias("active_days"),
        F.count_distinct("sources").alias("distinct_sources"),
        F.avg(F.when(hour.between(0, 5), 1.0).otherwise(0.0)).alias("night_share"),
    ] + [
        F.avg(F.when(status == code, 1.0).otherwise(0.0)).alias(f"stage_{code}_share") for code in STAGE_CODES
    ]
    return rows.groupBy("device_num").agg(*aggs)


BEHAVIOR_FEATURES = [
    "log_rows",
    "log_rows_per_session",
    "log_rows_per_day",
    "distinct_sources",
    "night_share",
    *[f"stage_{code}_share" for code in STAGE_CODES],
]


CLICK_SCORES = f"release_session string, {DAY} string, label int, probability double"
CLUSTERED_DEVICES = (
    "device_num string, cluster int, bot_like boolean, cluster_bot_share double, rows bigint, sessions bigint, active_days bigint, "
    "distinct_sources bigint, rows_per_day double, night_share double, " + ", ".join(f"stage_{code}_share double" for code in STAGE_CODES)
)


def device_behavior_clusters(sessions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of devices by delivery behaviour, with bot-like devices flagged.

    Each device gets a cluster id and its behaviour features. ``bot_like``
    marks devices whose rows per active day are far above the typical
    device: on a log scale, above the upper quartile plus three
    interquartile ranges, quartiles taken over all devices with a quantile
    sketch. ``cluster_bot_share`` is the part of the device's cluster that is
    bot-like, which tells bot-heavy audiences from typical ones. Volume
    features enter the clustering on a log scale and devices are weighted
    equally, so the hot device cannot pull every centre toward itself.
    """
    feats = device_behavior(sessions).select(
        "*",
        F.log1p("rows").alias("log_rows"),
        F.log1p(F.col("rows") / F.col("sessions")).alias("log_rows_per_session"),
        (F.col("rows") / F.col("active_days")).alias("rows_per_day"),
        F.log1p(F.col("rows") / F.col("active_days")).alias("log_rows_per_day"),
    )
    # A fixed layout of the device rows makes the seeded k-means repeatable.
    ensure_checkpoint_dir(sessions.sparkSession)
    feats = feats.repartition("device_num").sortWithinPartitions("device_num").checkpoint()  # read by every fit and again at the end
    if feats.isEmpty():
        return sessions.sparkSession.createDataFrame([], CLUSTERED_DEVICES)
    assembled = VectorAssembler(inputCols=BEHAVIOR_FEATURES, outputCol="raw", handleInvalid="keep").transform(
        feats.fillna(0.0, subset=BEHAVIOR_FEATURES)
    )
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    clustered = model.transform(data).drop("raw", "features")
    # Two numbers: the quartiles of log rows per day over all devices.
    q1, q3 = clustered.select(F.percentile_approx("log_rows_per_day", [0.25, 0.75], 10_000).alias("q")).first()["q"]
    flagged = clustered.withColumn("bot_like", F.col("log_rows_per_day") > F.lit(q3 + 3 * (q3 - q1)))
    shares = flagged.groupBy("cluster").agg(F.avg(F.col("bot_like").cast("double")).alias("cluster_bot_share"))
    out = flagged.join(F.broadcast(shares), "cluster")
    return out.select(
        "device_num",
        F.col("cluster").cast("int").alias("cluster"),
        "bot_like",
        "cluster_bot_share",
        "rows",
        "sessions",
        "active_days",
        "distinct_sources",
        "rows_per_day",
        "night_share",
        *[f"stage_{code}_share" for code in STAGE_CODES],
    )


def user_score_forecast(
    scores: DataFrame,
    last_day: str,
    active_days: int = 7,
    decay: float = 0.5,
) -> DataFrame:
    """Next-day score of each user active in the last ``active_days`` days up to ``last_day``.

    The forecast is an exponentially weighted average of the user's daily
    scores up to ``last_day``, with days without a score counting as zero; weight ``decay ** age`` for a day
    ``age`` days before ``last_day``. It is one aggregation per user. The
    decay of 0.5 had the lowest absolute and squared error in a backtest of
    one-day-ahead forecasts over fifteen days, against 0.7 and against a
    median-based forecast, and beats forecasting zero on both.
    """
    end = F.to_date(F.lit(last_day), "yyyyMMdd")
    s = scores.where(F.col("user").isNotNull()).withColumn("__age", F.datediff(end, parse_day(DAY)))
    window = s.where(F.col("__age") >= 0)
    norm = 1 / (1 - decay)
    per_user = window.groupBy("user").agg(
        (F.sum(F.coalesce(F.col("uscore"), F.lit(0)) * F.pow(F.lit(decay), F.col("__age"))) / F.lit(norm)).alias(
            "forecast_uscore"
        ),
        F.min("__age").alias("__recent"),
        F.count(F.lit(1)).alias("history_days"),
        F.max(DAY).alias("last_active_day"),
    )
    return per_user.where(F.col("__recent") < active_days).select(
        "user",
        "last_active_day",
        F.date_format(F.date_add(end, 1), "yyyyMMdd").alias("forecast_day"),
        "forecast_uscore",
        F.col("history_days").cast("int").alias("history_days"),
    )
