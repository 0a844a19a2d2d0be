"""Streaming jobs.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
the caller chooses the trigger. Output folders and checkpoint folders are
arguments; a query restarted with the same checkpoint folder resumes where it
stopped, without losing or repeating rows.

* Stateless row jobs (detail, scoring) append to Parquet file sinks, whose
  commit log makes them exactly-once.
* Deduplication keeps the digest of every row already emitted in the state
  store, so copies are dropped however far apart they arrive.
* Session progress keeps each session's deepest stage in the state store and
  writes updated sessions to a log; the current table is its latest rows.
* Counting jobs (channel mart, hourly counts, user scores) merge each
  batch's partial aggregate into versioned per-partition state (see
  ``partial_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admart.codes import STAGE_CODES
from admart.functions.days import utc_day_key, utc_hour
from admart.operators import detail as detail_ops
from admart.operators import engagement, marts
from admart.operators.common import DAY, exact_in
from admart.operators.sessions import RAW_COLUMNS, row_digest
from admart.sources.sinks import read_if_written
from admart.streaming.partial_log import BATCH, PartialAggregateLog


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_customer_detail(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    as_of_year: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append target-customer detail rows to a day-partitioned Parquet sink.

    Late rows land in their own ``bdp_day``; nothing is dropped.
    """
    rows = detail_ops.customer_detail(stream, as_of_year=as_of_year, single_parse=True)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(DAY)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start(sink_path)


def start_scored_actions(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append scored actions to a day-partitioned Parquet sink."""
    rows = engagement.scored_actions(stream)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(DAY)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start(sink_path)


def start_dedup_sessions(
    stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pass each distinct raw row downstream once, into a day-partitioned Parquet sink.

    The state holds a 64-character digest per distinct row rather than the row.
    With no event-time bound on how late a copy may come, state grows with
    the number of distinct rows; a RocksDB state store keeps it on disk.
    """
    keyed = stream.select(*RAW_COLUMNS).withColumn("__row", row_digest(RAW_COLUMNS))
    rows = keyed.dropDuplicates(["__row"]).drop("__row")
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(DAY)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start(sink_path)


CHANNEL_GRAIN = T.StructType(
    [
        T.StructField("sources", T.StringType()),
        T.StructField("channels", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_num", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField(DAY, T.StringType()),
    ]
)


def _channel_partial(batch: DataFrame) -> DataFrame:
    rows = detail_ops.target_rows(batch).select(DAY, *marts.CHANNEL_KEYS, "device_num")
    return marts.device_grain(rows, marts.CHANNEL_KEYS)


def _channel_combine(grain: DataFrame) -> DataFrame:
    return grain.groupBy(DAY, *marts.CHANNEL_KEYS, "device_num").agg(F.sum("events").cast("long").alias("events"))


def _channel_finish(grain: DataFrame) -> DataFrame:
    return marts.counts_from_grain(grain, marts.CHANNEL_KEYS, unique_devices=False).select(
        *marts.CHANNEL_COLUMNS
    )


def start_channel_mart(
    stream: DataFrame,
    mart_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the channel mart current; each batch rewrites only the days it touched."""
    handler = PartialAggregateLog(
        log_path, mart_path, DAY, _channel_partial, _channel_combine, _channel_finish, CHANNEL_GRAIN
    )
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


HOURLY_GRAIN = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("release_status", T.StringType()),
        T.StructField("device_num", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("event_day", T.StringType()),
    ]
)


def _hourly_partial(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("ct").isNotNull()).select(
        utc_day_key("ct").alias("event_day"),
        utc_hour("ct").alias("hour_start"),
        "release_status",
        "device_num",
    )
    return rows.groupBy("event_day", "hour_start", "release_status", "device_num").agg(
        F.count(F.lit(1)).alias("n")
    )


def _hourly_combine(grain: DataFrame) -> DataFrame:
    return grain.groupBy("event_day", "hour_start", "release_status", "device_num").agg(
        F.sum("n").cast("long").alias("n")
    )


def _hourly_finish(grain: DataFrame) -> DataFrame:
    return grain.groupBy("event_day", "hour_start", "release_status").agg(
        F.sum("n").cast("long").alias("rows"), F.count("device_num").alias("devices")
    )


def start_hourly_stage_counts(
    stream: DataFrame,
    out_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep hourly rows and distinct devices per stage current, partitioned by UTC event day.

    A late row updates its own hour: the batch rewrites the event days it
    touched from all their partials.
    """
    handler = PartialAggregateLog(
        log_path, out_path, "event_day", _hourly_partial, _hourly_combine, _hourly_finish, HOURLY_GRAIN
    )
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


SCORE_GRAIN = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("uscore", T.LongType()),
        T.StructField(DAY, T.StringType()),
    ]
)


def _score_partial(batch: DataFrame) -> DataFrame:
    return engagement.user_scores(engagement.scored_actions(batch))


def _score_combine(partials: DataFrame) -> DataFrame:
    return engagement.user_scores(partials)


def _score_finish(grain: DataFrame) -> DataFrame:
    return grain


def start_user_scores(
    stream: DataFrame,
    out_path: str,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep daily user score totals current from the action stream."""
    handler = PartialAggregateLog(log_path, out_path, DAY, _score_partial, _score_combine, _score_finish, SCORE_GRAIN)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


PROGRESS_LOG = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField(
            "best",
            T.StructType(
                [
                    T.StructField("stage", T.StringType()),
                    T.StructField("has_ct", T.BooleanType()),
                    T.StructField("neg_micros", T.LongType()),
                ]
            ),
        ),
        T.StructField(BATCH, T.LongType()),
    ]
)


def _progress_key() -> F.Column:
    """Orders a session's rows: highest stage, then rows with a time, then earliest time."""
    return F.struct(
        F.col("release_status").alias("stage"),
        F.col("ct").isNotNull().alias("has_ct"),
        F.coalesce(-F.unix_micros("ct"), F.lit(0)).alias("neg_micros"),
    )


def start_session_progress(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Track each session's deepest stage and when it was first reached.

    The running maximum per session lives in the state store; each batch
    appends the sessions it changed, with their new maximum, to a log
    partitioned by batch id (a replay rewrites its own partition).
    """
    rows = stream.where(exact_in(F.col("release_status"), STAGE_CODES))
    best = rows.groupBy("release_session").agg(F.max(_progress_key()).alias("best"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(log_path)
        )

    writer = best.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_session_progress(spark: SparkSession, log_path: str) -> DataFrame:
    """Current progress per session: the latest (largest) logged maximum."""
    log = read_if_written(spark, log_path, PROGRESS_LOG)
    per = log.groupBy("release_session").agg(F.max("best").alias("best"))
    return per.select(
        "release_session",
        F.col("best.stage").alias("deepest_stage"),
        F.when(F.col("best.has_ct"), F.timestamp_micros(-F.col("best.neg_micros"))).alias("reached_at"),
    )


HOURLY_OUT = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("release_status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("devices", T.LongType()),
        T.StructField("event_day", T.StringType()),
    ]
)
