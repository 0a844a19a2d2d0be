"""Named queries over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``release_sessions.parquet``, ``user_actions.parquet``, ...) and returns a
DataFrame. Queries that stand for a job write their tables into a fresh
warehouse folder under the session's checkpoint folder and return what was
written, read back from storage. Unless a query says otherwise it covers
every day present in its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart import schemas
from admart.functions.bands import register_age_band
from admart.operators import approx, attribution, audience, churn, delivery_watch, identity, models, repair, requests
from admart.operators import detail as detail_ops
from admart.operators import engagement, marts
from admart.operators import sessions as session_ops
from admart.plans import action_jobs, catalog_jobs, profile_history, raw_layer
from admart.plans.days import data_day_span, days_present, last_days
from admart.functions.payload import payload_field
from admart.sources import tables
from admart.sources.catalog import create_table, replace_days
from admart.sources.sinks import overwrite_days, read_if_written
from admart.sources.tables import table_path, warehouse_dir
from admart.streaming import jobs as stream_jobs
from admart.streaming.sources import read_stream


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return detail_ops.customer_detail(tables.sessions(spark, root))


def _mart_input(spark: SparkSession, root: str) -> DataFrame:
    return detail_ops.mart_input(_detail(spark, root))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return engagement.scored_actions(tables.actions(spark, root))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return engagement.user_scores(_scored(spark, root))


def _empty(spark: SparkSession, schema) -> DataFrame:
    """An empty table with ``schema``: what a job returns when it wrote no day."""
    return spark.createDataFrame([], schema)


# Ad-delivery jobs ---------------------------------------------------------


def catalog_warehouse_refresh(
    spark: SparkSession, root: str, begin_day: str = "20260610", end_day: str = "20260617", as_of_year: int | None = None
) -> DataFrame:
    """Catalog tables built from all raw rows, then corrected and refreshed for some days; both marts as stored."""
    folder = warehouse_dir(spark, "catalog")
    database = f"admart_{os.path.basename(folder)}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    names = catalog_jobs.ReleaseTables(*(f"{database}.{t}" for t in ("release_sessions", "customer_detail", "channel_mart", "demographic_mart")))
    for name, schema in zip(names, (schemas.RAW_SESSIONS, schemas.CUSTOMER_DETAIL, schemas.CHANNEL_MART, schemas.DEMOGRAPHIC_MART)):
        create_table(spark, name, schema)
    sessions = tables.sessions(spark, root)
    replace_days(sessions, names.raw, days_present(sessions), schemas.RAW_SESSIONS)
    span = data_day_span(sessions)
    if span:
        catalog_jobs.refresh(spark, names, *span, as_of_year)
    catalog_jobs.drop_repeated_rows(spark, names, begin_day, end_day)
    catalog_jobs.refresh(spark, names, begin_day, end_day, as_of_year)
    return catalog_jobs.both_marts(spark, names)


def repair_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw session rows with gaps filled from their session, written by day; the table as stored."""
    sessions, path = tables.sessions(spark, root), warehouse_dir(spark, "repaired_sessions")
    overwrite_days(repair.repair_session_rows(sessions), path, schemas.RAW_SESSIONS)
    return read_if_written(spark, path, schemas.RAW_SESSIONS)


def device_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged device profiles: all days but the latest written at once, then the latest added."""
    detail, path = _detail(spark, root), warehouse_dir(spark, "device_profiles")
    span = data_day_span(detail)
    if span:
        last = last_days(span[1], 1)[0]
        earlier = profile_history.daily_profiles(detail.where(F.col("bdp_day") < last))
        profile_history.write_history(profile_history.device_profile_history(earlier), path)
        profile_history.add_day(spark, path, detail, last)
    return profile_history.read_history(spark, path)


def registration_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Registrations credited to the sources and channels of first, last and all clicks."""
    return attribution.registration_attribution(tables.sessions(spark, root))


def creative_click_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per source and creative, the click-through rate against that of the source's other creatives."""
    return attribution.creative_click_lift(tables.sessions(spark, root))


def frequency_cap_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per source, what a daily cap on impressions per device would save and cost."""
    return delivery_watch.frequency_cap_effect(tables.sessions(spark, root))


def traffic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per day, source and stage, whether sessions break away from their usual level."""
    return delivery_watch.traffic_alerts(tables.sessions(spark, root))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Devices by the exact set of sources that targeted them."""
    return audience.source_overlap(_detail(spark, root))


def user_churn_risk(spark: SparkSession, root: str, cutoff: str = "20260624") -> DataFrame:
    """Per user, the probability of no action in the week from a cutoff day, and what happened."""
    return churn.user_churn_risk(tables.actions(spark, root), cutoff)


def channel_mart_plan(spark: SparkSession, root: str) -> DataFrame:
    """The channel mart computed in one plan, without writing the detail first."""
    return marts.channel_mart(detail_ops.mart_input(detail_ops.customer_detail(tables.sessions(spark, root))))


# User-action jobs ---------------------------------------------------------


def scored_actions(spark: SparkSession, root: str) -> DataFrame:
    """Scoring job over every day; scored actions as written."""
    wh = warehouse_dir(spark, "scored_actions")
    days = action_jobs.run_scoring_job(tables.actions(spark, root), wh, None, None)
    if not days:
        return _empty(spark, schemas.SCORED_ACTIONS)
    return action_jobs.read_scored(spark, wh, days)


def user_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scoring then user score job over every day; daily totals as written."""
    wh = warehouse_dir(spark, "user_scores")
    days = action_jobs.run_scoring_job(tables.actions(spark, root), wh, None, None)
    if not days:
        return _empty(spark, schemas.USER_SCORES)
    action_jobs.run_user_score_job(spark, wh, days)
    return action_jobs.read_user_scores(spark, wh, days)



# Ad-delivery reports over the customer detail --------------------------------


def channel_cube_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Device counts per day with subtotals over every subset of source, channel, device type."""
    return marts.channel_cube_subtotals(_mart_input(spark, root))


def device_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per day and source, one column per device type."""
    return marts.device_type_pivot(_mart_input(spark, root))


def demographic_age_gender_summary(spark: SparkSession, root: str) -> DataFrame:
    """Device counts per day, age band and gender."""
    return marts.demographic_age_gender_summary(_mart_input(spark, root))


def channel_mart_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Each channel mart row beside the same group on the previous day."""
    return marts.channel_mart_day_over_day(marts.channel_mart(_mart_input(spark, root)))


def cube_band_labels(spark: SparkSession, root: str) -> DataFrame:
    """Demographic mart rows with their age band's name and bounds."""
    demographic = marts.demographic_mart(_mart_input(spark, root))
    return marts.cube_band_labels(demographic, tables.age_bands(spark, root))


def top_channels_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Per day and source, the three channels with the most devices, ties kept."""
    return audience.top_channels_per_source(_detail(spark, root))


def rolling_7day_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day, distinct devices over the trailing seven days."""
    return audience.rolling_7day_devices(_detail(spark, root))


def new_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, devices seen for the first time and returning devices (all stages)."""
    return audience.new_devices_daily(tables.sessions(spark, root))


def channel_mart_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Channel mart counts per Monday-to-Sunday week."""
    return marts.channel_mart_weekly(_mart_input(spark, root))


def model_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per day and source, target-customer devices by client model and version."""
    return marts.model_version_mix(_detail(spark, root))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of target-customer device cohorts over seven days."""
    return audience.device_retention(_detail(spark, root))


def source_device_share(spark: SparkSession, root: str) -> DataFrame:
    """Each source's share of the day's distinct devices."""
    return audience.source_device_share(_detail(spark, root))


def person_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per day and source, distinct people by ID number beside distinct devices."""
    return audience.person_daily_reach(_detail(spark, root))


def area_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per day and payload area, distinct target-customer devices and people."""
    return audience.area_daily_reach(_detail(spark, root))


def area_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and area, devices whose ID number belongs to another area."""
    return audience.area_mismatch_report(_detail(spark, root))


def registration_rate_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Share of target sessions that register, by day, age band and gender."""
    return audience.registration_rate_by_band(tables.sessions(spark, root))


def sql_age_band(spark: SparkSession, root: str) -> DataFrame:
    """The age-band rule called by name from SQL over the customer detail."""
    register_age_band(spark)
    detail = _detail(spark, root).select("release_session", "bdp_day", "age")
    return spark.sql(
        "SELECT release_session, bdp_day, age, age_band(age) AS age_range FROM {detail}", detail=detail
    )


def approx_channel_devices(spark: SparkSession, root: str) -> DataFrame:
    """Channel mart groups with a HyperLogLog device estimate."""
    return approx.approx_channel_devices(_mart_input(spark, root))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile age per day and source."""
    return approx.approx_age_quantiles(_detail(spark, root))


def detail_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten customer detail rows of the latest day, for checking by eye."""
    s = tables.sessions(spark, root)
    span = data_day_span(s)
    return raw_layer.detail_preview(s, last_days(span[1], 1)[0]) if span else _empty(spark, schemas.CUSTOMER_DETAIL)


# Raw session reports ----------------------------------------------------------


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per source and channel with conversion from the target stage."""
    return session_ops.stage_funnel(tables.sessions(spark, root))


def session_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row labelled with its stage name and funnel position."""
    return session_ops.session_stage_labels(tables.sessions(spark, root), tables.release_stages(spark, root))


def session_stage_paths(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: stages reached, deepest stage, time span."""
    return session_ops.session_stage_paths(tables.sessions(spark, root))


def stage_dropoff_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per first day and channel, sessions by the deepest stage they reached."""
    return session_ops.stage_dropoff_by_channel(tables.sessions(spark, root))


def source_dropoff_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per week of the first day and source, sessions by the deepest stage they reached."""
    return session_ops.source_dropoff_weekly(tables.sessions(spark, root))


def time_to_click(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from first impression to first click per session."""
    return session_ops.time_to_click(tables.sessions(spark, root))


def hourly_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and devices per UTC hour and stage."""
    return session_ops.hourly_stage_counts(tables.sessions(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per delivery day by days of lateness."""
    return session_ops.late_row_report(tables.sessions(spark, root))


def dedup_raw_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw session row once."""
    return session_ops.dedup_raw_sessions(tables.sessions(spark, root))


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, raw rows and the defects the detail job meets."""
    return session_ops.session_quality_report(tables.sessions(spark, root))


def exts_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day and payload field, how often the field has a value."""
    return session_ops.exts_field_coverage(tables.sessions(spark, root))


def idcard_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, ID numbers by form."""
    return session_ops.idcard_quality_report(tables.sessions(spark, root))


def heavy_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the five devices with the most rows, ties kept."""
    return session_ops.heavy_devices_daily(tables.sessions(spark, root))


def exposure_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per day and source, devices by number of impressions."""
    return session_ops.exposure_frequency(tables.sessions(spark, root))


def creative_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks and click-through rate per creative."""
    return session_ops.creative_daily_performance(tables.sessions(spark, root))


def creative_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and creative, sessions reaching each stage from impression to registration."""
    return session_ops.creative_funnel_daily(tables.sessions(spark, root))


def top_ads_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten ads with the most clicked sessions, ties kept."""
    return session_ops.top_ads_by_clicks(tables.sessions(spark, root))


def day_key_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each day present with its neighbouring day keys."""
    return session_ops.day_key_shift(tables.sessions(spark, root))


def device_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Devices grouped through shared ID numbers."""
    return identity.device_identity_components(tables.sessions(spark, root))


def click_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Click probability of the latest week's impressions, learned from earlier weeks."""
    s = tables.sessions(spark, root)
    span = data_day_span(s)
    return models.click_propensity(s, last_days(span[1], 7)[0]) if span else _empty(spark, models.CLICK_SCORES)


def device_behavior_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Devices clustered by delivery behaviour, with the bot-like cluster flagged."""
    return models.device_behavior_clusters(tables.sessions(spark, root))


def ods_session_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw session files landed into a day-partitioned raw table."""
    path = os.path.join(warehouse_dir(spark, "ods_session_load"), "release_sessions")
    return raw_layer.load_raw_sessions(spark, table_path(root, "release_sessions"), path)


def raw_day_dedup_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Raw table loaded, then its latest day rewritten without repeated rows."""
    path = os.path.join(warehouse_dir(spark, "raw_day_dedup_rewrite"), "release_sessions")
    loaded = raw_layer.load_raw_sessions(spark, table_path(root, "release_sessions"), path)
    span = data_day_span(loaded)
    return raw_layer.rewrite_day_deduplicated(spark, path, last_days(span[1], 1)[0]) if span else loaded


# User-action reports ----------------------------------------------------------


def action_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, raw action codes with rows, users and weight."""
    return engagement.action_mix_daily(tables.actions(spark, root), tables.action_weights(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day, acting users, scored users, actions and total score."""
    return engagement.daily_active_users(_scored(spark, root))


def user_action_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts of users by first action day, acting again N days later."""
    return audience.user_action_retention(tables.actions(spark, root))


def user_lifetime_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime totals per user."""
    return engagement.user_lifetime_scores(_scored(spark, root))


def user_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each user rated by how recently, how often and how valuably they acted."""
    return engagement.user_value_segments(_scored(spark, root))


def user_score_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly score per user, weeks from Monday."""
    return engagement.user_score_weekly(_scored(spark, root))


def user_score_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Per user and active day, the score over seven calendar days."""
    return engagement.user_score_rolling(_scores(spark, root))


def user_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each user's score."""
    return engagement.user_score_changes(_scores(spark, root))


def user_active_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's longest run of consecutive active days."""
    return engagement.user_active_streaks(tables.actions(spark, root))


def score_buckets_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, users by band of daily score."""
    return engagement.score_buckets_daily(_scores(spark, root))


def user_score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Daily leaderboard of the hundred highest scores, ties kept."""
    return engagement.user_score_rank(_scores(spark, root))


def approx_user_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of daily user scores."""
    return approx.approx_user_score_quantiles(_scores(spark, root))


def user_score_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day score forecast for users active in the last week of data."""
    span = data_day_span(tables.actions(spark, root))
    day = last_days(span[1], 1)[0] if span else "19700101"  # without actions any day gives an empty forecast
    return models.user_score_forecast(_scores(spark, root), day)


def ods_action_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw action files landed into a day-partitioned raw table."""
    path = os.path.join(warehouse_dir(spark, "ods_action_load"), "user_actions")
    return raw_layer.load_raw_actions(spark, table_path(root, "user_actions"), path)


def action_snapshot_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of scored actions for all days, then replaced by the latest week."""
    actions = tables.actions(spark, root)
    span = data_day_span(actions)
    if span is None:
        return _empty(spark, schemas.SCORED_ACTIONS)
    first, end = span
    path = os.path.join(warehouse_dir(spark, "action_snapshot_overwrite"), "scored_actions")
    return action_jobs.snapshot_overwrite(spark, actions, path, (first, end), last_days(end, 7))


# Job requests ------------------------------------------------------------------


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Normalised and checked day bounds of every job request."""
    return requests.request_validation(tables.job_requests(spark, root))


def request_day_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each valid job request expanded into its business days."""
    return requests.request_day_calendar(tables.job_requests(spark, root)).select(
        "request_id", "app_name", "run_day"
    )


def requested_runs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job runs to execute, one per job and day."""
    return requests.requested_runs(tables.job_requests(spark, root))


# Streaming jobs, run until the available input is processed -------------------


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = warehouse_dir(spark, job)
    return os.path.join(base, "out"), os.path.join(base, "log"), os.path.join(base, "checkpoint")


def _session_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_stream(spark, table_path(root, "release_sessions"), schemas.RAW_SESSIONS)


def _action_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_stream(spark, table_path(root, "user_actions"), schemas.USER_ACTIONS)


def stream_customer_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail kept current from the session stream; the sink's content."""
    out, _, ckpt = _stream_dirs(spark, "stream_customer_detail")
    stream_jobs.start_customer_detail(_session_stream(spark, root), out, ckpt).awaitTermination()
    return read_if_written(spark, out, schemas.CUSTOMER_DETAIL)


def stream_scored_actions(spark: SparkSession, root: str) -> DataFrame:
    """Scored actions kept current from the action stream; the sink's content."""
    out, _, ckpt = _stream_dirs(spark, "stream_scored_actions")
    stream_jobs.start_scored_actions(_action_stream(spark, root), out, ckpt).awaitTermination()
    return read_if_written(spark, out, schemas.SCORED_ACTIONS)


def stream_dedup_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw rows passed on once from the session stream; the sink's content."""
    out, _, ckpt = _stream_dirs(spark, "stream_dedup_sessions")
    stream_jobs.start_dedup_sessions(_session_stream(spark, root), out, ckpt).awaitTermination()
    return read_if_written(spark, out, schemas.RAW_SESSIONS)


def stream_channel_mart(spark: SparkSession, root: str) -> DataFrame:
    """Channel mart kept current from the session stream."""
    out, log, ckpt = _stream_dirs(spark, "stream_channel_mart")
    stream_jobs.start_channel_mart(_session_stream(spark, root), out, log, ckpt).awaitTermination()
    return read_if_written(spark, out, schemas.CHANNEL_MART)


def stream_hourly_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly stage counts kept current from the session stream."""
    out, log, ckpt = _stream_dirs(spark, "stream_hourly_stage_counts")
    stream_jobs.start_hourly_stage_counts(_session_stream(spark, root), out, log, ckpt).awaitTermination()
    return read_if_written(spark, out, stream_jobs.HOURLY_OUT).select("hour_start", "release_status", "rows", "devices")


def stream_user_scores(spark: SparkSession, root: str) -> DataFrame:
    """Daily user scores kept current from the action stream."""
    out, log, ckpt = _stream_dirs(spark, "stream_user_scores")
    stream_jobs.start_user_scores(_action_stream(spark, root), out, log, ckpt).awaitTermination()
    return read_if_written(spark, out, schemas.USER_SCORES)


def stream_session_progress(spark: SparkSession, root: str) -> DataFrame:
    """Deepest stage per session tracked from the session stream."""
    _, log, ckpt = _stream_dirs(spark, "stream_session_progress")
    stream_jobs.start_session_progress(_session_stream(spark, root), log, ckpt).awaitTermination()
    return stream_jobs.read_session_progress(spark, log)
