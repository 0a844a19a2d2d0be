"""Streaming jobs: results equal the batch queries across stops, restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from admart import schemas
from admart.operators import detail as detail_ops
from admart.operators import engagement, marts, sessions as session_ops
from admart.sources.sinks import read_table
from admart.streaming import jobs
from admart.streaming.sources import read_stream
from tests.helpers import assert_same_rows, rows_of_spark


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the table at ``src`` as ``parts`` files in row order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _staged(scratch_dir, src, parts=4):
    staging = os.path.join(scratch_dir, "staging")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    files = _split(src, staging, parts)
    return files, incoming


def _deliver(files, incoming):
    for f in files:
        os.link(f, os.path.join(incoming, os.path.basename(f)))


def _run_in_two_parts(spark, scratch_dir, src, schema, start):
    """Deliver half the files, run to completion, stop; deliver the rest and restart."""
    files, incoming = _staged(scratch_dir, src)
    _deliver(files[:2], incoming)
    start(read_stream(spark, incoming, schema, max_files_per_trigger=1)).awaitTermination()
    _deliver(files[2:], incoming)
    start(read_stream(spark, incoming, schema, max_files_per_trigger=1)).awaitTermination()


@pytest.fixture()
def sessions_src(odd):
    return os.path.join(odd, "release_sessions.parquet")


@pytest.fixture()
def actions_src(odd):
    return os.path.join(odd, "user_actions.parquet")


def _batch_sessions(spark, path):
    return spark.read.schema(schemas.RAW_SESSIONS).parquet(path)


def test_stream_detail_matches_batch(spark, scratch_dir, sessions_src):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, scratch_dir, sessions_src, schemas.RAW_SESSIONS,
                      lambda s: jobs.start_customer_detail(s, out, ckpt))
    expected = detail_ops.customer_detail(_batch_sessions(spark, sessions_src))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.CUSTOMER_DETAIL)), rows_of_spark(expected), "detail")


def test_stream_dedup_matches_batch(spark, scratch_dir, sessions_src):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, scratch_dir, sessions_src, schemas.RAW_SESSIONS,
                      lambda s: jobs.start_dedup_sessions(s, out, ckpt))
    expected = session_ops.dedup_raw_sessions(_batch_sessions(spark, sessions_src))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.RAW_SESSIONS)), rows_of_spark(expected), "dedup")


def test_stream_channel_mart_matches_batch(spark, scratch_dir, sessions_src):
    out, log, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "log", "ckpt"))
    _run_in_two_parts(spark, scratch_dir, sessions_src, schemas.RAW_SESSIONS,
                      lambda s: jobs.start_channel_mart(s, out, log, ckpt))
    batch = marts.channel_mart(detail_ops.mart_input(detail_ops.customer_detail(_batch_sessions(spark, sessions_src))))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.CHANNEL_MART)), rows_of_spark(batch), "mart")


def test_stream_hourly_counts_match_batch(spark, scratch_dir, sessions_src):
    out, log, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "log", "ckpt"))
    _run_in_two_parts(spark, scratch_dir, sessions_src, schemas.RAW_SESSIONS,
                      lambda s: jobs.start_hourly_stage_counts(s, out, log, ckpt))
    got = read_table(spark, out, jobs.HOURLY_OUT).select("hour_start", "release_status", "rows", "devices")
    batch = session_ops.hourly_stage_counts(_batch_sessions(spark, sessions_src))
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch.select(*got.columns)), "hourly")


def test_stream_session_progress_matches_batch(spark, scratch_dir, sessions_src):
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, scratch_dir, sessions_src, schemas.RAW_SESSIONS,
                      lambda s: jobs.start_session_progress(s, log, ckpt))
    got = jobs.read_session_progress(spark, log)
    paths = session_ops.session_stage_paths(_batch_sessions(spark, sessions_src)).where("deepest_stage IS NOT NULL")
    raw = _batch_sessions(spark, sessions_src)
    expected = (
        paths.join(raw.withColumnRenamed("release_status", "deepest_stage"), ["release_session", "deepest_stage"])
        .groupBy("release_session", "deepest_stage")
        .agg({"ct": "min"})
        .withColumnRenamed("min(ct)", "reached_at")
    )
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*got.columns)), "progress")


def test_stream_scores_match_batch(spark, scratch_dir, actions_src):
    out, log, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "log", "ckpt"))
    _run_in_two_parts(spark, scratch_dir, actions_src, schemas.USER_ACTIONS,
                      lambda s: jobs.start_user_scores(s, out, log, ckpt))
    actions = spark.read.schema(schemas.USER_ACTIONS).parquet(actions_src)
    batch = engagement.user_scores(engagement.scored_actions(actions))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.USER_SCORES)), rows_of_spark(batch), "scores")


def test_stream_scored_actions_match_batch(spark, scratch_dir, actions_src):
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_parts(spark, scratch_dir, actions_src, schemas.USER_ACTIONS,
                      lambda s: jobs.start_scored_actions(s, out, ckpt))
    actions = spark.read.schema(schemas.USER_ACTIONS).parquet(actions_src)
    expected = engagement.scored_actions(actions)
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.SCORED_ACTIONS)), rows_of_spark(expected), "scored")


def test_replayed_batch_counts_once(spark, scratch_dir, actions_src):
    from admart.streaming.partial_log import PartialAggregateLog

    out, log = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "log")
    handler = PartialAggregateLog(
        log, out, "bdp_day", jobs._score_partial, jobs._score_combine, jobs._score_finish, jobs.SCORE_GRAIN
    )
    actions = spark.read.schema(schemas.USER_ACTIONS).parquet(actions_src)
    first, second = actions.randomSplit([0.5, 0.5], seed=3)
    first, second = first.cache(), second.cache()
    # A restart replays only the latest batch that did not commit.
    handler(first, 0)
    handler(first, 0)
    handler(second, 1)
    handler(second, 1)
    batch = engagement.user_scores(engagement.scored_actions(first.unionByName(second)))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.USER_SCORES)), rows_of_spark(batch), "replay")


def test_versions_are_merged_after_a_while(spark, scratch_dir, monkeypatch):
    from admart.streaming import partial_log

    monkeypatch.setattr(partial_log, "MERGE_AFTER", 2)
    out, log = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "log")
    handler = partial_log.PartialAggregateLog(
        log, out, "bdp_day", jobs._score_partial, jobs._score_combine, jobs._score_finish, jobs.SCORE_GRAIN
    )
    for i in range(6):
        batch = spark.createDataFrame([(f"u{i}", "01", "20260601"), ("u", "02", "20260601")], schemas.USER_ACTIONS)
        for _ in range(2):
            handler(batch, i)
    state = read_table(spark, log, handler.state_schema).groupBy("version", "merged").count().collect()
    assert sorted(map(tuple, state)) == [(0, False, 2), (1, False, 2), (2, True, 4), (3, False, 2), (4, True, 6), (5, False, 2)]
    expected = [(f"u{i}", 1, "20260601") for i in range(6)] + [("u", 12, "20260601")]
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.USER_SCORES)), expected, "merged")


def test_streams_without_qualifying_rows_give_empty_tables(spark, scratch_dir):
    from admart.plans import queries

    spark.createDataFrame([], schemas.RAW_SESSIONS).write.parquet(os.path.join(scratch_dir, "release_sessions.parquet"))
    spark.createDataFrame([], schemas.USER_ACTIONS).write.parquet(os.path.join(scratch_dir, "user_actions.parquet"))
    for query in (queries.stream_channel_mart, queries.stream_hourly_stage_counts, queries.stream_user_scores,
                  queries.action_snapshot_overwrite, queries.user_score_forecast):
        assert query(spark, scratch_dir).collect() == []
