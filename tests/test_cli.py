"""The command line runs jobs and named queries."""

from __future__ import annotations

import os

import pytest

from admart import schemas
from admart.__main__ import main
from admart.sources.sinks import read_table


def test_stream_command_processes_available_files(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "mart")
    args = ["stream", "channel-mart", "--source", os.path.join(odd, "release_sessions.parquet"), "--out", out,
            "--state", os.path.join(scratch_dir, "state"), "--checkpoint", os.path.join(scratch_dir, "ckpt")]
    assert main(args) == 0
    from admart.operators import detail as detail_ops
    from admart.operators import marts
    from admart.sources import tables
    from tests.helpers import assert_same_rows, rows_of_spark

    batch = marts.channel_mart(detail_ops.mart_input(detail_ops.customer_detail(tables.sessions(spark, odd))))
    assert_same_rows(rows_of_spark(read_table(spark, out, schemas.CHANNEL_MART)), rows_of_spark(batch), "stream")
