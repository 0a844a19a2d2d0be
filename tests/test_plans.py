"""Physical plans: filters reach the scan, partitions are pruned, nothing runs in Python."""

from __future__ import annotations

import os

import pytest

from admart import schemas
from admart.plans import queries
from admart.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Queries whose plans must stay on the JVM (model training aside).
PLAIN_QUERIES = [
    "stage_funnel",
    "session_quality_report",
    "channel_cube_subtotals",
    "rolling_7day_devices",
    "user_score_rank",
    "heavy_devices_daily",
    "registration_rate_by_band",
    "sql_age_band",
    "requested_runs",
    "exts_field_coverage",
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_in_plan(spark, sf0001, capsys, name):
    text = plan_text(getattr(queries, name)(spark, sf0001), capsys)
    assert not any(node in text for node in PYTHON_NODES), text


def test_stage_filter_pushed_into_scan(spark, sf0001, capsys):
    from admart.operators import detail

    text = plan_text(detail.customer_detail(tables.sessions(spark, sf0001)), capsys)
    assert "EqualTo(release_status,01)" in text


def test_narrow_report_reads_narrow_schema(spark, sf0001, capsys):
    text = plan_text(queries.day_key_shift(spark, sf0001), capsys)
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("exts" not in line for line in read), read
