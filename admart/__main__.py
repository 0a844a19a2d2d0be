"""Command line: run a job or a named query.

    spark-submit --py-files admart.zip admart/__main__.py release-backfill \\
        --raw /data/raw --warehouse /data/wh --begin 20260601 --end 20260701
    python -m admart job mart_job --warehouse /data/wh --begin 20260601 --end 20260608
    python -m admart query stage_funnel --raw /data/raw --out /data/reports/stage_funnel
    python -m admart stream channel-mart --source /data/incoming/sessions --out /data/wh/channel_mart \\
        --state /data/state/channel_mart --checkpoint /data/ckpt/channel_mart --every "1 minute"

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are taken from the submit command or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from admart.codes import APP_NAMES


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="admart", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    for name in ("release-backfill", "action-backfill"):
        b = sub.add_parser(name, help="run a job for every day of [begin, end)")
        b.add_argument("--raw", required=True, help="folder holding the raw tables")
        b.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
        b.add_argument("--begin", required=True, help="first day, yyyyMMdd")
        b.add_argument("--end", required=True, help="day after the last, yyyyMMdd")
        if name == "release-backfill":
            b.add_argument("--as-of-year", type=int, default=None, help="year ages are counted from")

    jb = sub.add_parser("job", help="run one job for every day of [begin, end); mart_job and user_score_job read the warehouse")
    jb.add_argument("name", choices=APP_NAMES)
    jb.add_argument("--raw", help="folder holding the raw tables, for detail_job and action_score_job")
    jb.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    jb.add_argument("--begin", required=True, help="first day, yyyyMMdd")
    jb.add_argument("--end", required=True, help="day after the last, yyyyMMdd")
    jb.add_argument("--as-of-year", type=int, default=None, help="year ages are counted from")

    for name, what in (("load-sessions", "raw session files"), ("load-actions", "raw action files")):
        lo = sub.add_parser(name, help=f"land {what} into a day-partitioned raw table")
        lo.add_argument("--source", required=True)
        lo.add_argument("--table", required=True)

    st = sub.add_parser("stream", help="run a streaming job over a folder that receives Parquet files")
    st.add_argument("job", choices=sorted(STREAM_JOBS))
    st.add_argument("--source", required=True, help="folder (or file) of raw sessions or actions")
    st.add_argument("--out", required=True, help="output table folder (the log folder for session-progress)")
    st.add_argument("--state", help="state folder of the counting jobs")
    st.add_argument("--checkpoint", required=True)
    st.add_argument(
        "--every", default=None, help="trigger interval such as '1 minute'; default: process what is there and stop"
    )
    st.add_argument("--max-files-per-trigger", type=int, default=None)

    qp = sub.add_parser("query", help="run a named query and write its result as Parquet")
    qp.add_argument("name")
    qp.add_argument("--raw", required=True)
    qp.add_argument("--out", required=True)
    sub.add_parser("list", help="list the named queries")
    return p


# Streaming jobs: name -> (input table, needs a state folder).
STREAM_JOBS = {
    "customer-detail": ("release_sessions", False),
    "scored-actions": ("user_actions", False),
    "dedup-sessions": ("release_sessions", False),
    "session-progress": ("release_sessions", False),
    "channel-mart": ("release_sessions", True),
    "hourly-stage-counts": ("release_sessions", True),
    "user-scores": ("user_actions", True),
}


def run_stream(spark: SparkSession, args) -> None:
    from admart import schemas
    from admart.streaming import jobs
    from admart.streaming.sources import read_stream

    table, needs_state = STREAM_JOBS[args.job]
    if needs_state and not args.state:
        raise SystemExit(f"{args.job} needs --state")
    schema = schemas.RAW_SESSIONS if table == "release_sessions" else schemas.USER_ACTIONS
    stream = read_stream(spark, args.source, schema, args.max_files_per_trigger)
    when = {"available_now": args.every is None, "processing_time": args.every}
    starters = {
        "customer-detail": lambda: jobs.start_customer_detail(stream, args.out, args.checkpoint, **when),
        "scored-actions": lambda: jobs.start_scored_actions(stream, args.out, args.checkpoint, **when),
        "dedup-sessions": lambda: jobs.start_dedup_sessions(stream, args.out, args.checkpoint, **when),
        "session-progress": lambda: jobs.start_session_progress(stream, args.out, args.checkpoint, **when),
        "channel-mart": lambda: jobs.start_channel_mart(stream, args.out, args.state, args.checkpoint, **when),
        "hourly-stage-counts": lambda: jobs.start_hourly_stage_counts(
            stream, args.out, args.state, args.checkpoint, **when
        ),
        "user-scores": lambda: jobs.start_user_scores(stream, args.out, args.state, args.checkpoint, **when),
    }
    starters[args.job]().awaitTermination()


def run_job(spark: SparkSession, args) -> list[str]:
    """Run one job over the given days; returns the days written."""
    from admart.plans import action_jobs, release_jobs
    from admart.sources import tables

    days = (args.begin, args.end)
    if args.name == "mart_job":
        return release_jobs.mart_job(spark, args.warehouse, *days)
    if args.name == "user_score_job":
        return action_jobs.user_score_job(spark, args.warehouse, *days)
    if not args.raw:
        raise SystemExit(f"{args.name} needs --raw")
    if args.name == "detail_job":
        return release_jobs.detail_job(tables.sessions(spark, args.raw), args.warehouse, *days, args.as_of_year)
    return action_jobs.action_score_job(tables.actions(spark, args.raw), args.warehouse, *days)


def named_queries() -> dict:
    from admart.plans import queries

    return {
        n: f
        for n, f in inspect.getmembers(queries, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == queries.__name__
        and [p.name for p in inspect.signature(f).parameters.values() if p.default is p.empty] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return 0
    spark = SparkSession.builder.appName(f"admart {args.command}").getOrCreate()
    from admart.plans import action_jobs, raw_layer, release_jobs
    from admart.sources import tables

    if args.command == "job":
        print("\n".join(run_job(spark, args)))
        return 0
    if args.command == "release-backfill":
        out = release_jobs.release_backfill(
            spark, tables.sessions(spark, args.raw), args.warehouse, args.begin, args.end, args.as_of_year
        )
    elif args.command == "action-backfill":
        out = action_jobs.action_backfill(spark, tables.actions(spark, args.raw), args.warehouse, args.begin, args.end)
    elif args.command == "load-sessions":
        out = raw_layer.load_raw_sessions(spark, args.source, args.table).groupBy("bdp_day").count()
    elif args.command == "load-actions":
        out = raw_layer.load_raw_actions(spark, args.source, args.table).groupBy("bdp_day").count()
    elif args.command == "stream":
        run_stream(spark, args)
        return 0
    else:
        fn = named_queries().get(args.name)
        if fn is None:
            print(f"unknown query {args.name!r}; see 'admart list'", file=sys.stderr)
            return 2
        fn(spark, args.raw).write.mode("overwrite").parquet(args.out)
        return 0
    for row in out.orderBy(*out.columns[:2]).collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
