"""Command-line interface for scheduled and manual runs."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, datetime
from pkgutil import resolve_name

from porchlight import schemas
from porchlight.delivery.settings import BreakerPolicy, Sender
from porchlight.delivery.waves import SendStopped
from porchlight.jobs.backlog import queue_failed_recipients
from porchlight.jobs.campaign import (
    DailyRun,
    new_run_id,
    run_campaign,
    run_scored_campaign,
)
from porchlight.jobs.loads import load_feeds
from porchlight.jobs.reports import refresh_search_counts
from porchlight.jobs.snapshots import backfill_snapshots
from porchlight.operators.scores import MIN_COVERAGE
from porchlight.operators.validation import AudienceRejected, require_passing_day
from porchlight.plans.catalog import PLANS
from porchlight.session import build_session
from porchlight.sources.campaign import Campaign
from porchlight.sources.events import convert_events, read_events
from porchlight.sources.snapshots import read_snapshot_range
from porchlight.sources.tables import Tables, check_schema, scan_table
from porchlight.sources.text_files import read_export_files
from porchlight.streaming import gauges, ingest, watchdog
from porchlight.streaming.runner import read_stream

# Exit codes. A blocked run needs manual intervention; a stopped send only needs a restart.
BLOCKED = 3
EXIT_STOPPED = 4

# Streaming jobs that depend only on their input stream, each with its input schema.
_STREAMING_JOBS = {
    "events": (ingest.ingest_events, schemas.ACTIVITY),
    "scores": (gauges.track_scores, schemas.SCORES),
    "deliveries": (gauges.track_deliveries, schemas.SEND_BATCHES),
    "alerts": (gauges.track_alerts, schemas.METRIC_POINTS),
    "watchdog": (watchdog.watch_for_dead_runs, schemas.METRIC_POINTS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except AudienceRejected as error:
        print(f"Blocked. {error}", file=sys.stderr)
        return BLOCKED
    except SendStopped as error:
        print(f"Stopped. {error}", file=sys.stderr)
        return EXIT_STOPPED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="porchlight")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler, fail=sub.error)
        return sub

    data_opts = {
        "required": True,
        "metavar": "DIR",
        "help": "folder of the input tables",
    }
    time_opts = {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "ISO 8601; UTC by default",
    }
    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    hook_opts = {"type": _import_object, "metavar": "MODULE:NAME"}

    load = add_command("load", _load)
    load.add_argument(
        "--exports", required=True, metavar="DIR", help="holds a folder per feed"
    )
    load.add_argument("--data", **data_opts)

    convert = add_command("convert", _convert)
    convert.add_argument(
        "--activity", required=True, metavar="PATH", help="an undated table"
    )
    convert.add_argument("--data", **data_opts)

    count = add_command("count", _count)
    count.add_argument("--data", **data_opts)
    count.add_argument("--run-ts", required=True, **time_opts)

    run = add_command("run", _run)
    requeue = add_command("requeue", _requeue)
    for sub in (run, requeue):
        sub.add_argument("--campaign", required=True)
        sub.add_argument("--run-ts", required=True, **time_opts)
        sub.add_argument("--data", **data_opts)
        sub.add_argument(
            "--store", required=True, metavar="DIR", help="the campaign's own folder"
        )
    run.add_argument(
        "--client", required=True, help="makes a provider client", **hook_opts
    )
    run.add_argument(
        "--notify", default=print, help="is handed the summary as JSON", **hook_opts
    )
    run.add_argument("--run-id", help="the scheduler's name for this run")
    run.add_argument(
        "--scored", action="store_true", help="use model scores, best bucket first"
    )
    run.add_argument(
        "--min-coverage", type=float, default=MIN_COVERAGE, help="with --scored"
    )
    run.add_argument("--concurrency", type=int, help="most batches under way at once")
    run.add_argument(
        "--calls-per-second", type=float, help="limit for all tasks together"
    )
    run.add_argument("--wave-size", type=int, help="batches per append to the ledger")
    run.add_argument(
        "--breaker", choices=["lane", "shared"], help="use a circuit breaker"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--data", **data_opts)
    backfill.add_argument("--snapshots", required=True, metavar="DIR")
    backfill.add_argument("--first", required=True, **date_opts)
    backfill.add_argument("--last", required=True, **date_opts)

    check = add_command("check", _check)
    check.add_argument("--snapshots", required=True, metavar="DIR")
    check.add_argument("--run-date", required=True, **date_opts)

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, metavar="DIR", help="where Parquet files arrive"
    )
    stream.add_argument(
        "--store", required=True, metavar="DIR", help="the job's own folder"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--data", metavar="DIR", help="for events: append to these input tables"
    )

    add_command("plans", _list_plans)

    plan = add_command("plan", _run_plan)
    plan.add_argument("name", choices=PLANS, metavar="NAME")
    plan.add_argument("--data", **data_opts)
    plan.add_argument("--run-ts", **time_opts)
    plan.add_argument("--run-date", **date_opts)
    plan.add_argument(
        "--out-dir", metavar="DIR", help="where the plan keeps what it stores"
    )
    plan.add_argument(
        "--save", metavar="DIR", help="write the result to this new Parquet folder"
    )
    return parser


def _import_object(name: str) -> object:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load(args: argparse.Namespace) -> None:
    """Load CSV exports of profiles, activity and suppressions into the input tables."""
    spark = build_session()
    load_feeds(read_export_files(spark, args.exports), Tables(spark, args.data))


def _convert(args: argparse.Namespace) -> None:
    """Copy an activity table into the date-partitioned table used by batch and streaming loads."""
    spark = build_session()
    check_schema(spark, args.activity, schemas.ACTIVITY)
    source_df = scan_table(spark, args.activity, schemas.ACTIVITY)
    convert_events(source_df, Tables(spark, args.data).path("renter_activity"))


def _count(args: argparse.Namespace) -> None:
    """Incrementally update the stored search counts with newly arrived events."""
    spark = build_session()
    activity_df = read_events(spark, Tables(spark, args.data).path("renter_activity"))
    refresh_search_counts(activity_df, f"{args.data}/search_counts", args.run_ts)


def _run(args: argparse.Namespace) -> None:
    """Run one campaign day: select, store, check, deliver and log."""
    spark = build_session()
    sender = Sender(
        args.client,
        concurrency=args.concurrency,
        calls_per_second=args.calls_per_second,
        wave_size=args.wave_size,
        breaker=(
            BreakerPolicy(shared=args.breaker == "shared") if args.breaker else None
        ),
    )
    run = DailyRun(
        Tables(spark, args.data),
        Campaign(spark, args.campaign, args.store),
        args.run_ts,
        sender,
        run_id=args.run_id or new_run_id(),
        notify=args.notify,
    )
    result = (
        run_scored_campaign(run, args.min_coverage)
        if args.scored
        else run_campaign(run)
    )
    if result.reason:
        raise AudienceRejected(result.reason)
    if blocked_count := result.delivery.held_back():
        raise SendStopped(f"The circuit breaker held back {blocked_count} recipients.")


def _requeue(args: argparse.Namespace) -> None:
    """Rebuild the retry queue from the full ledger, keeping only currently eligible renters."""
    spark = build_session()
    tables = Tables(spark, args.data)
    campaign = Campaign(spark, args.campaign, args.store)
    queue_df = queue_failed_recipients(
        tables, campaign, campaign.read_batch_log(), args.run_ts
    )
    print(f"{queue_df.count()} queued")


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the snapshots for a date range."""
    backfill_snapshots(
        Tables(build_session(), args.data), args.snapshots, args.first, args.last
    )


def _check(args: argparse.Namespace) -> None:
    """Fail unless the run date's snapshot passes the size check."""
    snapshots_df = read_snapshot_range(build_session(), args.snapshots, args.run_date)
    result = require_passing_day(snapshots_df, args.run_date)
    print(f"{result.status}: total_today={result.total_today}")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job, by default until all available data is processed."""
    job, schema = _STREAMING_JOBS[args.name]
    if args.data and args.name != "events":
        args.fail(f"{args.name} takes no --data")
    spark = build_session()
    target = (
        {"table_path": Tables(spark, args.data).path("renter_activity")}
        if args.data
        else {}
    )
    stream_df = read_stream(spark, args.inbox, schema, args.files_per_batch)
    job(stream_df, args.store, args.every, **target).awaitTermination()


def _list_plans(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in sorted(PLANS.items()):
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(args: argparse.Namespace) -> None:
    """Run a built-in plan and show its first rows or save the full result."""
    plan = PLANS[args.name]
    cli_values = {name: vars(args)[name] for name in ("run_ts", "run_date", "out_dir")}
    options = {name: value for name, value in cli_values.items() if value is not None}
    for name in options.keys() - inspect.signature(plan).parameters.keys():
        args.fail(f"{args.name} takes no --{name.replace('_', '-')}")
    result_df = plan(build_session(), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
