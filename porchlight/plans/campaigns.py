"""Dry runs of the delivery jobs: daily campaign runs, restarts and backlogs."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    count,
    ifnull,
    isnotnull,
    lit,
    size,
    unix_micros,
)

from porchlight.delivery.clocks import FixedIntervalClock
from porchlight.delivery.sandbox import (
    OutageClient,
    make_dry_run_sender,
    make_sandbox_client_factory,
)
from porchlight.delivery.settings import BreakerPolicy, Sender
from porchlight.delivery.waves import SendStopped
from porchlight.functions.responses import SENT
from porchlight.functions.times import (
    DAY,
    EPOCH,
    as_utc,
    to_utc_date,
    instant,
    format_timestamp,
)
from porchlight.jobs import backlog
from porchlight.jobs.campaign import (
    DailyRun,
    NothingDelivered,
    RunResult,
    new_run_id,
    run_campaign,
    run_scored_campaign,
    totals_by_bucket,
)
from porchlight.operators.batch_log import filter_by_campaign
from porchlight.operators.batching import (
    assign_batches,
    deduplicate_recipients,
    build_recipient_payloads,
)
from porchlight.operators.retries import select_failed_recipients
from porchlight.operators.validation import DEFAULT_GATE_RULES
from porchlight.plans.defaults import (
    CAMPAIGN_ID,
    LANE_LENGTH,
    LAST_SNAPSHOT_DATE,
    RUN_TS,
)
from porchlight.scratch import new_scratch_path
from porchlight.sources.campaign import Campaign
from porchlight.sources.payloads import read_payloads, write_payloads
from porchlight.sources.snapshots import import_snapshots, read_snapshot
from porchlight.sources.tables import Tables

_log = logging.getLogger(__name__)


def _create_campaign(spark: SparkSession, out_dir: str | None) -> Campaign:
    return Campaign(spark, CAMPAIGN_ID, out_dir or new_scratch_path(spark, "campaign"))


def _create_sandbox_sender(tables: Tables, run_ts: datetime, **settings: Any) -> Sender:
    return make_dry_run_sender(
        run_ts, make_sandbox_client_factory(tables["provider_replies"]), **settings
    )


def _create_sandbox_run(
    tables: Tables, run_ts: datetime, out_dir: str | None
) -> DailyRun:
    campaign = _create_campaign(tables.spark, out_dir)
    sender = _create_sandbox_sender(tables, run_ts)
    return DailyRun(
        tables,
        campaign,
        run_ts,
        sender,
        history=tables["audience_stage"],
        notify=_log.info,
    )


def _run_allowing_failed_delivery(
    job: Callable[[DailyRun], RunResult], run: DailyRun
) -> RunResult:
    """Return the result of a daily job, logging a warning instead of raising if all batches fail."""
    try:
        return job(run)
    except NothingDelivered as exc:
        _log.warning("%s: %s", run.run_date, exc)
        return exc.result


def _send_backlog(
    tables: Tables, sender: Sender, run_ts: datetime, out_dir: str | None
) -> DataFrame:
    campaign = _create_campaign(tables.spark, out_dir)
    snapshots_df = tables["audience_stage"]
    delivery = backlog.deliver_backlog(
        snapshots_df, campaign, sender, new_run_id(), to_utc_date(run_ts)
    )
    return delivery.batches.withColumnRenamed("size", "recipients")


def daily_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily campaign end to end against the provider sandbox and return its summary."""
    run = _create_sandbox_run(Tables(spark, data_dir), run_ts, out_dir)
    return _run_allowing_failed_delivery(run_campaign, run).summary.select(
        "campaign_id",
        "run_date",
        "audience_size",
        "gate_status",
        "batches",
        "total_sent",
        "total_failed",
        "total_skipped",
        "elapsed_seconds",
    )


def scored_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily campaign with model scores and return delivery totals per score bucket."""
    run = _create_sandbox_run(Tables(spark, data_dir), run_ts, out_dir)
    return totals_by_bucket(_run_allowing_failed_delivery(run_scored_campaign, run))


def carry_over_failed_sends(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    days: int = 3,
    out_dir: str | None = None,
) -> DataFrame:
    """Run consecutive days and return each recipient's daily outcome and carry-over flag.

    The campaign is seeded with the stored snapshots and the failures in the batch log. After
    that, the runs share state only through the campaign directory.
    """
    tables = Tables(spark, data_dir)
    campaign = _create_campaign(spark, out_dir)
    in_history_window = (
        col("run_date") >= to_utc_date(run_ts) - DEFAULT_GATE_RULES.history_days * DAY
    )
    import_snapshots(
        tables["audience_stage"].filter(in_history_window), campaign.snapshots_path
    )
    campaign.retry_queue.replace(
        select_failed_recipients(
            filter_by_campaign(tables["send_batches"], CAMPAIGN_ID)
        )
    )
    client_factory = make_sandbox_client_factory(tables["provider_replies"])

    def run_day(day_ts: datetime) -> DataFrame:
        retry_queue_df = campaign.retry_queue.read().select("renter_id", "failures")
        run = DailyRun(
            tables,
            campaign,
            day_ts,
            make_dry_run_sender(day_ts, client_factory),
            notify=_log.info,
        )
        result = _run_allowing_failed_delivery(run_campaign, run)
        return (
            result.snapshot.select("renter_id")
            .distinct()
            .join(retry_queue_df, "renter_id", "left")
            .join(result.delivery.ledger, "renter_id", "left")
            .select(
                format_timestamp(instant(day_ts), "day_key").alias("day_key"),
                "renter_id",
                isnotnull("failures").alias("carried_over"),
                "batch_no",
                ifnull("outcome", lit("BLOCKED" if result.reason else SENT)).alias(
                    "outcome"
                ),
            )
        )

    return reduce(
        DataFrame.union, [run_day(run_ts + offset * DAY) for offset in range(days)]
    )


def restart_campaign_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Interrupt a run halfway, restart it twice, and report which attempt sent to each renter."""
    campaign = _create_campaign(spark, out_dir)
    sender = make_dry_run_sender(run_ts)
    run = DailyRun(Tables(spark, data_dir), campaign, run_ts, sender)
    interrupted_sender = replace(
        sender, should_stop=lambda batch_no, num_batches: batch_no >= num_batches // 2
    )
    run_ids = ["interrupted", "restarted", "repeated"]
    with suppress(SendStopped):
        run_campaign(replace(run, run_id=run_ids[0], sender=interrupted_sender))
    for run_id in run_ids[1:]:
        run_campaign(replace(run, run_id=run_id))

    attempt_no = array_position(lit(run_ids), col("run_id")).cast("int")
    send_counts_df = (
        campaign.read_ledger([run.run_date])
        .filter(col("outcome") == SENT)
        .groupBy("renter_id")
        .agg(count("*").alias("times_sent"), F.min(attempt_no).alias("sent_by_start"))
    )
    return (
        read_snapshot(spark, campaign.snapshots_path, run.run_date)
        .groupBy("renter_id")
        .agg(count("*").alias("snapshot_rows"))
        .join(send_counts_df, "renter_id", "left")
        .fillna({"times_sent": 0})
    )


def deliver_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Send one daily snapshot to the provider sandbox and return each recipient's outcome."""
    tables = Tables(spark, data_dir)
    campaign = _create_campaign(spark, out_dir)
    sender = _create_sandbox_sender(tables, RUN_TS)
    delivery = backlog.deliver_day(
        tables["audience_stage"], campaign, sender, new_run_id(), run_date
    )
    return delivery.ledger.select(
        "renter_id", "batch_no", "calls", "status_code", "outcome"
    )


def resume_interrupted_send(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted send, skipping recipients already recorded as sent in the batch log."""
    tables = Tables(spark, data_dir)
    delivery = backlog.deliver_day(
        tables["audience_stage"],
        _create_campaign(spark, out_dir),
        make_dry_run_sender(RUN_TS),
        new_run_id(),
        run_date,
        batch_log=tables["send_batches"],
    )
    sent_df = delivery.ledger.select(
        "renter_id", col("outcome").alias("action"), "batch_no"
    )
    skipped_df = delivery.already_sent.select(
        "renter_id", lit("ALREADY_SENT").alias("action")
    )
    return sent_df.unionByName(skipped_df, allowMissingColumns=True)


def gate_and_deliver_days(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Send the daily snapshots that pass the size check, blocking anomalous days entirely."""
    tables = Tables(spark, data_dir)
    campaign = _create_campaign(spark, out_dir)
    sender = _create_sandbox_sender(tables, RUN_TS, lane_length=LANE_LENGTH)
    return backlog.deliver_validated_days(
        tables["audience_stage"], campaign, sender, new_run_id()
    )


def deliver_with_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Send all snapshots with exponential backoff and return call counts and wait times per batch."""
    tables = Tables(spark, data_dir)
    sender = _create_sandbox_sender(tables, run_ts, lane_length=LANE_LENGTH)
    return _send_backlog(tables, sender, run_ts, out_dir).select(
        "batch_no",
        "recipients",
        "calls",
        "rate_limit_hits",
        "status_code",
        "outcome",
        col("base_wait_seconds").cast("long"),
        "waited_seconds",
    )


def deliver_with_breaker(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Send all snapshots in batches 15 seconds apart, with a circuit breaker per 50-batch lane."""
    tables = Tables(spark, data_dir)
    clock = FixedIntervalClock(run_ts, seconds_per_batch=15)
    sender = _create_sandbox_sender(
        tables, run_ts, breaker=BreakerPolicy(), lane_length=50, clock=clock
    )
    return _send_backlog(tables, sender, run_ts, out_dir).select(
        "batch_no", "lane", "recipients", "calls", "status_code", "outcome"
    )


def deliver_within_rate_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    calls_per_second: float = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Send all snapshots in parallel on all cores, with a shared rate limit and circuit breaker.

    Simulates a 30-second provider outage after the tenth call. All lanes pause until a single
    probe batch succeeds, and a second send retries the few batches that failed during the outage.
    Returns each batch with its send number, lane and last call timestamp.
    """
    tables = Tables(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "campaign")
    outage_start = as_utc(run_ts) + timedelta(seconds=10.5 / calls_per_second)
    client = OutageClient(outage_start, outage_start + timedelta(seconds=30))
    sender_settings = {
        "calls_per_second": calls_per_second,
        "breaker": BreakerPolicy(shared=True),
    }
    output_columns = (
        "batch_no",
        "lane",
        "recipients",
        "calls",
        "status_code",
        "outcome",
        "finished_at",
    )

    def run_send(send_no: int, start_ts: datetime) -> DataFrame:
        sender = make_dry_run_sender(start_ts, lambda: client, **sender_settings)
        batches_df = _send_backlog(tables, sender, run_ts, output_dir)
        return batches_df.select(lit(send_no).alias("send_no"), *output_columns)

    first_send_df = run_send(1, run_ts)
    (end_micros,) = first_send_df.agg(
        unix_micros(ifnull(F.max("finished_at"), instant(run_ts)))
    ).first()
    return first_send_df.union(
        run_send(2, max(client.down_until, EPOCH + timedelta(microseconds=end_micros)))
    )


def retry_failed_recipients(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Queue still-eligible renters whose last delivery failed for retry in the next run."""
    tables = Tables(spark, data_dir)
    campaign = _create_campaign(spark, out_dir)
    return backlog.queue_failed_recipients(
        tables, campaign, tables["send_batches"], run_ts
    )


def recipient_batches(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all snapshots as JSON payloads of the provider's batch size and summarize each batch."""
    path = out_dir or new_scratch_path(spark, "payloads")
    recipients_df = deduplicate_recipients(Tables(spark, data_dir)["audience_stage"])
    batches = assign_batches(recipients_df, per_day=True)
    write_payloads(build_recipient_payloads(batches.rows, batches.key), path)
    search_total = aggregate(
        "recipients.search_count", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return read_payloads(spark, path).select(
        "run_date",
        "batch_no",
        size("recipients").alias("recipients"),
        array_join("recipients.renter_id", ",").alias("renter_ids"),
        search_total.alias("search_total"),
    )
