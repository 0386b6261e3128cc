"""The daily campaign pipeline: select the audience, snapshot, validate, deliver and log.

A day can be rerun any number of times. Each run overwrites the day's snapshot and sends only to
recipients not marked as sent in the ledger. Undelivered recipients go to the retry queue and are
prioritized in the next run.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
)

from porchlight.delivery.sending import Delivery, send_once
from porchlight.delivery.settings import Sender
from porchlight.delivery.waves import SendStopped
from porchlight.frames import conform_to_schema, create_single_row_df
from porchlight.functions.responses import SENT, summary_json
from porchlight.functions.scores import BUCKETS
from porchlight.functions.times import as_utc, to_utc_date, within_lookback
from porchlight.jobs.snapshots import snapshot_audience, snapshot_scored_audience
from porchlight.operators.audience import DEFAULT_RULES, AudienceRules
from porchlight.operators.batching import deduplicate_recipients
from porchlight.operators.metrics import (
    RUN_COMPLETED,
    RUN_DURATION,
    build_tagged_metrics,
)
from porchlight.operators.retries import update_retry_queue
from porchlight.operators.scores import MIN_COVERAGE, fresh_scores, score_coverage
from porchlight.operators.validation import (
    DEFAULT_GATE_RULES,
    GateRules,
    ValidationResult,
    validate_day,
)
from porchlight.schemas import METRIC_POINTS
from porchlight.sources.campaign import Campaign
from porchlight.sources.run_log import append_run_log
from porchlight.sources.snapshots import read_snapshot_range
from porchlight.sources.tables import AUDIENCE_INPUTS, Tables, append_to

LOW_COVERAGE = "LOW_COVERAGE"


def new_run_id() -> str:
    """Generate a run ID for use when the scheduler does not provide one."""
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class DailyRun:
    """Inputs and configuration for one daily campaign run.

    Attributes:
        run_ts: The run's logical timestamp. Rules never read the wall clock.
        history: Baseline snapshots for size validation. Defaults to the campaign's own.
        notify: Callback that receives the JSON summary once it is logged, even for blocked days.
    """

    tables: Tables
    campaign: Campaign
    run_ts: datetime
    sender: Sender
    run_id: str = field(default_factory=new_run_id)
    rules: AudienceRules = DEFAULT_RULES
    gate: GateRules = DEFAULT_GATE_RULES
    history: DataFrame | None = None
    notify: Callable[[str], object] | None = None

    @property
    def run_date(self) -> date:
        """The UTC date of the run."""
        return to_utc_date(self.run_ts)


@dataclass(frozen=True)
class RunResult:
    """The result of a run. ``summary`` is its run log row; ``reason`` explains a blocked day."""

    snapshot: DataFrame
    gate_status: str
    reason: str | None
    delivery: Delivery
    summary: DataFrame
    coverage: float | None = None


class NothingDelivered(SendStopped):
    """Raised when every batch fails, after logging ``result`` and queuing recipients for retry."""

    def __init__(self, result: RunResult):
        blocked_count = result.delivery.held_back()
        detail = (
            f" The circuit breaker held back {blocked_count} recipients."
            if blocked_count
            else ""
        )
        super().__init__(f"Every batch failed.{detail}")
        self.result = result


def run_campaign(run: DailyRun) -> RunResult:
    """Run the daily campaign. Nothing is sent unless the audience passes size validation.

    Raises :class:`NothingDelivered` at the end if every batch failed, so the scheduler can retry.
    """
    start_time = run.sender.clock.now()
    run.tables.check(*AUDIENCE_INPUTS)
    audience = snapshot_audience(
        run.tables, run.campaign.snapshots_path, run.run_ts, run.rules
    )
    snapshot = audience.withColumn("run_date", lit(run.run_date))

    validation = _check_size(run, snapshot)
    return _report_run(
        run, snapshot, validation, _deliver(run, snapshot, validation), start_time
    )


def run_scored_campaign(run: DailyRun, min_coverage: float = MIN_COVERAGE) -> RunResult:
    """Run the daily campaign with model scores, sending to the highest score bucket first.

    In addition to size validation, at least ``min_coverage`` of renters must have a fresh score.
    """
    start_time = run.sender.clock.now()
    tables = run.tables
    tables.check(*AUDIENCE_INPUTS, "renter_send_scores")
    audience = snapshot_scored_audience(
        tables, run.campaign.snapshots_path, run.run_ts, run.rules
    )
    snapshot = audience.withColumn("run_date", lit(run.run_date))

    validation = _check_size(run, snapshot)
    coverage = _compute_score_coverage(run, snapshot)
    if validation.passed and coverage < min_coverage:
        reason = f"{LOW_COVERAGE}: coverage={coverage:.2f}"
        validation = replace(validation, status=LOW_COVERAGE, message=reason)
    bucket_rank = array_position(lit(list(BUCKETS)), col("score_bucket"))
    delivery = _deliver(run, snapshot, validation, bucket_rank)
    return _report_run(run, snapshot, validation, delivery, start_time, coverage)


def _check_size(run: DailyRun, snapshot: DataFrame) -> ValidationResult:
    history = run.history
    spark = run.campaign.spark
    path = run.campaign.snapshots_path
    if history is None:
        history = read_snapshot_range(spark, path, run.run_date, run.gate.history_days)
    baseline = history.select("run_date").filter(col("run_date") < run.run_date)
    return validate_day(
        baseline.union(snapshot.select("run_date")), run.run_date, run.gate
    )


def _compute_score_coverage(run: DailyRun, snapshot: DataFrame) -> float | None:
    """Return the fraction of renters with a fresh score, or None if the snapshot has no renters."""
    scores = run.tables["renter_send_scores"]
    recent_scores = scores.filter(within_lookback(col("scored_at"), run.run_ts, 1))
    coverage_row = score_coverage(
        snapshot, fresh_scores(recent_scores, as_utc(run.run_ts).time())
    ).first()
    return coverage_row.coverage if coverage_row else None


def _deliver(
    run: DailyRun, snapshot: DataFrame, validation: ValidationResult, *priority: Column
) -> Delivery:
    """Deliver the snapshot if validation passed, sending retries first within each ``priority``.

    Without this ordering, a provider that often fails late in a send would always miss the same
    renters.
    """
    campaign = run.campaign
    if not validation.passed:
        return Delivery.none(campaign.spark)
    retry_queue = campaign.retry_queue.read()
    run_dates = [run.run_date]
    pending_retries = retry_queue.select("renter_id", "failures")
    recipients = deduplicate_recipients(snapshot).join(
        pending_retries, "renter_id", "left"
    )
    sort_keys = [*priority, isnull("failures"), "renter_id"]
    delivery = send_once(
        recipients, campaign, run.sender, run.run_id, days=run_dates, order_by=sort_keys
    )
    campaign.retry_queue.replace(
        update_retry_queue(retry_queue, campaign.read_ledger(run_dates))
    )
    return delivery


def _report_run(
    run: DailyRun,
    snapshot: DataFrame,
    validation: ValidationResult,
    delivery: Delivery,
    start_time: float,
    coverage: float | None = None,
) -> RunResult:
    """Log the run, emit its metrics and send the summary notification."""
    summary = append_run_log(
        delivery.totals(),
        run.campaign.run_log_path,
        campaign_id=run.campaign.campaign_id,
        run_id=run.run_id,
        run_date=run.run_date,
        audience_size=validation.total_today,
        gate_status=validation.status,
        ratio=validation.ratio,
        z_score=validation.z_score,
    )
    all_failed = (col("batches") > 0) & (col("total_sent") == 0)
    payload, has_failed = summary.select(
        summary_json(*summary.columns), all_failed
    ).first()
    now = run.sender.clock.now()
    # Blocked or failed days emit no heartbeat, so monitoring can detect a stalled campaign.
    heartbeat = {RUN_COMPLETED: lit(1)} if validation.passed and not has_failed else {}
    metrics = build_tagged_metrics(
        summary, {RUN_DURATION: lit(now - start_time), **heartbeat}
    )
    metric_points = conform_to_schema(
        metrics, METRIC_POINTS, ts=datetime.fromtimestamp(now, UTC)
    )
    append_to(metric_points.write, run.campaign.metrics_path)
    if run.notify:
        run.notify(payload)
    result = RunResult(
        snapshot, validation.status, validation.message, delivery, summary, coverage
    )
    if has_failed:
        raise NothingDelivered(result)
    return result


def totals_by_bucket(result: RunResult) -> DataFrame:
    """Return recipient, sent and failed counts for each score bucket of a scored run."""
    renters = result.snapshot.select("renter_id", "score_bucket").distinct()
    outcomes = result.delivery.ledger.select("renter_id", "outcome")
    buckets = explode(lit(list(BUCKETS))).alias("score_bucket")
    return (
        renters.join(outcomes, "renter_id", "left")
        .unionByName(
            create_single_row_df(renters.sparkSession).select(buckets),
            allowMissingColumns=True,
        )
        .groupBy("score_bucket")
        .agg(
            count("renter_id").alias("recipients"),
            count_if(col("outcome") == SENT).alias("total_sent"),
            count_if(col("outcome") != SENT).alias("total_failed"),
            lit(result.coverage).cast("double").alias("coverage"),
            lit(result.gate_status).alias("gate_status"),
        )
    )
