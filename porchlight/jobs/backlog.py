"""Jobs that deliver stored snapshots: single days, backfills and retries of undelivered rows.

Snapshots are sent as is. To honour opt-outs received after they were built, pass them through
:func:`porchlight.operators.audience.exclude_suppressed` first.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from porchlight.delivery.sending import Delivery, send_once
from porchlight.delivery.settings import Sender
from porchlight.functions.responses import SENT, is_accepted
from porchlight.operators.audience import DEFAULT_RULES, AudienceRules, select_audience
from porchlight.operators.batch_log import explode_recipients, filter_by_campaign
from porchlight.operators.batching import RECIPIENT_KEY, deduplicate_recipients
from porchlight.operators.joins import join_lookup
from porchlight.operators.retries import select_failed_recipients
from porchlight.operators.validation import (
    DEFAULT_GATE_RULES,
    GateRules,
    daily_totals,
    validate_days,
)
from porchlight.scratch import materialize
from porchlight.sources.campaign import Campaign
from porchlight.sources.run_log import append_run_log
from porchlight.sources.tables import Tables, append_new


def deliver_day(
    snapshots: DataFrame,
    campaign: Campaign,
    sender: Sender,
    run_id: str,
    run_date: date,
    batch_log: DataFrame | None = None,
) -> Delivery:
    """Deliver one day's snapshot, skipping recipients who were already messaged for that day.

    Pass another sender's ``batch_log`` to resume a send that it started.
    """
    on_run_date = col("run_date") == run_date
    already_sent = None
    if batch_log is not None:
        accepted_batches = filter_by_campaign(batch_log, campaign.campaign_id).filter(
            on_run_date & is_accepted()
        )
        already_sent = explode_recipients(accepted_batches)
    recipients = deduplicate_recipients(snapshots.filter(on_run_date))
    return send_once(
        recipients,
        campaign,
        sender,
        run_id,
        days=[run_date],
        sent_elsewhere=already_sent,
    )


def deliver_validated_days(
    snapshots: DataFrame,
    campaign: Campaign,
    sender: Sender,
    run_id: str,
    gate_rules: GateRules = DEFAULT_GATE_RULES,
) -> DataFrame:
    """Deliver every stored day that passes size validation, logging each as a separate run.

    Blocked days are recorded with their reasons. Returns one row per day. All days are processed
    in the same Spark jobs, so the job count does not grow with the number of days.
    """
    daily_counts = daily_totals(snapshots)
    validation_results = materialize(
        validate_days(daily_counts, daily_counts, gate_rules).select(
            "run_date",
            col("daily_total").alias("audience_size"),
            col("status").alias("gate_status"),
            col("message").alias("reason"),
        )
    )
    blocked_days = validation_results.filter(isnotnull("reason"))
    append_new(blocked_days, campaign.blocked_days_path, ["run_date", "reason"])

    valid_days = broadcast(validation_results.filter(isnull("reason")))
    recipients = deduplicate_recipients(
        snapshots.join(valid_days, "run_date", "left_semi")
    )
    delivery = send_once(recipients, campaign, sender, run_id, per_day=True)
    run_log = append_run_log(
        delivery.totals(per_day=True).join(valid_days, "run_date"),
        campaign.run_log_path,
        campaign_id=campaign.campaign_id,
        run_id=run_id,
    )
    metric_columns = ["batches", "calls", "total_sent", "total_failed"]
    summary = validation_results.drop("reason").join(
        run_log.select("run_date", *metric_columns), "run_date", "left"
    )
    return summary.fillna(0, metric_columns)


def deliver_backlog(
    snapshots: DataFrame,
    campaign: Campaign,
    sender: Sender,
    run_id: str,
    run_date: date,
) -> Delivery:
    """Deliver all stored days, oldest first, as a single run logged under ``run_date``.

    Failed and blocked batches are persisted for :func:`get_undelivered_rows`.
    """
    delivery = send_once(deduplicate_recipients(snapshots), campaign, sender, run_id)
    campaign.undelivered.replace(delivery.ledger.filter(col("outcome") != SENT))
    append_run_log(
        delivery.totals(),
        campaign.run_log_path,
        campaign_id=campaign.campaign_id,
        run_id=run_id,
        run_date=run_date,
    )
    return delivery


def get_undelivered_rows(snapshots: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the snapshot rows the last :func:`deliver_backlog` did not deliver, for its next run."""
    return join_lookup(
        snapshots, campaign.undelivered.read(), RECIPIENT_KEY, "left_semi"
    )


def queue_failed_recipients(
    tables: Tables,
    campaign: Campaign,
    batch_log: DataFrame,
    run_ts: datetime,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the retry queue with renters whose latest batch failed and who are still eligible.

    ``batch_log`` can be the campaign's own log, another sender's log or the union of both.
    """
    audience = select_audience(*tables.audience_inputs(), run_ts, rules)
    campaign_batches = filter_by_campaign(batch_log, campaign.campaign_id)
    campaign.retry_queue.replace(select_failed_recipients(campaign_batches, audience))
    return campaign.retry_queue.read()


def get_retry_queue_rows(snapshots: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the snapshot rows for renters in the retry queue, as input to :func:`deliver_day`."""
    return join_lookup(snapshots, campaign.retry_queue.read(), "renter_id", "left_semi")
