"""Send each recipient's message once, deduplicating against the delivery ledger.

Outcomes are journaled after every batch and then appended to the ledger. A call is repeated only
if its task dies between the call and the journal write. Delivery is therefore at-least-once, and
duplicates always have the same idempotency key.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark import AccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from porchlight.delivery.dispatch import deliver_batches, read_journal_outcomes
from porchlight.delivery.journal import OUTCOMES, Journal
from porchlight.delivery.settings import Sender
from porchlight.delivery.waves import send_in_waves
from porchlight.delivery.worker import Assignment, TaskReport
from porchlight.frames import collect_distinct_dates, create_empty_df
from porchlight.functions.aggregates import total
from porchlight.functions.responses import CIRCUIT_OPEN, SENT
from porchlight.operators.batch_log import delivery_totals, elapsed_seconds
from porchlight.operators.batching import (
    RECIPIENT_KEY,
    Batches,
    assign_batches,
    exclude_already_sent,
)
from porchlight.sources import files
from porchlight.sources.campaign import Campaign
from porchlight.sources.ledger import (
    LEDGER,
    append_delivery_ledger,
    ledger_batches,
    to_ledger_rows,
)
from porchlight.sources.tables import append_to, date_partitioned_writer

_LABELS = "labels"
_RECOVERED = "recovered"


@dataclass(frozen=True)
class Delivery:
    """The result of a send, read from storage so that evaluating it never resends messages.

    Attributes:
        ledger: The ledger rows added by this send.
        already_sent: Run date and ID of recipients skipped because their message was already sent.
    """

    ledger: DataFrame
    already_sent: DataFrame

    @classmethod
    def none(cls, spark: SparkSession) -> "Delivery":
        """Return an empty result for a run that sent nothing."""
        empty_df = create_empty_df(spark, LEDGER)
        return cls(empty_df, empty_df.select(*RECIPIENT_KEY))

    @property
    def batches(self) -> DataFrame:
        """One ledger row per batch."""
        return ledger_batches(self.ledger)

    def held_back(self) -> int:
        """Count the recipients blocked by an open circuit breaker."""
        return self.ledger.filter(col("outcome") == CIRCUIT_OPEN).count()

    def totals(self, *, per_day: bool = False) -> DataFrame:
        """Aggregate delivery metrics for the run log. Blocked recipients count as failed."""
        already_sent_df = self.already_sent.select(
            "run_date", lit(True).alias("left_out")
        )
        return delivery_totals(
            self.batches.unionByName(already_sent_df, allowMissingColumns=True),
            ["run_date"] if per_day else [],
            calls=total("calls"),
            rate_limit_hits=total("rate_limit_hits"),
            already_sent=count("left_out"),
            elapsed_seconds=elapsed_seconds(),
        )


def send_once(
    recipients: DataFrame,
    campaign: Campaign,
    sender: Sender,
    run_id: str,
    *,
    days: Sequence[date] | None = None,
    order_by: Sequence[Column | str] = tuple(RECIPIENT_KEY),
    per_day: bool = False,
    sent_elsewhere: DataFrame | None = None,
) -> Delivery:
    """Send to distinct ``recipients`` not yet messaged for their run date and record the outcomes.

    Args:
        days: The recipients' run dates, if known, used to prune ledger partitions.
        order_by: The send order.
        per_day: Whether to batch each run date separately, numbering its batches from 0.
        sent_elsewhere: ``run_date`` and ``renter_id`` of sent messages missing from the ledger.
    """
    recover_ledger(campaign)
    sent_df = (
        campaign.read_ledger(days).filter(col("outcome") == SENT).select(*RECIPIENT_KEY)
    )
    if sent_elsewhere is not None:
        sent_df = sent_df.union(sent_elsewhere.select(*RECIPIENT_KEY))
    pending_df = exclude_already_sent(recipients, sent_df)
    batches = assign_batches(pending_df, sender.batch_size, order_by, per_day=per_day)
    send_id = send_and_record(batches, campaign, sender, run_id)
    return Delivery(
        ledger=campaign.read_ledger(days).filter(col("send_id") == send_id),
        already_sent=recipients.select(*RECIPIENT_KEY).join(
            sent_df.distinct(), RECIPIENT_KEY, "left_semi"
        ),
    )


def send_and_record(
    batches: Batches, campaign: Campaign, sender: Sender, run_id: str
) -> str:
    """Send all ``batches`` without checking the ledger and return the new rows' ``send_id``."""
    send_id = uuid.uuid4().hex
    labels = {"campaign_id": campaign.campaign_id, "run_id": run_id, "send_id": send_id}

    def run_send_job(
        job_batches: Batches, assignment: Assignment
    ) -> dict[int, TaskReport]:
        reports = campaign.spark.sparkContext.accumulator(
            {}, _PerTaskAccumulatorParam()
        )
        with files.working_folder(campaign.spark, campaign.journal_path) as journal_dir:
            job_assignment = replace(assignment, journal=Journal.at(journal_dir))
            job_assignment.journal.write(_LABELS, labels)
            outcomes_df = deliver_batches(
                job_batches,
                job_assignment,
                lambda task_id, report: reports.add({task_id: report}),
            )
            append_delivery_ledger(outcomes_df, campaign.ledger_path, **labels)
        return reports.value

    try:
        send_in_waves(batches, campaign.campaign_id, sender, run_send_job)
    except Exception:
        # If recovery also fails, the next run retries it; the original error is the one to raise.
        with suppress(Exception):
            recover_ledger(campaign, for_good=False)
        raise
    return send_id


def recover_ledger(campaign: Campaign, *, for_good: bool = True) -> None:
    """Replay the journals of interrupted sends, appending any outcomes missing from the ledger.

    If ``for_good`` is false, the journals are not marked as recovered and are replayed again next
    time, because tasks that are shutting down may still write to them.
    """
    spark = campaign.spark
    for name in files.list_names(spark, campaign.journal_path):
        journal_dir = f"{campaign.journal_path}/{name}"
        entry_names = files.list_names(spark, journal_dir)
        if _RECOVERED in entry_names or OUTCOMES not in entry_names:
            continue
        labels = json.loads(files.read_text(spark, f"{journal_dir}/{_LABELS}"))
        journal_df = to_ledger_rows(read_journal_outcomes(spark, journal_dir), **labels)
        ledger_df = campaign.read_ledger(collect_distinct_dates(journal_df))
        missing_df = journal_df.join(
            ledger_df, ["send_id", *RECIPIENT_KEY], "left_anti"
        ).select(*LEDGER.names)
        append_to(date_partitioned_writer(missing_df, "run_date"), campaign.ledger_path)
        if for_good:
            files.touch(spark, f"{journal_dir}/{_RECOVERED}")


class _PerTaskAccumulatorParam(AccumulatorParam):
    """Accumulates one value per task so that retried tasks are not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, updates: dict) -> dict:
        acc.update(updates)
        return acc
