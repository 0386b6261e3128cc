"""Identify recipients with failed deliveries and maintain the retry queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    struct,
    zeroifnull,
)

from porchlight.functions.responses import is_accepted
from porchlight.operators.audience import renter_ids
from porchlight.operators.batch_log import explode_recipients
from porchlight.operators.joins import join_lookup
from porchlight.scratch import materialize
from porchlight.sources.ledger import ledger_batch_id


def select_failed_recipients(
    send_batches: DataFrame, audience: DataFrame | None = None
) -> DataFrame:
    """Return the renters whose latest batch failed, with their consecutive failure counts.

    If ``audience`` is provided, only its members are returned.
    """
    attempt = struct("finished_at", "batch_id", "status_code")
    recipients = explode_recipients(send_batches)
    failed_sends = recipients.filter(~is_accepted())
    if audience is not None:
        failed_sends = join_lookup(
            failed_sends, renter_ids(audience), "renter_id", "left_semi"
        )
    failures = materialize(
        failed_sends.select("renter_id", attempt.alias("attempt")).distinct()
    )
    last_accepted = (
        join_lookup(
            recipients.filter(is_accepted()),
            renter_ids(failures),
            "renter_id",
            "left_semi",
        )
        .groupBy("renter_id")
        .agg(F.max(attempt).alias("last_accepted"))
    )
    return (
        join_lookup(failures, last_accepted, "renter_id", "left")
        .filter(isnull("last_accepted") | (col("attempt") > col("last_accepted")))
        .groupBy("renter_id")
        .agg(F.max("attempt").alias("last"), count("*").alias("failures"))
        .select(
            "renter_id",
            "last.batch_id",
            "last.status_code",
            col("last.finished_at").alias("failed_at"),
            "failures",
        )
    )


def update_retry_queue(queue: DataFrame, day_ledger: DataFrame) -> DataFrame:
    """Apply a day's ledger to the retry queue, removing reached renters and upserting failed ones.

    Renters with no attempt that day are unchanged. Reapplying the same day is idempotent.
    """
    attempts = day_ledger.filter(isnotnull("batch_no")).withColumn(
        "batch_id", ledger_batch_id()
    )
    attempt = struct(col("finished_at").alias("failed_at"), "batch_id", "status_code")
    queued = struct("failed_at", "batch_id", "status_code").alias("queued")
    # The collected lists stay small: a day has only a few runs, each with one attempt per renter.
    attempts_by_renter = attempts.groupBy("renter_id").agg(
        F.max(is_accepted()).alias("was_reached"),
        collect_list(attempt).alias("attempts"),
    )
    new_attempts = F.filter(
        "attempts", lambda x: isnull("queued") | (x > col("queued"))
    )
    return (
        attempts_by_renter.join(
            queue.select("renter_id", queued, "failures"), "renter_id", "full"
        )
        .filter(~col("was_reached").eqNullSafe(True))
        .withColumn("last", coalesce(array_max("attempts"), "queued"))
        .withColumn(
            "failures", zeroifnull("failures") + zeroifnull(array_size(new_attempts))
        )
        .select(
            "renter_id",
            "last.batch_id",
            "last.status_code",
            "last.failed_at",
            "failures",
        )
    )
