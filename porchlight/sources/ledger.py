"""The append-only delivery ledger: one row per recipient and attempt, partitioned by run date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    first,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from porchlight.frames import conform_to_schema
from porchlight.functions.aggregates import total
from porchlight.functions.responses import is_accepted
from porchlight.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, columns
from porchlight.sources.tables import append_to

# Each attempt of a run has its own ``send_id``. The columns from ``batch_no`` to ``finished_at``
# are batch-level values, repeated for every recipient in the batch.
LEDGER = columns(
    campaign_id=STRING,
    run_id=STRING,
    send_id=STRING,
    renter_id=STRING,
    position=INT,
    batch_no=BIGINT,
    lane=BIGINT,
    size=INT,
    outcome=STRING,
    status_code=INT,
    error_body=STRING,
    error=STRING,
    skipped=BIGINT,
    calls=INT,
    rate_limit_hits=INT,
    base_wait_seconds=DOUBLE,
    waited_seconds=DOUBLE,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    run_date=DATE,
)


def append_delivery_ledger(outcomes: DataFrame, path: str, **labels: str) -> None:
    """Append batch outcomes via :func:`to_ledger_rows`. Rows become visible when the job commits.

    The write has no shuffle, so executor loss cannot cause a completed task to be rerun.
    """
    append_to(to_ledger_rows(outcomes, **labels).write.partitionBy("run_date"), path)


def to_ledger_rows(outcomes: DataFrame, **labels: str) -> DataFrame:
    """Explode batch outcomes into one row per recipient, with ``labels`` as constant columns."""
    recipients = posexplode(arrays_zip("renter_ids", "run_dates")).alias(
        "index", "member"
    )
    exploded_df = outcomes.select("*", recipients).withColumns(
        {
            "renter_id": col("member.renter_ids"),
            "run_date": col("member.run_dates"),
            "position": col("index") + 1,
        }
    )
    return conform_to_schema(exploded_df, LEDGER, **labels)


def ledger_batches(ledger: DataFrame) -> DataFrame:
    """Return one row per batch by keeping the row of its first recipient."""
    return ledger.filter(col("position") == 1)


def ledger_batch_id() -> Column:
    """Return a batch ID for a ledger row that is unique across sends."""
    return xxhash64("send_id", "run_date", "batch_no")


def as_batch_log(ledger: DataFrame) -> DataFrame:
    """Convert the ledger to the ``send_batches`` schema used by all reports and audits.

    A batch that spans several dates gets one row per date. The status is null both for batches
    blocked by a circuit breaker and for those that got no response. For accepted batches, the
    response body retains only ``total_skipped``.
    """
    skipped = total("skipped", col("position") == 1).alias("total_skipped")
    body = when(is_accepted(), to_json(struct(skipped))).otherwise(first("error_body"))
    sorted_recipients = sort_array(collect_list(struct("position", "renter_id")))
    batch_cols = [
        "campaign_id",
        "run_id",
        "run_date",
        "started_at",
        "finished_at",
        "status_code",
    ]
    return (
        ledger.filter(isnotnull("batch_no"))
        .groupBy(ledger_batch_id().alias("batch_id"), *batch_cols)
        .agg(body.alias("body"), sorted_recipients["renter_id"].alias("recipients"))
    )
