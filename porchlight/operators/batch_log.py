"""Views and per-run aggregates of the batch log.

The log may contain duplicate batches or provider calls. Duplicates are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    when,
    zeroifnull,
)

from porchlight.functions.aggregates import total
from porchlight.functions.anomalies import safe_ratio
from porchlight.functions.responses import (
    FAILED,
    parse_accepted_response,
    batch_outcome,
    is_accepted,
    is_rate_limited,
    response_field,
)
from porchlight.functions.times import seconds_between
from porchlight.operators.spreading import TARGET_PARTITION_BYTES, repartition_by_day
from porchlight.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, columns

RUN_KEY = ("campaign_id", "run_id")

RECIPIENT_DELIVERIES = columns(
    batch_id=BIGINT,
    position=INT,
    renter_id=STRING,
    campaign_id=STRING,
    run_id=STRING,
    run_date=DATE,
    outcome=STRING,
    status_code=INT,
    error_body=STRING,
    calls=BIGINT,
    attempted_at=TIMESTAMP,
)

# Approximate in-memory size of a delivery row, excluding its error body.
_DELIVERY_ROW_BYTES = 200


def filter_by_campaign(df: DataFrame, campaign_id: str) -> DataFrame:
    """Return the rows for the given campaign."""
    return df.filter(col("campaign_id") == campaign_id)


def distinct_batches_with_size(
    send_batches: DataFrame, **response_fields: str
) -> DataFrame:
    """Deduplicate batches and add their ``size`` and provider-reported ``skipped`` count.

    ``response_fields`` maps extra output columns to response fields; missing fields yield null.
    Recipient lists and bodies, the bulk of the log, are dropped before the shuffle. Supports
    streaming DataFrames.
    """
    response = col("reply")
    response_cols = {
        name: response_field(response, field, None)
        for name, field in response_fields.items()
    }
    batch_summaries = (
        send_batches.withColumn("reply", parse_accepted_response())
        .withColumns(
            {
                "size": size("recipients"),
                "skipped": response_field(response),
                **response_cols,
            }
        )
        .drop("recipients", "body", "reply")
    )
    # Including the string columns in the key lets Spark deduplicate by hashing instead of sorting.
    # Including the event time lets a watermarked stream evict old batches from its state.
    return batch_summaries.dropDuplicates(["batch_id", *RUN_KEY, "finished_at"])


def deduplicate_calls(provider_calls: DataFrame) -> DataFrame:
    """Deduplicate provider calls by batch ID and call number."""
    return provider_calls.dropDuplicates(["batch_id", "call_no"])


def calls_per_batch(provider_calls: DataFrame) -> DataFrame:
    """How many calls each batch took, and how many were rate-limited or unanswered."""
    return deduplicate_calls(provider_calls).groupBy("batch_id").agg(*call_counts())


def call_counts() -> list[Column]:
    """Return aggregate expressions for ``calls``, ``rate_limit_hits`` and ``unanswered_calls``."""
    return [
        count("*").alias("calls"),
        count_if(is_rate_limited()).alias("rate_limit_hits"),
        count_if(isnull("status_code")).alias("unanswered_calls"),
    ]


def explode_recipients(send_batches: DataFrame) -> DataFrame:
    """Explode recipients to one row per non-null ``renter_id``, without deduplicating batches."""
    exploded = send_batches.withColumn("renter_id", explode("recipients"))
    return exploded.filter(isnotnull("renter_id")).drop("recipients", "body")


def accepted_sends(send_batches: DataFrame) -> DataFrame:
    """Return one row per sent message, with its ``sent_at`` timestamp.

    An ID listed twice in a batch counts as two messages; only one is flagged ``first_in_batch``.
    """
    is_first = array_position("recipients", col("renter_id")) == col("index") + 1
    return (
        send_batches.filter(is_accepted())
        .dropDuplicates(["batch_id"])
        .withColumn(
            "no_repeats", size(array_distinct("recipients")) == size("recipients")
        )
        .select("*", posexplode("recipients").alias("index", "renter_id"))
        .filter(isnotnull("renter_id"))
        .select(
            *RUN_KEY,
            "run_date",
            "renter_id",
            col("finished_at").alias("sent_at"),
            (col("no_repeats") | is_first).alias("first_in_batch"),
        )
    )


def delivery_totals(
    batches: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate batch sizes into delivery totals per group, plus any named ``extra_aggs``.

    An accepted batch counts as sent in full; provider skips are reported but not subtracted.
    """
    return batches.groupBy(*group_cols).agg(
        count("size").alias("batches"),
        total("size", is_accepted()).alias("total_sent"),
        total("size", ~is_accepted()).alias("total_failed"),
        total("skipped").alias("total_skipped"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def elapsed_seconds() -> Column:
    """Return an aggregate for the seconds from the first batch's start to the last one's end."""
    return coalesce(
        seconds_between(F.min("started_at"), F.max("finished_at")), lit(0.0)
    )


def error_rate() -> Column:
    """Return the failure rate of a :func:`delivery_totals` row; null if nothing was attempted."""
    return safe_ratio(col("total_failed"), col("total_sent") + col("total_failed"))


def run_summaries(send_batches: DataFrame) -> DataFrame:
    """Return the sent, failed and skipped recipient counts and the elapsed time of each run."""
    batches = distinct_batches_with_size(send_batches)
    return delivery_totals(
        batches, [*RUN_KEY, "run_date"], elapsed_seconds=elapsed_seconds()
    )


def totals_with_calls(
    send_batches: DataFrame, provider_calls: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`delivery_totals` with the :func:`call_counts` of the same batches."""
    batches = distinct_batches_with_size(send_batches).join(
        calls_per_batch(provider_calls), "batch_id", "left"
    )
    call_aggs = {
        name: total(name) for name in ("calls", "rate_limit_hits", "unanswered_calls")
    }
    return delivery_totals(batches, group_cols, **call_aggs)


def delivery_health(send_batches: DataFrame, provider_calls: DataFrame) -> DataFrame:
    """Each run's error rate, and how many of its calls were rate-limited or unanswered."""
    return totals_with_calls(send_batches, provider_calls, RUN_KEY).select(
        *RUN_KEY,
        (col("total_sent") + col("total_failed")).alias("attempted"),
        col("total_failed").alias("failed"),
        error_rate().alias("error_rate"),
        "calls",
        "rate_limit_hits",
        "unanswered_calls",
    )


def build_recipient_deliveries(
    send_batches: DataFrame,
    provider_calls: DataFrame,
    partition_bytes: int = TARGET_PARTITION_BYTES,
) -> DataFrame:
    """Build one ``RECIPIENT_DELIVERIES`` row per recipient in each batch, including null IDs.

    Batches are repartitioned by day before the explode, so the write needs no further shuffle.
    The writer sorts the exploded rows, so partitions are sized to about ``partition_bytes`` after
    the explode.
    """
    outcome = batch_outcome()
    error_body = when(outcome == FAILED, col("body"))
    row_bytes = zeroifnull(octet_length(error_body)).cast("long") + _DELIVERY_ROW_BYTES
    bytes_per_day = send_batches.groupBy("run_date").agg(
        F.sum(array_size("recipients") * row_bytes).alias("bytes")
    )
    batches = (
        send_batches.dropDuplicates(["batch_id"])
        .join(calls_per_batch(provider_calls), "batch_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "error_body": error_body,
                "calls": zeroifnull("calls"),
                "attempted_at": col("finished_at"),
            }
        )
    )
    return (
        repartition_by_day(batches, "batch_id", bytes_per_day, partition_bytes)
        .select("*", posexplode("recipients").alias("index", "renter_id"))
        .withColumn("position", col("index") + 1)
        .select(*RECIPIENT_DELIVERIES.names)
    )
