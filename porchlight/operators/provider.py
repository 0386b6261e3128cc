"""Message provider monitoring: outages, latency and retry policy compliance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    try_add,
    unix_micros,
    when,
)

from porchlight.functions.aggregates import approx_percentiles
from porchlight.functions.responses import is_down, is_rate_limited
from porchlight.functions.times import HOUR, slot_start
from porchlight.operators.batch_log import (
    call_counts,
    deduplicate_calls,
    distinct_batches_with_size,
)
from porchlight.operators.ordering import running_aggregates


def detect_provider_outages(
    send_batches: DataFrame, min_failures: int = 5
) -> DataFrame:
    """Find each campaign's outages: at least ``min_failures`` consecutive provider-down batches."""
    batches = distinct_batches_with_size(send_batches).select(
        "campaign_id",
        "started_at",
        "batch_id",
        "finished_at",
        "size",
        (~is_down()).cast("int").alias("up"),
    )
    sort_cols = ["started_at", "batch_id"]
    running_counts = running_aggregates(
        batches, ["campaign_id"], sort_cols, sums={"ups": "up"}
    )
    # An outage's batches and its recovery batch share the same count of preceding "up" batches.
    provider_down = col("up") == 0
    first_failure = F.min(when(provider_down, struct(*sort_cols)))
    return (
        running_counts.groupBy("campaign_id", (col("ups") - col("up")).alias("stretch"))
        .agg(
            first_failure["batch_id"].alias("first_batch_id"),
            first_failure["started_at"].alias("began_at"),
            F.max(when(provider_down, col("finished_at"))).alias("ended_at"),
            count_if(provider_down).alias("batches"),
            F.sum(when(provider_down, col("size"))).alias("recipients"),
            F.min(when(~provider_down, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("batches") >= min_failures)
        .drop("stretch")
    )


def find_retry_violations(provider_calls: DataFrame, max_calls: int = 5) -> DataFrame:
    """Find calls that exceed ``max_calls``, follow a non-retryable response or violate backoff."""
    call_no = col("call_no")
    is_current = col("is_own")
    called_micros = unix_micros("called_at")
    # Emit each call under both call_no and call_no + 1, so a single aggregation deduplicates
    # the calls and pairs each one with the previous call.
    paired_calls = (
        provider_calls.withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "call_no", when(is_current, call_no).otherwise(try_add(call_no, lit(1)))
        )
        .groupBy("batch_id", "call_no")
        .agg(
            F.max(when(is_current, called_micros)).alias("called"),
            F.max(when(~is_current, called_micros)).alias("previous_called"),
            F.max(when(~is_current, col("latency_ms"))).alias("previous_latency"),
            F.max(when(~is_current, col("status_code"))).alias("previous_status"),
        )
        .filter(isnotnull("called"))
    )
    gap_ms = floor((col("called") - col("previous_called")) / 1000)
    waited_ms = gap_ms - col("previous_latency")
    no_response = isnull("previous_status")
    backoff_ms = 1000 * F.pow(2, when(no_response, call_no - 1).otherwise(call_no - 2))
    violation = (
        when(call_no > max_calls, "OVER_BUDGET")
        .when(~no_response & ~is_rate_limited("previous_status"), "AFTER_FINAL")
        .when(waited_ms < backoff_ms, "TOO_EARLY")
    )
    return paired_calls.select(
        "batch_id",
        "call_no",
        violation.alias("violation"),
        "previous_status",
        waited_ms.alias("waited_ms"),
    ).filter(isnotnull("violation"))


def hourly_latency(
    provider_calls: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact call counts and approximate latency percentiles per UTC hour.

    The percentiles only include calls that received a response.
    """
    response_latency = when(isnotnull("status_code"), col("latency_ms"))
    return (
        deduplicate_calls(provider_calls)
        .groupBy(slot_start("called_at", HOUR).alias("hour_start"))
        .agg(*call_counts(), *approx_percentiles(response_latency, percentiles, "_ms"))
    )
