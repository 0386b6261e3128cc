"""Filters and aggregations over the activity table, the largest input."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    spark_partition_id,
    trunc,
    when,
)

from porchlight.functions.aggregates import min_struct
from porchlight.functions.times import to_utc_date, days_before, instant, utc_date
from porchlight.operators.joins import join_lookup
from porchlight.scratch import materialize

SEARCH = "search"
APPLICATION_START = "application_start"
APPLICATION_COMPLETE = "application_complete"
LEASE_SIGNED = "lease_signed"

_ONE_MICROSECOND = timedelta(microseconds=1)

# Merge each month's sketches in two stages so that no single task has to merge them all.
_SKETCH_MERGE_GROUPS = 256


def select_events(
    activity: DataFrame,
    *event_types: str,
    since: datetime | None = None,
    before: datetime | None = None,
    through: datetime | None = None,
) -> DataFrame:
    """Return events with a non-null renter ID and timestamp, optionally filtered by type.

    ``since`` and ``through`` are inclusive; ``before`` is exclusive. All predicates are pushed
    down to the scan, and partition pruning applies if the table is partitioned by ``event_date``.
    """
    if before is not None:
        through = before - _ONE_MICROSECOND
    has_event_date = "event_date" in activity.columns
    condition = isnotnull("renter_id") & isnotnull("event_timestamp")
    if event_types:
        condition &= col("event_type").isin(*event_types)
    if since is not None:
        condition &= col("event_timestamp") >= instant(since)
        if has_event_date:
            condition &= col("event_date") >= to_utc_date(since)
    if through is not None:
        condition &= col("event_timestamp") <= instant(through)
        if has_event_date:
            condition &= col("event_date") <= to_utc_date(through)
    return activity.filter(condition)


def count_events(
    activity: DataFrame,
    run_ts: datetime,
    event_type: str = SEARCH,
    lookback_days: int = 90,
    *,
    bounded: bool = False,
) -> DataFrame:
    """Count each renter's events of one type in the lookback window, as ``<event_type>_count``.

    Renters with only other event types get 0. Events after ``run_ts`` are included unless
    ``bounded`` is set.
    """
    recent_events = select_events(
        activity,
        since=days_before(run_ts, lookback_days),
        through=run_ts if bounded else None,
    )
    event_count = count_if(col("event_type") == event_type)
    return recent_events.groupBy("renter_id").agg(
        event_count.alias(f"{event_type}_count")
    )


def activity_funnel(
    activity: DataFrame, run_ts: datetime, lookback_days: int = 90
) -> DataFrame:
    """Compute the search-to-lease funnel by the channel and source of each renter's first search.

    A renter reaches a stage at their earliest matching event at or after the previous stage.
    Each step aggregates to one row per renter, so a renter's events are never collected.
    """
    since = days_before(run_ts, lookback_days)
    event_type = col("event_type")
    event_ts = col("event_timestamp")
    first_search = min_struct(
        "event_timestamp", "channel", "utm_source", where=event_type == SEARCH
    )
    searched = materialize(
        select_events(activity, SEARCH, LEASE_SIGNED, since=since)
        .groupBy("renter_id")
        .agg(
            first_search.alias("entry"),
            F.max(when(event_type == LEASE_SIGNED, event_ts)).alias("last_lease_at"),
        )
        .filter(isnotnull("entry"))
        .select(
            "renter_id",
            "entry.channel",
            "entry.utm_source",
            "last_lease_at",
            col("entry.event_timestamp").alias("reached_at"),
        )
    )

    def advance_funnel(previous_stage: DataFrame, stage: str) -> DataFrame:
        events = select_events(activity, stage, since=since).select(
            "renter_id", "event_timestamp"
        )
        return (
            join_lookup(events, previous_stage, "renter_id")
            .filter(event_ts >= col("reached_at"))
            .groupBy("renter_id", "channel", "utm_source", "last_lease_at")
            .agg(F.min(event_ts).alias("reached_at"))
        )

    started = materialize(advance_funnel(searched, APPLICATION_START))
    completed = advance_funnel(started, APPLICATION_COMPLETE)
    has_signed = col("last_lease_at") >= col("reached_at")
    stage = col("stage")
    stages = ("searched", "started", "completed")
    return (
        searched.withColumn("stage", lit("searched"))
        .unionByName(started.withColumn("stage", lit("started")))
        .unionByName(completed.withColumn("stage", lit("completed")))
        .groupBy("channel", "utm_source")
        .agg(
            *(count_if(stage == name).alias(name) for name in stages),
            count_if((stage == "completed") & has_signed).alias("signed"),
        )
    )


def find_heavy_searchers(activity: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find renters, such as crawlers, with more than ``1 / one_in`` of a UTC month's searches.

    Each task emits one frequent-items sketch per month, regardless of renter cardinality. The
    sketch never underestimates, and overestimates by less than half the threshold. Every renter
    above the threshold is therefore reported, and none below half of it.
    """
    max_items_tracked = lit(10 * one_in)
    top_k = lit(2 * one_in)
    month = trunc(utc_date("event_timestamp"), "month")
    sketch = col("sketch")
    return (
        select_events(activity, SEARCH)
        .withColumns(
            {
                "month_start": month,
                "merger": spark_partition_id() % _SKETCH_MERGE_GROUPS,
            }
        )
        .groupBy("month_start", "merger")
        .agg(
            count("*").alias("searches"),
            call_function(
                "approx_top_k_accumulate", col("renter_id"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("searches").alias("month_searches"),
            call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
                "sketch"
            ),
        )
        .withColumn(
            "top", explode(call_function("approx_top_k_estimate", sketch, top_k))
        )
        .select(
            "month_start",
            col("top.item").alias("renter_id"),
            "month_searches",
            col("top.count").alias("estimated_searches"),
        )
        .filter(col("estimated_searches") * one_in > col("month_searches"))
    )
