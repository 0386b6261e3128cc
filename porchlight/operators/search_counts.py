"""Rolling search counts, updated incrementally without rescanning the full lookback window."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from porchlight.functions.aggregates import total
from porchlight.functions.times import days_before, instant
from porchlight.operators.activity import SEARCH, select_events
from porchlight.schemas import BIGINT, STRING, TIMESTAMP, columns

# ``ahead`` is the part of ``search_count`` at or after ``as_of``. The next update rereads those
# searches, so it subtracts them first. ``landing_no`` is the last ingested batch that was counted.
SEARCH_COUNTS = columns(
    renter_id=STRING,
    previous_count=BIGINT,
    added=BIGINT,
    expired=BIGINT,
    search_count=BIGINT,
    ahead=BIGINT,
    last_event_at=TIMESTAMP,
    as_of=TIMESTAMP,
    landing_no=BIGINT,
)


def initialize_search_counts(
    activity: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Compute each renter's initial search count over the ``days`` before ``as_of`` (exclusive)."""
    search_count = count_if(col("event_type") == SEARCH)
    zero = lit(0).cast("long")
    return (
        select_events(activity, since=days_before(as_of, days), before=as_of)
        .groupBy("renter_id")
        .agg(
            zero.alias("previous_count"),
            search_count.alias("added"),
            zero.alias("expired"),
            search_count.alias("search_count"),
            zero.alias("ahead"),
            F.max("event_timestamp").alias("last_event_at"),
            instant(as_of).alias("as_of"),
        )
    )


def update_search_counts(
    counts: DataFrame,
    activity: DataFrame,
    new_activity: DataFrame,
    as_of: datetime,
    new_as_of: datetime,
    days: int = 90,
) -> DataFrame:
    """Advance counts from ``as_of`` to ``new_as_of``: add new searches, subtract expired ones.

    ``new_activity`` holds the rows appended to ``activity`` since the last update, so that
    late-arriving events are counted too. Renters whose last event was already outside the
    lookback window at ``as_of`` are dropped.
    """
    event_ts = col("event_timestamp")
    is_search = col("event_type") == SEARCH
    old_start = days_before(as_of, days)
    active_counts = counts.filter(col("last_event_at") >= instant(old_start)).select(
        "renter_id",
        (col("search_count") - col("ahead")).alias("previous_count"),
        "last_event_at",
    )
    event_cols = ("renter_id", "event_type", "event_timestamp")
    late_events = select_events(new_activity, since=old_start, before=as_of).select(
        *event_cols
    )
    uncounted_events = (
        select_events(activity, since=as_of).select(*event_cols).union(late_events)
    )
    additions = uncounted_events.select(
        "renter_id",
        is_search.cast("long").alias("added"),
        (is_search & (event_ts >= instant(new_as_of))).cast("long").alias("ahead"),
        event_ts.alias("last_event_at"),
    )
    expired = select_events(
        activity, SEARCH, since=old_start, before=days_before(new_as_of, days)
    )
    changes = active_counts.unionByName(
        additions, allowMissingColumns=True
    ).unionByName(
        expired.select("renter_id", lit(1).alias("expired")), allowMissingColumns=True
    )
    return (
        changes.groupBy("renter_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("previous_count", "added", "expired", "ahead")
            ),
            F.max("last_event_at").alias("last_event_at"),
            instant(new_as_of).alias("as_of"),
        )
        .withColumn(
            "search_count", col("previous_count") + col("added") - col("expired")
        )
    )
