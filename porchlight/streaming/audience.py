"""Incrementally update a day's audience from a stream of search events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from porchlight.functions.times import days_before
from porchlight.operators.activity import SEARCH, select_events
from porchlight.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    filter_candidate_profiles,
    exclude_suppressed,
    renter_ids,
)
from porchlight.schemas import BIGINT, STRING, TIMESTAMP, columns
from porchlight.scratch import materialize, stage_to_parquet
from porchlight.sources.versioned import VersionedTable
from porchlight.streaming.runner import for_each_batch

# ``earliest`` holds only the first ``min_searches`` search timestamps. ``qualified_at`` is the last
# of them, or null until there are enough. ``batch_id`` is the last micro-batch counted.
SEARCH_PROGRESS = columns(
    renter_id=STRING,
    search_count=BIGINT,
    qualified_at=TIMESTAMP,
    last_search_at=TIMESTAMP,
    earliest=ArrayType(TIMESTAMP),
    batch_id=BIGINT,
)
_NUM_BUCKETS = 16


def _progress_table(spark: SparkSession, folder: str) -> VersionedTable:
    bucket = pmod(xxhash64("renter_id"), lit(_NUM_BUCKETS))
    return VersionedTable(spark, folder, SEARCH_PROGRESS, ("renter_id",), part=bucket)


def read_live_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each renter who has qualified so far."""
    qualified = _progress_table(spark, folder).read().filter(isnotnull("qualified_at"))
    return qualified.select(
        "renter_id", "search_count", "qualified_at", "last_search_at"
    )


def track_audience(
    events: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    run_ts: datetime,
    folder: str,
    interval: str | None = None,
    rules: AudienceRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a stream that updates one run's audience (see :func:`read_live_audience`).

    Profiles and suppressions are snapshotted once, when the stream starts.
    """
    table = _progress_table(events.sparkSession, folder)
    contactable = renter_ids(filter_candidate_profiles(profiles, run_ts, rules))
    candidates = stage_to_parquet(exclude_suppressed(contactable, suppressions))
    searches = select_events(
        events,
        SEARCH,
        since=days_before(run_ts, rules.lookback_days),
        through=run_ts if rules.bounded else None,
    ).select("renter_id", "event_timestamp")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        summary = _summarize_searches(batch, rules.min_searches).join(
            candidates, "renter_id", "left_semi"
        )
        updates = materialize(
            summary.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        stored = (
            table.read(updates)
            .drop("qualified_at")
            .join(updates, "renter_id", "left_semi")
        )
        table.upsert(
            _merge_progress(updates.unionByName(stored), batch_id, rules.min_searches)
        )

    return for_each_batch(searches, process_batch, folder, interval)


def _summarize_searches(searches: DataFrame, min_searches: int) -> DataFrame:
    # Spark also applies the row number limit before the shuffle, so each task shuffles at most
    # ``min_searches`` rows per renter, even for skewed keys.
    renter_window = Window.partitionBy("renter_id").orderBy("event_timestamp")
    earliest = (
        searches.withColumn("place", row_number().over(renter_window))
        .filter(col("place") <= min_searches)
        .groupBy("renter_id")
        .agg(collect_list("event_timestamp").alias("earliest"))
    )
    totals = searches.groupBy("renter_id").agg(
        count("*").alias("search_count"),
        F.max("event_timestamp").alias("last_search_at"),
    )
    return totals.join(earliest, "renter_id")


def _merge_progress(progress: DataFrame, batch_id: int, min_searches: int) -> DataFrame:
    """Merge each renter's stored and new rows, skipping renters already updated by this batch."""
    earliest = F.slice(sort_array(flatten(collect_list("earliest"))), 1, min_searches)
    return (
        progress.groupBy("renter_id")
        .agg(
            F.sum("search_count").alias("search_count"),
            get(earliest, min_searches - 1).alias("qualified_at"),
            F.max("last_search_at").alias("last_search_at"),
            earliest.alias("earliest"),
            F.max("batch_id").alias("batch_id"),
            count_if(col("batch_id") == batch_id).alias("times_counted"),
        )
        .filter(col("times_counted") == 1)
    )
