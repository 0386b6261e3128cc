"""Alert in real time when a campaign stops completing runs.

Event time cannot detect this, because the watermark stalls when all metrics stop. The watchdog
uses processing time instead, and unions in a rate source so that every trigger runs a micro-batch.
Each check evaluates and upserts only the campaigns that sent a point or reached their ``due_at``.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from porchlight.functions.times import (
    EPOCH,
    HOUR,
    as_utc,
    instant,
    to_micros,
    time_slot,
)
from porchlight.operators.alerts import heartbeat_time
from porchlight.operators.metrics import with_tags
from porchlight.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, columns
from porchlight.scratch import materialize
from porchlight.sources.versioned import VersionedTable
from porchlight.streaming.runner import for_each_batch

# Times are epoch microseconds. A time slot is as long as the allowed gap, so heartbeats within it
# cannot be too far apart, and ``beats`` stores only the first and last per slot. ``due_at`` is the
# next time at which the campaign's status can change without new data.
_CAMPAIGN_STATE = columns(
    dag_id=STRING, first_seen=BIGINT, beats=ArrayType(BIGINT), due_at=BIGINT
)

# A heartbeat gap starts at a completed run or, if there was none, at the campaign's first point.
# ``raised_at`` and ``closed_at`` are the watchdog's detection times. An alert is ``withdrawn`` if
# late-arriving points show that there was no such gap.
DEAD_RUN_ALERTS = columns(
    dag_id=STRING,
    silent_since=TIMESTAMP,
    silent_until=TIMESTAMP,
    ever_completed=BOOLEAN,
    raised_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    withdrawn=BOOLEAN,
)


def get_dead_run_alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the alerts table, with one row per heartbeat gap.

    An alert stays open, with a null ``closed_at``, until a run completes.
    """
    return VersionedTable(
        spark, f"{folder}/alerts", DEAD_RUN_ALERTS, ("dag_id", "silent_since")
    )


def watch_for_dead_runs(
    points: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    gap: timedelta = HOUR,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    catching_up: bool = False,
    notify: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Stream dead-run alerts into the table returned by :func:`get_dead_run_alerts_table`.

    A heartbeat counts only once ``clock`` reaches its timestamp. While ``catching_up`` on a
    backlog, the check time is capped at the batch's latest point, so that unprocessed points are
    not mistaken for a gap. ``notify`` receives each raised, closed or corrected alert at least once.
    """
    spark = points.sparkSession
    state_table = VersionedTable(
        spark, f"{folder}/campaigns", _CAMPAIGN_STATE, ("dag_id",)
    )
    alerts_table = get_dead_run_alerts_table(spark, folder)
    campaign_points = with_tags(points, "dag_id").select(
        "dag_id", "ts", heartbeat_time().alias("beat")
    )
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        updates = materialize(
            _aggregate_by_time_slot(batch.filter(isnotnull("dag_id")), gap)
        )
        now = as_utc(clock())
        if catching_up:
            (latest_micros,) = updates.agg(unix_micros(F.max("last_ts"))).first()
            if latest_micros is None:
                return
            now = min(now, EPOCH + timedelta(microseconds=latest_micros))
        affected = materialize(
            _get_updated_campaigns(state_table.read(), updates, now, gap)
        )
        if affected.isEmpty():
            return
        stored_alerts = alerts_table.read().join(affected, "dag_id", "left_semi")
        changes = materialize(
            _get_alert_changes(
                _find_heartbeat_gaps(affected, now, gap), stored_alerts, now
            )
        )
        if not changes.isEmpty():
            if notify:
                notify(changes)
            alerts_table.upsert(changes)
        state_table.upsert(affected)

    points_with_ticks = campaign_points.unionByName(
        rate_stream.select(), allowMissingColumns=True
    )
    return for_each_batch(points_with_ticks, process_batch, folder, interval)


def _aggregate_by_time_slot(points: DataFrame, gap: timedelta) -> DataFrame:
    return points.groupBy("dag_id", time_slot("beat", gap).alias("slot")).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        array(F.min(unix_micros("beat")), F.max(unix_micros("beat"))).alias("beats"),
    )


def _get_updated_campaigns(
    stored: DataFrame, updates: DataFrame, now: datetime, gap: timedelta
) -> DataFrame:
    """Return updated state rows for campaigns that have new points or are due for a check."""
    now_micros = to_micros(now - EPOCH)
    updated_ids = updates.select("dag_id", lit(True).alias("has_news")).distinct()
    previous_state = (
        stored.join(updated_ids, "dag_id", "left")
        .filter(col("has_news") | (col("due_at") <= now_micros))
        .select("dag_id", timestamp_micros("first_seen").alias("ts"), "beats")
    )
    points = (
        previous_state.unionByName(updates.select(*previous_state.columns))
        .select("dag_id", "ts", explode_outer("beats").alias("beat"))
        .withColumn("beat", timestamp_micros("beat"))
    )
    gap_starts = array_prepend("beats", col("first_seen"))
    transition_times = concat(
        "beats", transform(gap_starts, lambda start: start + to_micros(gap) + 1)
    )
    heartbeats = array_distinct(array_compact(flatten(collect_list("beats"))))
    return (
        _aggregate_by_time_slot(points, gap)
        .groupBy("dag_id")
        .agg(
            unix_micros(F.min("ts")).alias("first_seen"),
            sort_array(heartbeats).alias("beats"),
        )
        .withColumn(
            "due_at", array_min(F.filter(transition_times, lambda ts: ts > now_micros))
        )
    )


def _find_heartbeat_gaps(
    campaigns: DataFrame, now: datetime, gap: timedelta
) -> DataFrame:
    """Return the intervals longer than ``gap`` without a heartbeat, as of ``now``."""
    now_micros = to_micros(now - EPOCH)
    gap_starts = array_prepend("past", col("first_seen"))
    return (
        campaigns.withColumn(
            "past", F.filter("beats", lambda heartbeat: heartbeat <= now_micros)
        )
        .select("dag_id", "past", posexplode(gap_starts).alias("beats_before", "start"))
        .withColumn("end", get("past", "beats_before"))
        .filter(coalesce("end", lit(now_micros)) - col("start") > to_micros(gap))
        .select(
            "dag_id",
            timestamp_micros("start").alias("silent_since"),
            timestamp_micros("end").alias("ended_at"),
            (col("beats_before") > 0).alias("has_completed"),
        )
    )


def _get_alert_changes(
    heartbeat_gaps: DataFrame, alerts: DataFrame, now: datetime
) -> DataFrame:
    """Return new alerts, and updates to stored alerts that no longer match their heartbeat gap."""
    is_gap_missing = isnull("has_completed")
    stored_values = struct("silent_until", "ever_completed", "withdrawn")
    has_changed = stored_values != struct("ended_at", "has_completed", lit(False))
    is_closed = is_gap_missing | isnotnull("ended_at")
    return (
        heartbeat_gaps.join(alerts, ["dag_id", "silent_since"], "full")
        .filter(when(is_gap_missing, ~col("withdrawn")).otherwise(has_changed))
        .select(
            "dag_id",
            "silent_since",
            col("ended_at").alias("silent_until"),
            coalesce("has_completed", "ever_completed").alias("ever_completed"),
            coalesce("raised_at", instant(now)).alias("raised_at"),
            when(is_closed, coalesce("closed_at", instant(now))).alias("closed_at"),
            is_gap_missing.alias("withdrawn"),
        )
    )
