"""Live tables maintained by streaming aggregations: latest scores, delivery totals and alerts.

The aggregations are shared with the batch reports. Spark combines rows map-side and keeps one
state row per key, and only changed keys are written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_date
from pyspark.sql.streaming import StreamingQuery

from porchlight.functions.responses import is_rate_limited
from porchlight.functions.times import WEEK, time_slot
from porchlight.operators.alerts import (
    DEFAULT_ALERTS,
    AlertRule,
    evaluate_rules,
    may_have_fired,
)
from porchlight.operators.batch_log import (
    delivery_totals,
    error_rate,
    distinct_batches_with_size,
)
from porchlight.operators.scores import aggregate_latest_scores
from porchlight.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    SCORES,
    STRING,
    TIMESTAMP,
    columns,
)
from porchlight.sources.versioned import VersionedTable
from porchlight.streaming.runner import for_each_batch, upsert_stream

LIVE_SCORES = columns(SCORES, score_bucket=STRING, scores_seen=BIGINT)

DELIVERY_GAUGES = columns(
    campaign_id=STRING,
    run_date=DATE,
    batches=BIGINT,
    total_sent=BIGINT,
    total_failed=BIGINT,
    total_skipped=BIGINT,
    rate_limited_batches=BIGINT,
    error_rate=DOUBLE,
    last_batch_at=TIMESTAMP,
)

LIVE_ALERTS = columns(
    dag_id=STRING,
    rule=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    points=BIGINT,
    mean_value=DOUBLE,
    firing=BOOLEAN,
)


def score_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of each renter's latest score and number of scores seen."""
    return VersionedTable(spark, folder, LIVE_SCORES, ("renter_id",))


def track_scores(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Stream scores into :func:`score_table`. Late scores replace stored ones only if newer."""
    latest_scores = aggregate_latest_scores(scores, scores_seen=count("*"))
    return upsert_stream(
        latest_scores, score_table(scores.sparkSession, folder), interval
    )


def gauge_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of delivery totals per campaign and run date."""
    key = ("campaign_id", "run_date")
    return VersionedTable(
        spark, folder, DELIVERY_GAUGES, key, part=unix_date("run_date")
    )


def track_deliveries(
    send_batches: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate send batches and stream their totals into :func:`gauge_table`.

    ``max_lateness`` (e.g. ``"7 days"``) sets a watermark. Older batches are not kept in state and
    are ignored on arrival.
    """
    table = gauge_table(send_batches.sparkSession, folder)
    if max_lateness:
        send_batches = send_batches.withWatermark("finished_at", max_lateness)
    totals = delivery_totals(
        distinct_batches_with_size(send_batches),
        table.key,
        rate_limited_batches=count_if(is_rate_limited()),
        last_batch_at=F.max("finished_at"),
    )
    return upsert_stream(totals.withColumn("error_rate", error_rate()), table, interval)


def alert_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of windows where a rule fired. Late points can reset ``firing`` to false."""
    key = ("dag_id", "rule", "window_start")
    return VersionedTable(
        spark, folder, LIVE_ALERTS, key, part=time_slot("window_start", WEEK)
    )


def track_alerts(
    points: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    rules: Sequence[AlertRule] = DEFAULT_ALERTS,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Stream alerts into :func:`alert_table`, reading only partitions where one may have cleared.

    ``max_lateness`` (e.g. ``"10 minutes"``) sets a watermark. Older windows are finalized and
    evicted from state.
    """
    table = alert_table(points.sparkSession, folder)
    if max_lateness:
        points = points.withWatermark("ts", max_lateness)

    def process_batch(batch: DataFrame, _: int) -> None:
        results = batch.select(*LIVE_ALERTS.names).persist()
        try:
            not_firing = results.filter("NOT firing")
            cleared = not_firing.join(
                table.read(not_firing).filter("firing"), [*table.key], "left_semi"
            )
            table.upsert(results.filter("firing").unionByName(cleared))
        finally:
            results.unpersist()

    evaluations = evaluate_rules(points, rules).filter(may_have_fired(rules))
    return for_each_batch(evaluations, process_batch, folder, interval)
