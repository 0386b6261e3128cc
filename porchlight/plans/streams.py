"""Plans that run the streaming jobs by replaying a stored table in several micro-batches.

Each plan returns its job's final table. When rerun with the same ``out_dir``, for example after an
interruption, it resumes from its checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from porchlight import schemas
from porchlight.delivery.sandbox import make_dry_run_sender
from porchlight.functions.responses import SENT
from porchlight.operators.alerts import windowed_alerts
from porchlight.plans.defaults import CAMPAIGN_ID, LANE_LENGTH, RUN_TS
from porchlight.scratch import new_scratch_path
from porchlight.sources.campaign import Campaign
from porchlight.sources.tables import Tables
from porchlight.streaming import audience, delivery, gauges, ingest, watchdog
from porchlight.streaming.runner import replay_table


def _replay_as_stream(
    tables: Tables, name: str, output_dir: str, *columns: str
) -> DataFrame:
    """Replay an input table as a streaming DataFrame with the given columns (all by default)."""
    table_schema = schemas.TABLES[name]
    read_schema = StructType(
        [table_schema[column] for column in columns or table_schema.names]
    )
    return replay_table(tables.spark, tables.path(name), read_schema, output_dir)


def stream_activity_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest events into a date-partitioned table or quarantine, and count by date and status."""
    output_dir = out_dir or new_scratch_path(spark, "stream")
    events_df = _replay_as_stream(
        Tables(spark, data_dir), "renter_activity", output_dir
    )
    ingest.ingest_events(events_df, output_dir).awaitTermination()
    return (
        ingest.read_ingested_events(spark, output_dir)
        .withColumn("verdict", lit(ingest.STORED))
        .unionByName(
            ingest.read_quarantined_events(spark, output_dir), allowMissingColumns=True
        )
        .groupBy("event_date", "verdict")
        .agg(count("*").alias("events"), count_distinct("renter_id").alias("renters"))
    )


def stream_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None
) -> DataFrame:
    """Update the audience incrementally, adding a lapsed renter when their third search arrives."""
    tables = Tables(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "stream")
    profiles_df, _, suppressions_df = tables.audience_inputs()
    required_columns = ("renter_id", "event_type", "event_timestamp")
    events_df = _replay_as_stream(
        tables, "renter_activity", output_dir, *required_columns
    )
    audience.track_audience(
        events_df, profiles_df, suppressions_df, run_ts, output_dir
    ).awaitTermination()
    return audience.read_live_audience(spark, output_dir)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each renter's latest score, ignoring older scores that arrive late."""
    output_dir = out_dir or new_scratch_path(spark, "stream")
    scores_df = _replay_as_stream(
        Tables(spark, data_dir), "renter_send_scores", output_dir
    )
    gauges.track_scores(scores_df, output_dir).awaitTermination()
    return gauges.score_table(spark, output_dir).read()


def stream_delivery_totals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain delivery gauges per campaign and day from deduplicated batches."""
    output_dir = out_dir or new_scratch_path(spark, "stream")
    batches_df = _replay_as_stream(Tables(spark, data_dir), "send_batches", output_dir)
    gauges.track_deliveries(batches_df, output_dir).awaitTermination()
    return gauges.gauge_table(spark, output_dir).read()


def stream_windowed_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Raise latency and audience alerts on trailing five-minute means."""
    output_dir = out_dir or new_scratch_path(spark, "stream")
    metrics_df = _replay_as_stream(Tables(spark, data_dir), "metric_points", output_dir)
    gauges.track_alerts(metrics_df, output_dir).awaitTermination()
    return windowed_alerts(gauges.alert_table(spark, output_dir).read())


def stream_deliver_once(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the delivery of audience rows as they arrive, honouring opt-outs at send time."""
    tables = Tables(spark, data_dir)
    campaign = Campaign(
        spark, CAMPAIGN_ID, out_dir or new_scratch_path(spark, "campaign")
    )
    delivery.start_delivery_stream(
        _replay_as_stream(tables, "audience_stage", campaign.root),
        lambda: tables["suppression_list"],
        campaign,
        make_dry_run_sender(RUN_TS, lane_length=LANE_LENGTH),
    ).awaitTermination()
    was_sent = col("outcome") == SENT
    batch_key = when(was_sent, xxhash64("send_id", "run_date", "batch_no"))
    return (
        campaign.read_ledger()
        .groupBy("run_date", "renter_id", "outcome")
        .agg(
            count_if(was_sent).alias("times_sent"),
            F.hex(F.min(batch_key)).alias("batch_key"),
        )
    )


def stream_dead_run_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None
) -> DataFrame:
    """Return the resolved and open dead-run alerts raised up to ``run_ts``.

    The watchdog's clock advances as metric points arrive. The final check has no new points, so it
    relies on the clock alone.
    """
    output_dir = out_dir or new_scratch_path(spark, "stream")
    metrics_df = _replay_as_stream(
        Tables(spark, data_dir), "metric_points", output_dir, "metric", "ts", "tags"
    )
    for catching_up in (True, False):
        watchdog.watch_for_dead_runs(
            metrics_df, output_dir, clock=lambda: run_ts, catching_up=catching_up
        ).awaitTermination()
    return (
        watchdog.get_dead_run_alerts_table(spark, output_dir)
        .read()
        .filter("NOT withdrawn")
        .drop("withdrawn")
    )
