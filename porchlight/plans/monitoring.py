"""Plans for monitoring campaign runs: status, SLAs, metrics and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from porchlight.functions.times import HOUR, to_utc_date
from porchlight.jobs import reports
from porchlight.operators import alerts, metrics, size_trends, task_runs
from porchlight.plans.defaults import CAMPAIGN_ID, RUN_TS
from porchlight.scratch import new_scratch_path
from porchlight.sources.tables import Tables


def monitor_campaign_runs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the status table with each run's state, duration, retries and delivery totals."""
    path = out_dir or new_scratch_path(spark, "run_status")
    return reports.refresh_run_status(Tables(spark, data_dir), path)


def sla_breaches(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """List the tasks that did not succeed within three hours of their run's scheduled time."""
    return task_runs.sla_breaches(Tables(spark, data_dir)["task_runs"], run_ts)


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry frequency and the duration of successful runs per day and task."""
    return task_runs.task_reliability(Tables(spark, data_dir)["task_runs"])


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_id: str = CAMPAIGN_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit the eight audience and delivery metrics for each run as tagged rows."""
    path = out_dir or new_scratch_path(spark, "run_metrics")
    metrics_df = reports.emit_run_metrics(Tables(spark, data_dir), campaign_id, path)
    return metrics_df.drop("campaign_id").withColumn("tags", array_join("tags", ","))


def collapse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repeated metric points per campaign and day, both as a counter and as a gauge."""
    return metrics.collapse_metrics(Tables(spark, data_dir)["metric_points"])


def repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use metric tags to detect campaign days that ran more than once."""
    return metrics.detect_repeat_runs(Tables(spark, data_dir)["metric_points"])


def missing_heartbeats(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    gap: timedelta = HOUR,
) -> DataFrame:
    """Find the intervals in which a campaign completed no run, including ongoing gaps."""
    return alerts.missing_heartbeats(
        Tables(spark, data_dir)["metric_points"], run_ts, gap
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules over the metric history, and merge firing minutes into episodes."""
    return alerts.alert_episodes(Tables(spark, data_dir)["metric_points"])


def audience_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported audience sizes more than two standard deviations from their trailing mean."""
    sizes_df = size_trends.daily_sizes(Tables(spark, data_dir)["metric_points"])
    return size_trends.rolling_anomaly_band(sizes_df)


def forecast_audience_size(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Fit a trend to each campaign's recent audience sizes and forecast the next run's size."""
    sizes_df = size_trends.daily_sizes(Tables(spark, data_dir)["metric_points"])
    return size_trends.forecast_sizes(sizes_df, to_utc_date(run_ts))
