"""Individual steps of the daily run, for inspecting intermediate results."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from porchlight import schemas
from porchlight.functions.responses import (
    batch_outcome,
    is_accepted,
    parse_body,
    response_field,
)
from porchlight.functions.times import (
    DAY,
    to_utc_date,
    days_since,
    instant,
    format_timestamp,
)
from porchlight.operators import (
    activity,
    alerts,
    audience,
    batch_log,
    batching,
    scores,
    validation,
)
from porchlight.plans.defaults import (
    CAMPAIGN_ID,
    LAST_SNAPSHOT_DATE,
    RUN_TS,
    SCORE_CHECK_TIME,
)
from porchlight.scratch import new_scratch_path
from porchlight.sources import snapshots
from porchlight.sources import tables as sources
from porchlight.sources.tables import Tables

QUIET_PROFILES_BY_STATUS = """
    SELECT subscription_status, :run_date AS run_date, count(*) AS profiles,
           count_if(dnd_until >= :run_timestamp) AS not_to_disturb
    FROM {renter_profiles}
    GROUP BY subscription_status
"""


def query_as_of(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Count do-not-disturb profiles per subscription status, using SQL parameterized by run time."""
    profiles_df = Tables(spark, data_dir)["renter_profiles"]
    return sources.query_as_of(
        spark, QUIET_PROFILES_BY_STATUS, run_ts, renter_profiles=profiles_df
    )


def count_events(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Count searches for each renter who was active in the last 90 days."""
    return activity.count_events(Tables(spark, data_dir)["renter_activity"], run_ts)


def join_activity_counts(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return all recently active profiles in the audience schema, before eligibility filtering."""
    counts_df = count_events(spark, data_dir, run_ts=run_ts)
    active_df = audience.join_activity_counts(
        Tables(spark, data_dir)["renter_profiles"], counts_df
    )
    return audience.project_audience(active_df, lit(to_utc_date(run_ts)))


def profile_rule_checks(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Evaluate each profile against the five eligibility rules that use only the profile table."""
    rules = audience.DEFAULT_RULES
    conditions = audience.static_profile_conditions(
        rules
    ) | audience.time_based_profile_conditions(instant(run_ts), rules)
    return Tables(spark, data_dir)["renter_profiles"].select(
        "renter_id",
        days_since(lit(to_utc_date(run_ts)), "last_login").alias("days_since_login"),
        *(
            condition.eqNullSafe(True).alias(name)
            for name, condition in conditions.items()
        ),
    )


def exclude_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored snapshots, excluding currently suppressed renters."""
    tables = Tables(spark, data_dir)
    return audience.exclude_suppressed(
        tables["audience_stage"], tables["suppression_list"]
    )


def _write_partitioned_copy(
    spark: SparkSession, data_dir: str, first: date, last: date
) -> str:
    path = new_scratch_path(spark, "snapshots")
    snapshots_df = Tables(spark, data_dir)["audience_stage"]
    snapshots.overwrite_days(snapshots_df, path, first, last)
    return path


def read_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_SNAPSHOT_DATE,
    snapshots_path: str | None = None,
) -> DataFrame:
    """Read a send's daily snapshot from ``snapshots_path``, defaulting to ``audience_stage``."""
    path = snapshots_path or _write_partitioned_copy(
        spark, data_dir, run_date, run_date
    )
    return snapshots.read_snapshot(spark, path, run_date)


def read_snapshot_range(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_SNAPSHOT_DATE,
    snapshots_path: str | None = None,
) -> DataFrame:
    """Read the 31-day size check window from ``snapshots_path``, defaulting to ``audience_stage``."""
    history_days = validation.DEFAULT_GATE_RULES.history_days
    path = snapshots_path or _write_partitioned_copy(
        spark, data_dir, run_date - history_days * DAY, run_date
    )
    return snapshots.read_snapshot_range(spark, path, run_date, history_days)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each snapshot."""
    return validation.daily_totals(Tables(spark, data_dir)["audience_stage"])


def pair_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's size with the mean and standard deviation of the preceding 30 days."""
    return validation.pair_with_baseline(daily_totals(spark, data_dir)).dropna(
        subset="total_today"
    )


def fresh_scores(
    spark: SparkSession, data_dir: str, *, check_time: time = SCORE_CHECK_TIME
) -> DataFrame:
    """Return the scores that are fresh at the time of their day's coverage check."""
    return scores.fresh_scores(
        Tables(spark, data_dir)["renter_send_scores"], check_time
    )


def attach_scores(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Join each snapshot row to its renter's latest score and bucket as of ``run_ts``."""
    tables = Tables(spark, data_dir)
    latest_scores_df = scores.latest_scores(tables["renter_send_scores"], run_ts)
    scored_df = scores.attach_scores(tables["audience_stage"], latest_scores_df)
    return scored_df.select(*schemas.SCORED_AUDIENCE.names, "run_date")


def exclude_already_sent(
    spark: SparkSession, data_dir: str, *, campaign_id: str = CAMPAIGN_ID
) -> DataFrame:
    """Return each snapshot's recipients, excluding those in an accepted batch for that day."""
    tables = Tables(spark, data_dir)
    recipients_df = tables["audience_stage"].select(*batching.RECIPIENT_KEY).distinct()
    accepted_df = batch_log.filter_by_campaign(
        tables["send_batches"], campaign_id
    ).filter(is_accepted())
    return batching.exclude_already_sent(
        recipients_df, batch_log.explode_recipients(accepted_df)
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch number to each distinct recipient within each daily snapshot."""
    recipients_df = (
        Tables(spark, data_dir)["audience_stage"]
        .select(*batching.RECIPIENT_KEY)
        .distinct()
    )
    return batching.assign_batches(recipients_df, per_day=True).rows.drop("row_no")


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch log row's outcome, formatted end time and the skip count in its response."""
    batches_df = Tables(spark, data_dir)["send_batches"]
    return batches_df.withColumn("reply", parse_body(col("body"))).select(
        "batch_id",
        batch_outcome().alias("outcome"),
        format_timestamp(col("finished_at")).alias("finished_at"),
        response_field(col("reply")).alias("total_skipped"),
    )


def delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, failed and skipped recipients per campaign across the entire batch log."""
    batches_df = batch_log.distinct_batches_with_size(
        Tables(spark, data_dir)["send_batches"]
    )
    return batch_log.delivery_totals(batches_df, ["campaign_id"])


def windowed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five-minute windows of the metric history in which an alert rule fires."""
    return alerts.windowed_alerts(
        alerts.evaluate_rules(Tables(spark, data_dir)["metric_points"])
    )
