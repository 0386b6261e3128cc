"""Plans for audience selection, validation and analysis."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from porchlight.functions.times import DAY, as_utc, to_utc_date
from porchlight.jobs import reports, snapshots
from porchlight.operators import accounts, activity, eligibility, membership, validation
from porchlight.plans.defaults import LAST_SNAPSHOT_DATE, RUN_TS
from porchlight.scratch import new_scratch_path
from porchlight.sources.snapshots import (
    import_snapshots,
    read_snapshot_range,
    read_snapshots,
)
from porchlight.sources.tables import Tables


def build_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Select churned, contactable renters with recent searches and write the daily snapshot."""
    path = out_dir or new_scratch_path(spark, "snapshots")
    return snapshots.snapshot_audience(Tables(spark, data_dir), path, run_ts)


def backfill_audience_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    days_back: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill snapshots for size validation, each using only activity up to its run time."""
    path = out_dir or new_scratch_path(spark, "snapshots")
    end = to_utc_date(run_ts)
    snapshots.backfill_snapshots(
        Tables(spark, data_dir),
        path,
        end - days_back * DAY,
        end,
        run_time=as_utc(run_ts).time(),
    )
    backfilled = read_snapshot_range(spark, path, end, days_back)
    return backfilled.select("run_date", *backfilled.drop("run_date").columns)


def replace_snapshot_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_SNAPSHOT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the snapshots, purge opt-outs from ``run_date`` twice, and clear the previous day."""
    tables = Tables(spark, data_dir)
    path = out_dir or new_scratch_path(spark, "snapshots")
    import_snapshots(tables["audience_stage"], path)
    for _ in range(2):
        snapshots.purge_suppressed(path, run_date, tables["suppression_list"])
    snapshots.clear_snapshot(spark, path, run_date - DAY)
    return (
        read_snapshots(spark, path)
        .groupBy("run_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("renter_id").alias("renters"),
            F.sum("search_count").alias("search_total"),
        )
    )


def incremental_search_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each renter's 90-day search count as of the prior day, then update it to ``run_ts``."""
    events = Tables(spark, data_dir)["renter_activity"]
    path = out_dir or new_scratch_path(spark, "search_counts")
    reports.refresh_search_counts(events, path, run_ts - DAY)
    counts = reports.refresh_search_counts(events, path, run_ts)
    return counts.select(
        "renter_id", "previous_count", "added", "expired", "search_count"
    )


def validate_audience(
    spark: SparkSession, data_dir: str, *, run_date: date = LAST_SNAPSHOT_DATE
) -> DataFrame:
    """Compare one day's audience size with the previous 30 days and report any anomaly."""
    return validation.validate_audience(
        Tables(spark, data_dir)["audience_stage"], run_date
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the campaign may be sent on each day, with the reason for any failure."""
    return validation.quality_gate(Tables(spark, data_dir)["audience_stage"])


def exclusion_reasons(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """List the rules that exclude each profile from the audience."""
    return eligibility.exclusion_reasons(
        *Tables(spark, data_dir).audience_inputs(), run_ts
    )


def eligibility_funnel(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Count the profiles each audience rule excludes, both sequentially and independently."""
    return eligibility.eligibility_funnel(
        exclusion_reasons(spark, data_dir, run_ts=run_ts)
    )


def audience_threshold_sweep(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compute the audience size over a grid of lookback, search and inactivity thresholds."""
    return eligibility.threshold_sweep(
        *Tables(spark, data_dir).audience_inputs(), run_ts
    )


def audience_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's change in audience size into retained, added and removed renters."""
    return membership.daily_changes(Tables(spark, data_dir)["audience_stage"])


def audience_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily snapshots into audience membership intervals per renter."""
    return membership.membership_spells(Tables(spark, data_dir)["audience_stage"])


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a phone or email, and flag groups that contain an opt-out."""
    tables = Tables(spark, data_dir)
    return accounts.linked_account_groups(
        tables["renter_profiles"], tables["suppression_list"]
    )


def activity_funnel(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compute the search-to-lease funnel for the last 90 days, by channel and source."""
    return activity.activity_funnel(Tables(spark, data_dir)["renter_activity"], run_ts)


def approx_heavy_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of each month's searches."""
    return activity.find_heavy_searchers(Tables(spark, data_dir)["renter_activity"])
