"""Jobs that build and repair the snapshot table."""

from datetime import UTC, date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from porchlight import schemas
from porchlight.frames import create_empty_df
from porchlight.functions.times import date_range, to_utc_date
from porchlight.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    build_audience_rows,
    exclude_suppressed,
    select_qualified_renters,
    select_audience,
    select_historical_audiences,
)
from porchlight.operators.scores import attach_scores, latest_scores
from porchlight.sources.snapshots import (
    list_current_partitions,
    read_snapshot,
    overwrite_days,
    write_snapshot,
)
from porchlight.sources.tables import Tables

RUN_TIME = time(5)


def snapshot_audience(
    tables: Tables, path: str, run_ts: datetime, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Select a run's audience, write it as that day's snapshot and return the stored snapshot."""
    write_snapshot(
        select_audience(*tables.audience_inputs(), run_ts, rules),
        path,
        to_utc_date(run_ts),
    )
    return read_snapshot(tables.spark, path, to_utc_date(run_ts))


def snapshot_scored_audience(
    tables: Tables, path: str, run_ts: datetime, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`snapshot_audience`, but include each renter's latest score and score bucket."""
    profiles_df, activity_df, suppressions_df = tables.audience_inputs()
    renters_df = select_qualified_renters(activity_df, suppressions_df, run_ts, rules)
    scores_df = latest_scores(tables["renter_send_scores"], run_ts)
    audience_df = build_audience_rows(
        profiles_df, attach_scores(renters_df, scores_df, distinct=True), run_ts, rules
    )
    write_snapshot(audience_df, path, to_utc_date(run_ts))
    return read_snapshot(
        tables.spark, path, to_utc_date(run_ts), schemas.SCORED_AUDIENCE
    )


def backfill_snapshots(
    tables: Tables,
    path: str,
    first: date,
    last: date,
    *,
    run_time: time = RUN_TIME,
    rules: AudienceRules = DEFAULT_RULES,
    days_per_pass: int = 31,
) -> None:
    """Rebuild the snapshots from ``first`` to ``last``, each as of ``run_time`` UTC on its day.

    Activity is read once per ``days_per_pass`` days. Profiles and suppressions have no history,
    so their current state is used.
    """
    for run_dates in batched(date_range(first, last), days_per_pass):
        run_timestamps = [
            datetime.combine(run_date, run_time, UTC) for run_date in run_dates
        ]
        audiences_df = select_historical_audiences(
            *tables.audience_inputs(), run_timestamps, rules
        )
        overwrite_days(audiences_df, path, run_dates[0], run_dates[-1])


def purge_suppressed(path: str, run_date: date, suppressions: DataFrame) -> None:
    """Rewrite a snapshot partition without the renters who have opted out since it was built.

    The partition's schema is preserved, including any score columns.
    """
    spark = suppressions.sparkSession
    if partition_paths := list_current_partitions(spark, path, run_date, run_date):
        snapshot_df = spark.read.parquet(*partition_paths)
        write_snapshot(exclude_suppressed(snapshot_df, suppressions), path, run_date)


def clear_snapshot(spark: SparkSession, path: str, run_date: date) -> None:
    """Truncate a snapshot partition to exclude it from sends and later baselines."""
    write_snapshot(create_empty_df(spark, schemas.AUDIENCE), path, run_date)
