"""Jobs that refresh small derived tables so that consumers do not have to scan the raw logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros

from porchlight.frames import conform_to_schema, create_single_row_df
from porchlight.functions.times import EPOCH, as_utc
from porchlight.operators.batch_log import RUN_KEY, filter_by_campaign
from porchlight.operators.metrics import run_metrics
from porchlight.operators.reach import build_reach_sketches
from porchlight.operators.search_counts import (
    SEARCH_COUNTS,
    update_search_counts,
    initialize_search_counts,
)
from porchlight.operators.task_runs import run_status
from porchlight.sources.tables import Tables
from porchlight.sources.versioned import VersionedTable


def _refresh_table(updates: DataFrame, path: str, *key_columns: str) -> DataFrame:
    table = VersionedTable(updates.sparkSession, path, updates.schema, key_columns)
    table.upsert(updates)
    return table.read()


def refresh_run_status(tables: Tables, path: str) -> DataFrame:
    """Upsert one row per run into the status table and return the full table."""
    return _refresh_table(
        run_status(tables["task_runs"], tables["send_batches"]), path, *RUN_KEY
    )


def emit_run_metrics(tables: Tables, campaign_id: str, path: str) -> DataFrame:
    """Upsert a campaign's run metrics as gauges, overwriting previously emitted values."""
    batches_df = filter_by_campaign(tables["send_batches"], campaign_id)
    metrics_df = run_metrics(
        batches_df, tables["provider_calls"], tables["audience_stage"]
    )
    return _refresh_table(metrics_df, path, *RUN_KEY, "run_date", "metric")


def refresh_reach_sketches(send_batches: DataFrame, path: str) -> DataFrame:
    """Upsert the sketches for each campaign and date in ``send_batches`` and return all sketches."""
    return _refresh_table(
        build_reach_sketches(send_batches), path, "campaign_id", "run_date"
    )


def refresh_search_counts(
    activity: DataFrame,
    path: str,
    as_of: datetime,
    window_days: int = 90,
    new_events: DataFrame | None = None,
) -> DataFrame:
    """Update the stored search counts to ``as_of`` and return them.

    The first call does a full count. Later calls are incremental and read only late-arriving events
    and those entering or leaving the window. Late events are detected automatically for the table
    from :func:`porchlight.sources.events.read_events`. For any other source that can receive late
    events, pass the rows ingested since the last call as ``new_events``.
    """
    table = VersionedTable(activity.sparkSession, path, SEARCH_COUNTS)
    as_of = as_utc(as_of)
    existing_df = table.read()
    previous_micros, high_water_mark = existing_df.select(
        unix_micros("as_of"), "landing_no"
    ).first() or (None, 0)
    previous_as_of = (
        None
        if previous_micros is None
        else EPOCH + timedelta(microseconds=previous_micros)
    )
    if previous_as_of and as_of < previous_as_of:
        raise ValueError(
            f"The counts stand for {previous_as_of} and cannot go back to {as_of}."
        )
    if "landing_no" in activity.columns:
        new_events = activity.filter(col("landing_no") > high_water_mark)
        high_water_mark = (
            new_events.agg(F.max("landing_no")).first()[0] or high_water_mark
        )
    elif new_events is None:
        new_events = activity.limit(0)
    if previous_as_of != as_of or not new_events.isEmpty():
        if previous_as_of:
            counts_df = update_search_counts(
                existing_df, activity, new_events, previous_as_of, as_of, window_days
            )
        else:
            counts_df = initialize_search_counts(activity, as_of, window_days)
        # A sentinel row with a null renter_id persists as_of even when there are no counts.
        counts_df = counts_df.unionByName(
            create_single_row_df(table.spark), allowMissingColumns=True
        )
        table.replace(
            conform_to_schema(
                counts_df, SEARCH_COUNTS, as_of=as_of, landing_no=high_water_mark
            )
        )
    return table.read().filter(isnotnull("renter_id"))
