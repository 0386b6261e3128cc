"""Plans for loading, merging, exporting and validating the source tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from porchlight import schemas
from porchlight.functions.times import DAY
from porchlight.jobs import loads
from porchlight.jobs.reports import refresh_search_counts
from porchlight.operators.activity import SEARCH
from porchlight.operators.audience import renter_ids, select_audience
from porchlight.operators.input_quality import (
    TIME_COLUMNS,
    profile_columns,
    input_quality,
)
from porchlight.plans.defaults import RUN_TS
from porchlight.scratch import new_scratch_path
from porchlight.sources import events, files
from porchlight.sources.csv_files import csv_round_trip
from porchlight.sources.exports import LOADED
from porchlight.sources.tables import AUDIENCE_INPUTS, Tables
from porchlight.streaming.ingest import ingest_events
from porchlight.streaming.runner import replay_table

_APP_CHANNELS = ("ios", "android")


def _copy_tables_if_missing(
    tables: Tables, out_dir: str | None, *table_names: str
) -> Tables:
    """Copy the named tables for use as load targets, keeping any already in ``out_dir``."""
    target = Tables(tables.spark, out_dir or new_scratch_path(tables.spark, "tables"))
    for name in table_names:
        if name == "renter_activity":
            events.convert_events(tables[name], target.path(name))
        elif not target.versions(name).whole_folder():
            target.versions(name).replace(tables[name])
    return target


def load_profile_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the exported profiles with schema validation and return each line's load status."""
    output_dir = out_dir or new_scratch_path(spark, "load")
    lines_df = Tables(spark, data_dir)["export_lines"]
    valid_df, rejected_df = loads.load_exports(
        lines_df,
        "profiles",
        f"{output_dir}/renter_profiles",
        f"{output_dir}/quarantine",
    )
    return (
        valid_df.withColumn("verdict", lit(LOADED))
        .unionByName(rejected_df, allowMissingColumns=True)
        .select(*loads.LINE_KEY_COLUMNS, "verdict", *schemas.PROFILES.names)
    )


def load_activity_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load exported events into a date-partitioned copy of the activity and return daily counts.

    The load runs twice to exercise its idempotency.
    """
    tables = Tables(spark, data_dir)
    target = _copy_tables_if_missing(tables, out_dir, "renter_activity")
    path = target.path("renter_activity")
    for _ in range(2):
        loads.load_activity_feed(
            tables["export_lines"],
            path,
            f"{target.root}/quarantine",
            f"{target.root}/loaded_files",
        )
    return (
        events.read_events(spark, path)
        .groupBy("event_date")
        .agg(
            count_if(isnull("line_no")).alias("rows_before"),
            count("line_no").alias("rows_loaded"),
            count("*").alias("rows_after"),
            count_if(col("event_type") == SEARCH).alias("searches_after"),
            count_distinct("renter_id").alias("renters_after"),
        )
    )


def unify_activity_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Combine existing, streamed and exported events in one table and select the audience from it.

    App events are streamed in after the previous day's search counts are written, so nearly all of
    them are late-arriving. Returns each renter's row counts by source, search count and audience
    membership.
    """
    tables = Tables(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "tables")
    profiles_df, activity_df, suppressions_df = tables.audience_inputs()
    target = Tables(spark, output_dir)
    activity_path = target.path("renter_activity")
    counts_path = f"{output_dir}/search_counts"
    is_app_event = col("channel").isin(*_APP_CHANNELS).eqNullSafe(True)

    events.convert_events(activity_df.filter(~is_app_event), activity_path)
    if not files.exists(spark, counts_path):
        refresh_search_counts(
            events.read_events(spark, activity_path), counts_path, run_ts - DAY
        )
    stream_df = replay_table(
        spark, tables.path("renter_activity"), schemas.ACTIVITY, output_dir
    )
    ingest_events(
        stream_df.filter(is_app_event), f"{output_dir}/stream", table_path=activity_path
    ).awaitTermination()
    loads.load_feeds(tables["export_lines"].filter(col("feed") == "activity"), target)

    unified_df = events.read_events(spark, activity_path)
    counts_df = refresh_search_counts(unified_df, counts_path, run_ts)
    audience_df = select_audience(
        profiles_df, target["renter_activity"], suppressions_df, run_ts
    )
    source_name = when(isnull("line_no"), col("file_name"))
    return (
        unified_df.groupBy("renter_id")
        .agg(
            count_if(source_name.startswith(events.CONVERTED_PREFIX)).alias(
                "converted_rows"
            ),
            count_if(source_name.startswith(events.STREAM_PREFIX)).alias(
                "streamed_rows"
            ),
            count("line_no").alias("loaded_rows"),
        )
        .join(counts_df.select("renter_id", "search_count"), "renter_id", "left")
        .join(
            renter_ids(audience_df).withColumn("in_audience", lit(True)),
            "renter_id",
            "left",
        )
        .fillna({"search_count": 0, "in_audience": False})
    )


def merge_suppression_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge exported opt-outs into a copy of the suppression list, keeping the earliest per key."""
    tables = Tables(spark, data_dir)
    target = _copy_tables_if_missing(tables, out_dir, "suppression_list")
    return loads.merge_suppression_feed(
        tables["export_lines"],
        target.versions("suppression_list"),
        f"{target.root}/quarantine",
    )


def merge_profile_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert exported profiles into a copy of the profile table."""
    tables = Tables(spark, data_dir)
    target = _copy_tables_if_missing(tables, out_dir, "renter_profiles")
    return loads.merge_profile_feed(
        tables["export_lines"],
        target.versions("renter_profiles"),
        f"{target.root}/quarantine",
    )


def audience_after_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load all pending exports into a copy of the tables and select the audience from that copy."""
    tables = Tables(spark, data_dir)
    target = _copy_tables_if_missing(tables, out_dir, *AUDIENCE_INPUTS)
    loads.load_feeds(tables["export_lines"], target)
    return select_audience(*target.audience_inputs(), run_ts)


def import_send_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse recipient send records from the legacy send log, quarantining malformed lines."""
    output_dir = out_dir or new_scratch_path(spark, "send_log")
    log_df = Tables(spark, data_dir)["send_log"]
    return loads.load_send_log(
        log_df, f"{output_dir}/recipients", f"{output_dir}/quarantine"
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export profiles, activity and suppressions to CSV, read them back and profile each column."""
    tables = Tables(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "export")

    def export_and_profile(name: str) -> DataFrame:
        round_trip_df = csv_round_trip(
            tables[name], f"{output_dir}/{name}", schemas.TABLES[name]
        )
        return profile_columns(round_trip_df).select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(export_and_profile, AUDIENCE_INPUTS))


def input_quality_report(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Validate the four source tables' schemas and count duplicate, missing and invalid values."""
    tables = Tables(spark, data_dir)
    tables.check(*TIME_COLUMNS)
    return input_quality({name: tables[name] for name in TIME_COLUMNS}, run_ts)
