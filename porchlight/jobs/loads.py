"""Jobs that ingest exports and logs into tables and quarantine invalid records."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from porchlight import schemas
from porchlight.frames import conform_to_schema, collect_distinct_dates
from porchlight.operators.batch_log import (
    RECIPIENT_DELIVERIES,
    build_recipient_deliveries,
)
from porchlight.operators.joins import join_lookup
from porchlight.operators.merges import (
    apply_profile_changes,
    merge_suppressions,
    profile_changes,
)
from porchlight.operators.spreading import TARGET_PARTITION_BYTES
from porchlight.schemas import BIGINT, BOOLEAN, STRING, columns
from porchlight.scratch import materialize
from porchlight.sources import files
from porchlight.sources.events import append_events, scan_events
from porchlight.sources.exports import LOADED, parse_exports
from porchlight.sources.send_log import (
    ENTRY_PREFIXES,
    select_malformed_lines,
    parse_send_log,
    extract_recipients,
)
from porchlight.sources.tables import (
    Tables,
    append_new,
    append_to,
    scan_days,
    scan_or_empty,
)
from porchlight.sources.versioned import VersionedTable

LINE_KEY_COLUMNS = ["file_name", "line_no"]

# Profiles loaded from an export record their source file and line number.
_MERGED_PROFILES_SCHEMA = columns(schemas.PROFILES, file_name=STRING, line_no=BIGINT)

_MANIFEST_SCHEMA = columns(file_name=STRING, finished=BOOLEAN)


def quarantine(parsed_df: DataFrame, path: str) -> DataFrame:
    """Idempotently append rejected lines to the quarantine table and return the full table."""
    rejected_df = parsed_df.filter(col("verdict") != LOADED).select(
        *LINE_KEY_COLUMNS, "line", "verdict"
    )
    return append_new(rejected_df, path, LINE_KEY_COLUMNS)


def _filter_loaded_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("verdict") == LOADED).drop("line", "verdict")


def load_exports(
    export_lines: DataFrame, feed: str, path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Append a feed's new lines to the typed table or the quarantine table, and return both."""
    parsed_df = materialize(parse_exports(export_lines, feed))
    return append_new(
        _filter_loaded_records(parsed_df), path, LINE_KEY_COLUMNS
    ), quarantine(parsed_df, quarantine_path)


def _extract_keyed_records(
    export_lines: DataFrame, feed: str, quarantine_path: str
) -> DataFrame:
    """Return a feed's valid records that have a ``renter_id`` and quarantine the rest."""
    verdict = col("verdict")
    is_missing_id = (verdict == LOADED) & isnull("renter_id")
    parsed_df = parse_exports(export_lines, feed)
    validated_df = materialize(
        parsed_df.withColumn("verdict", when(is_missing_id, "NO_ID").otherwise(verdict))
    )
    quarantine(validated_df, quarantine_path)
    return _filter_loaded_records(validated_df)


def merge_suppression_feed(
    export_lines: DataFrame, table: VersionedTable, quarantine_path: str
) -> DataFrame:
    """Merge exported opt-outs into the suppression list and return it with each row's ``origin``."""
    updates_df = _extract_keyed_records(export_lines, "suppressions", quarantine_path)
    merged_df = materialize(merge_suppressions(table.read(), updates_df))
    table.replace(merged_df)
    return merged_df


def merge_profile_feed(
    export_lines: DataFrame, table: VersionedTable, quarantine_path: str
) -> DataFrame:
    """Upsert exported profiles and return the table with the ``action`` applied to each row.

    A profile is only overwritten by the same or a later source line, regardless of load order, so
    a stale export cannot restore withdrawn consent.
    """
    table = replace(table, schema=_MERGED_PROFILES_SCHEMA)
    updates_df = _extract_keyed_records(export_lines, "profiles", quarantine_path)
    existing_df = table.read()
    changes_df = materialize(profile_changes(existing_df, updates_df))
    table.replace(apply_profile_changes(existing_df, changes_df))
    actions_df = changes_df.select("renter_id", "action")
    merged_df = join_lookup(
        table.read().drop(*LINE_KEY_COLUMNS), actions_df, "renter_id", "left"
    )
    return merged_df.fillna({"action": "KEPT"})


def load_activity_feed(
    export_lines: DataFrame, path: str, quarantine_path: str, manifest_path: str
) -> None:
    """Append events from export files that have not been loaded yet.

    The manifest records each file before and after loading it. The event table is scanned for
    already written lines only after an interrupted load, so retries neither lose nor duplicate
    events.
    """
    spark = export_lines.sparkSession
    activity_lines_df = export_lines.filter(col("feed") == "activity")
    manifest_df = scan_or_empty(spark, manifest_path, _MANIFEST_SCHEMA)
    file_status_df = manifest_df.groupBy("file_name").agg(
        F.max("finished").alias("finished")
    )
    pending_df = materialize(
        activity_lines_df.select("file_name")
        .distinct()
        .join(file_status_df, "file_name", "left")
        .filter(~col("finished").eqNullSafe(True))
    )
    pending_count, interrupted_count = pending_df.agg(
        count("*"), count("finished")
    ).first()
    if not pending_count:
        return

    def append_to_manifest(finished: bool) -> None:
        append_to(
            conform_to_schema(pending_df, _MANIFEST_SCHEMA, finished=finished).write,
            manifest_path,
        )

    append_to_manifest(finished=False)
    parsed_df = materialize(
        parse_exports(
            join_lookup(activity_lines_df, pending_df, "file_name", "semi"), "activity"
        )
    )
    events_df = _filter_loaded_records(parsed_df)
    if interrupted_count:
        loaded_keys_df = join_lookup(
            scan_events(spark, path).select(*LINE_KEY_COLUMNS),
            pending_df,
            "file_name",
            "semi",
        )
        events_df = events_df.join(loaded_keys_df, LINE_KEY_COLUMNS, "left_anti")
    append_events(events_df, path)
    quarantine(parsed_df, quarantine_path)
    append_to_manifest(finished=True)


def load_feeds(export_lines: DataFrame, tables: Tables) -> None:
    """Update the audience input tables, skipping feeds that have no lines.

    Suppressions load first so that a partial failure errs on the side of not messaging.
    Rejected lines are stored by feed under ``quarantine``. Files can safely be replayed or loaded
    out of order.
    """

    def has_lines(feed: str) -> bool:
        return not export_lines.filter(col("feed") == feed).isEmpty()

    quarantine_root = f"{tables.root}/quarantine"
    if has_lines("suppressions"):
        suppression_table = tables.versions("suppression_list")
        merge_suppression_feed(
            export_lines, suppression_table, f"{quarantine_root}/suppressions"
        )
    if has_lines("profiles"):
        merge_profile_feed(
            export_lines,
            tables.versions("renter_profiles"),
            f"{quarantine_root}/profiles",
        )
    if has_lines("activity"):
        events_path = tables.path("renter_activity")
        load_activity_feed(
            export_lines,
            events_path,
            f"{quarantine_root}/activity",
            f"{tables.root}/loaded_files",
        )


def load_send_log(
    send_log: DataFrame,
    path: str,
    quarantine_path: str,
    entry_prefixes: Mapping[str, str] = ENTRY_PREFIXES,
) -> DataFrame:
    """Append the recipients of new log entries to a table and return the full table.

    ``entry_prefixes`` defines the log entry prefix for each outcome.
    """
    parsed_df = materialize(parse_send_log(send_log, entry_prefixes))
    quarantine(select_malformed_lines(parsed_df), quarantine_path)
    return append_new(
        extract_recipients(parsed_df), path, [*LINE_KEY_COLUMNS, "position"]
    )


def load_batch_log(
    send_batches: DataFrame,
    provider_calls: DataFrame,
    path: str,
    task_bytes: int = TARGET_PARTITION_BYTES,
) -> DataFrame:
    """Append new batches to the recipient deliveries table and return the full table.

    Each write task handles up to roughly ``task_bytes`` of delivery rows.
    """
    spark = send_batches.sparkSession
    if files.exists(spark, path):
        existing_df = scan_days(
            spark, path, RECIPIENT_DELIVERIES, collect_distinct_dates(send_batches)
        )
        loaded_batch_ids_df = existing_df.filter(col("position") == 1).select(
            "batch_id"
        )
        send_batches = join_lookup(
            send_batches, loaded_batch_ids_df, "batch_id", "left_anti"
        )
    deliveries_df = build_recipient_deliveries(send_batches, provider_calls, task_bytes)
    append_to(deliveries_df.write.partitionBy("run_date"), path)
    return scan_or_empty(spark, path, RECIPIENT_DELIVERIES)
