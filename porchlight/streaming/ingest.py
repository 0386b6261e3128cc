"""Ingest a stream of renter events into the date-partitioned activity table, exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from porchlight import schemas
from porchlight.functions.times import utc_date
from porchlight.sources.events import (
    STREAM_PREFIX,
    append_events,
    read_events,
    scan_events,
)
from porchlight.sources.tables import append_to, exclude_stored_rows, scan_or_empty
from porchlight.streaming.runner import for_each_batch

STORED = "STORED"

QUARANTINED_EVENTS = schemas.columns(
    schemas.ACTIVITY,
    file_name=schemas.STRING,
    event_date=schemas.DATE,
    verdict=schemas.STRING,
)


def event_validation_status() -> Column:
    """Return ``STORED`` for a valid event, otherwise the code of the first failed check."""
    return (
        when(isnull("event_timestamp"), "NO_TIME")
        .when(isnull("renter_id"), "NO_RENTER")
        .when(col("event_type").isin(*schemas.EVENT_TYPES), STORED)
        .otherwise("BAD_TYPE")
    )


def ingest_events(
    events: DataFrame,
    folder: str,
    interval: str | None = None,
    *,
    table_path: str | None = None,
) -> StreamingQuery:
    """Append valid events to the activity table and quarantine invalid ones under ``folder``.

    ``table_path`` may be the table that exports are loaded into; by default it is under ``folder``.
    Every row is tagged with its micro-batch. Only the first micro-batch after startup can be a
    retry, so it appends only the rows that have not been written yet.
    """
    spark, table_path = events.sparkSession, table_path or f"{folder}/events"
    may_be_retry = True

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        batch_tag = lit(f"{STREAM_PREFIX}{folder.rstrip('/')}#{batch_id}")
        validated = batch.withColumns(
            {
                "file_name": batch_tag,
                "event_date": utc_date("event_timestamp"),
                "verdict": event_validation_status(),
            }
        ).select(*QUARANTINED_EVENTS.names)
        valid = validated.filter(col("verdict") == STORED).drop("verdict")
        invalid = validated.filter(col("verdict") != STORED)
        if may_be_retry:
            is_current_batch = col("file_name") == batch_tag
            valid = exclude_stored_rows(
                valid, scan_events(spark, table_path).filter(is_current_batch)
            )
            invalid = exclude_stored_rows(
                invalid, read_quarantined_events(spark, folder).filter(is_current_batch)
            )
        append_events(valid, table_path)
        append_to(invalid.write, f"{folder}/quarantine")
        may_be_retry = False

    return for_each_batch(events, process_batch, folder, interval)


def read_ingested_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event table of a stream that uses the default ``table_path``."""
    return read_events(spark, f"{folder}/events")


def read_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined events, with the rejection reason in ``verdict``."""
    return scan_or_empty(spark, f"{folder}/quarantine", QUARANTINED_EVENTS)
