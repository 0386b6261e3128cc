"""The activity table that table conversions, export loads and the event stream all append to.

The table is plain Parquet partitioned by ``event_date``. Each append is a load with a sequential
``landing_no``, so incremental readers can identify new rows regardless of event time. Concurrent
writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from porchlight import schemas
from porchlight.frames import conform_to_schema
from porchlight.functions.times import utc_date
from porchlight.schemas import BIGINT, DATE, STRING, columns
from porchlight.sources import files
from porchlight.sources.tables import (
    append_to,
    date_partitioned_writer,
    exclude_stored_rows,
    scan_or_empty,
)

# ``file_name`` identifies an event's source. ``line_no`` is only set for events from an export.
PARTITIONED_ACTIVITY = columns(
    schemas.ACTIVITY,
    file_name=STRING,
    line_no=BIGINT,
    landing_no=BIGINT,
    event_date=DATE,
)
CONVERTED_PREFIX = "converted:"
STREAM_PREFIX = "stream:"


def append_events(events: DataFrame, path: str) -> None:
    """Append events as the next load, partitioned by UTC event date."""
    spark = events.sparkSession
    # Spark cannot read a mix of partitioned and unpartitioned files, or of stream and batch output.
    valid_prefixes = ("event_date=", "_landings", "_SUCCESS", "_temporary", ".")
    if not all(
        name.startswith(valid_prefixes) for name in files.list_names(spark, path)
    ):
        raise ValueError(
            f"{path} was not made by append_events; convert it into a new table."
        )
    load_no = _last_committed_load(spark, path) + 1
    dated_df = events.withColumn("event_date", utc_date("event_timestamp"))
    append_to(
        date_partitioned_writer(
            conform_to_schema(dated_df, PARTITIONED_ACTIVITY, landing_no=load_no),
            "event_date",
        ),
        path,
    )
    files.touch(spark, f"{path}/_landings/{load_no}")


def append_events_once(events: DataFrame, path: str, source: str) -> None:
    """Idempotently append all events from ``source``, skipping rows an earlier attempt wrote."""
    incoming_df = events.select(*schemas.ACTIVITY.names, lit(source).alias("file_name"))
    existing_df = scan_events(events.sparkSession, path).filter(
        col("file_name") == source
    )
    append_events(exclude_stored_rows(incoming_df, existing_df), path)


def convert_events(source_df: DataFrame, path: str, source_name: str = "") -> None:
    """Idempotently copy all rows of an existing table into the partitioned activity table.

    Use a distinct ``source_name`` for each table when converting several into the same target.
    """
    append_events_once(source_df, path, CONVERTED_PREFIX + source_name)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events from all committed loads."""
    last_load_no = _last_committed_load(spark, path)
    return scan_events(spark, path).filter(col("landing_no") <= last_load_no)


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read all events, including those of an interrupted load, which the next load will commit."""
    return scan_or_empty(spark, path, PARTITIONED_ACTIVITY)


def _last_committed_load(spark: SparkSession, path: str) -> int:
    return files.find_last_sequence_number(spark, f"{path}/_landings")
