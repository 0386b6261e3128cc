"""The snapshot table: one audience per day, partitioned as ``_rows/run_date=YYYY-MM-DD``.

Overwrites never delete data. New rows are written to separate ``version=`` partitions, and a marker
in ``_versions`` then commits all affected dates atomically. An interrupted write therefore leaves
the previous snapshots intact, and a send that is reading one is unaffected. Superseded partitions
are no longer read and can be expired. Concurrent writers are not supported.

A reader that ignored the commit markers would see renters who have since opted out. To prevent
this, the data is hidden from Spark's file discovery, and reading the table directly fails on a
notice file that explains how to read it.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from porchlight.functions.times import DAY, date_range
from porchlight.schemas import AUDIENCE, DATE, STRING, columns
from porchlight.sources import files
from porchlight.sources.tables import append_to, day_partition_path, scan_partitions

_NOTICE_NAME = "READ_WITH_PORCHLIGHT.txt"
_NOTICE = (
    "This table keeps superseded versions. Read it with porchlight.sources.snapshots, whose\n"
    "folders_in_force names the plain Parquet folders that other tools should read.\n"
)


def overwrite_days(df: DataFrame, path: str, start: date, end: date) -> None:
    """Overwrite only the date partitions from ``start`` to ``end``, inclusive, with ``df``.

    Dates in the range that have no rows are cleared, so that a stale audience is not sent.
    """
    spark = df.sparkSession
    markers_dir = f"{path}/_versions"
    version_numbers = (
        int(name.split("-")[0]) for name in files.list_names(spark, markers_dir)
    )
    version = f"{1 + max(version_numbers, default=0):010d}-{uuid.uuid4().hex[:8]}"
    new_df = df.filter(col("run_date").between(start, end)).withColumn(
        "version", lit(version)
    )
    if not files.exists(spark, f"{path}/{_NOTICE_NAME}"):
        files.write_text(spark, f"{path}/{_NOTICE_NAME}", _NOTICE)
    writer = new_df.hint("rebalance", "run_date").write.partitionBy(
        "run_date", "version"
    )
    append_to(writer, _data_dir(path))
    files.touch(spark, f"{markers_dir}/{version}_{start}_{end}")


def write_snapshot(audience: DataFrame, path: str, run_date: date) -> None:
    """Write ``audience`` as the snapshot for ``run_date``, overwriting only that date."""
    overwrite_days(
        audience.withColumn("run_date", lit(run_date)), path, run_date, run_date
    )


def import_snapshots(df: DataFrame, path: str) -> None:
    """Import historical audiences, such as ``audience_stage``, overwriting their date range."""
    start, end = df.agg(F.min("run_date"), F.max("run_date")).first()
    if start is not None:
        overwrite_days(df, path, start, end)


def list_current_partitions(
    spark: SparkSession, path: str, start: date = date.min, end: date = date.max
) -> list[str]:
    """Return the current Parquet partition path of each non-empty date from ``start`` to ``end``."""
    latest_versions = {}
    for marker in files.list_names(spark, f"{path}/_versions"):
        version, *bounds = marker.split("_")
        marker_start, marker_end = map(date.fromisoformat, bounds)
        latest_versions |= dict.fromkeys(
            date_range(max(start, marker_start), min(end, marker_end)), version
        )
    data_dir = _data_dir(path)
    partitions = (
        f"{day_partition_path(data_dir, day)}/version={version}"
        for day, version in latest_versions.items()
    )
    return [partition for partition in partitions if files.exists(spark, partition)]


def _data_dir(path: str) -> str:
    return f"{path}/_rows"


def _scan_snapshots(
    spark: SparkSession, path: str, schema: StructType, partitions: list[str]
) -> DataFrame:
    partitioned_schema = columns(schema, run_date=DATE, version=STRING)
    return scan_partitions(spark, _data_dir(path), partitioned_schema, partitions).drop(
        "version"
    )


def read_snapshots(
    spark: SparkSession, path: str, schema: StructType = AUDIENCE
) -> DataFrame:
    """Read the current snapshots for all dates, with the ``schema`` columns and ``run_date``."""
    return _scan_snapshots(spark, path, schema, list_current_partitions(spark, path))


def read_snapshot(
    spark: SparkSession, path: str, run_date: date, schema: StructType = AUDIENCE
) -> DataFrame:
    """Read the audience snapshot for one date, without the ``run_date`` column."""
    partitions = list_current_partitions(spark, path, run_date, run_date)
    return _scan_snapshots(spark, path, schema, partitions).drop("run_date")


def read_snapshot_range(
    spark: SparkSession, path: str, run_date: date, lookback_days: int = 30
) -> DataFrame:
    """Read the snapshots for ``run_date`` and the preceding ``lookback_days`` days."""
    partitions = list_current_partitions(
        spark, path, run_date - lookback_days * DAY, run_date
    )
    return _scan_snapshots(spark, path, AUDIENCE, partitions)
