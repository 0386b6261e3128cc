"""Read Parquet tables with explicit schemas, and append to stored tables."""

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from porchlight import schemas
from porchlight.frames import create_empty_df
from porchlight.functions.times import as_utc, to_utc_date
from porchlight.sources import files
from porchlight.sources.versioned import VersionedTable

AUDIENCE_INPUTS = ("renter_profiles", "renter_activity", "suppression_list")
_MERGED_INPUTS = ("renter_profiles", "suppression_list")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema, failing if the table does not exist."""
    return spark.read.schema(schema).parquet(path)


def scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job-managed table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return scan_table(spark, path, schema)
    return create_empty_df(spark, schema)


def day_partition_path(path: str, run_date: date) -> str:
    """Return the path of a table's ``run_date`` partition."""
    return f"{path}/run_date={run_date.isoformat()}"


def scan_days(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date]
) -> DataFrame:
    """Read the given ``run_date`` partitions without listing files in the other partitions."""
    requested = (day_partition_path(path, day) for day in days)
    partitions = [
        partition for partition in requested if files.exists(spark, partition)
    ]
    return scan_partitions(spark, path, schema, partitions)


def scan_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partition directories of a table, including its partition columns."""
    if not partitions:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partitions)


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless the table has every declared column and type.

    A scan fills a missing column with nulls, which on the suppression list would mean that
    nobody is suppressed.
    """
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected}"
        for field in schema
        if actual_types.get(field.name) != (expected := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")


def date_partitioned_writer(df: DataFrame, date_col: str) -> DataFrameWriter:
    """Return a writer partitioned by ``date_col``.

    Rebalancing writes each small partition as one file and splits large ones across tasks.
    """
    return df.hint("rebalance", date_col).write.partitionBy(date_col)


def append_to(writer: DataFrameWriter, path: str) -> None:
    """Append to a Parquet table without committing output left behind by a killed application.

    Hadoop's committer publishes all completed tasks that share an application attempt ID. The ID
    defaults to 0, so each write uses a random one.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer.mode("append").options(**attempt_options).parquet(path)


def append_new(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table."""
    spark = df.sparkSession
    existing_df = scan_or_empty(spark, path, df.schema)
    new_df = df.join(existing_df, list(key_cols), "left_anti").select(*df.columns)
    append_to(new_df.write, path)
    return scan_table(spark, path, df.schema)


def exclude_stored_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Subtract the rows an earlier attempt wrote from ``df``, preserving duplicates (EXCEPT ALL)."""
    return (
        df if existing_df.isEmpty() else df.exceptAll(existing_df.select(*df.columns))
    )


def query_as_of(
    spark: SparkSession, sql: str, run_ts: datetime, **tables: DataFrame
) -> DataFrame:
    """Run SQL for a logical run time, bound as ``:run_timestamp`` and ``:run_date``.

    The query references the given DataFrames in braces, as in ``SELECT * FROM {profiles}``.
    """
    bindings = {"run_timestamp": as_utc(run_ts), "run_date": to_utc_date(run_ts)}
    return spark.sql(sql, args=bindings, **tables)


@dataclass(frozen=True)
class Tables:
    """The input tables under ``root``, each a Parquet file or directory named ``<table>.parquet``.

    Exports are merged into profiles and suppressions as new versions in ``<table>.versions``.
    Once a version exists, the latest one is read instead of the original table.
    """

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name), schemas.TABLES[name])

    def path(self, name: str) -> str:
        """Return the path of a table's current data."""
        table = self.versions(name)
        latest_path = table.whole_folder() if name in _MERGED_INPUTS else None
        return latest_path or table.origin

    def versions(self, name: str) -> VersionedTable:
        """Return a table as a :class:`VersionedTable` that a merge can overwrite."""
        stem = f"{self.root}/{name}"
        schema = schemas.TABLES[name]
        return VersionedTable(
            self.spark, f"{stem}.versions", schema, origin=f"{stem}.parquet"
        )

    def check(self, *names: str) -> None:
        """Raise :class:`SchemaMismatch` unless the named tables match their declared schemas."""
        for name in names:
            check_schema(self.spark, self.path(name), schemas.TABLES[name])

    def audience_inputs(self) -> tuple[DataFrame, ...]:
        """Return profiles, activity and suppressions, in the order the operators expect."""
        return tuple(self[name] for name in AUDIENCE_INPUTS)
