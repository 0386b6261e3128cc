"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from porchlight.sources import files
from porchlight.sources.tables import scan_table
from porchlight.sources.versioned import VersionedTable

# Use several files per micro-batch so that tasks can read it in parallel.
_FILES_PER_MICRO_BATCH = 8


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its partitions."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.names)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    folder: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a stored table as a stream, reading new data in about ``num_batches`` micro-batches.

    A file stream reads whole files, and a table may have only one. Each call therefore splits any
    files not yet staged into smaller ones under ``folder``, and the stream reads those. If the
    batch count does not matter, use :func:`read_stream` to stream a directory without copying it.
    """
    staging_dir = f"{folder}/replayed"
    staged_paths = [
        f"{staging_dir}/{name}"
        for name in files.list_names(spark, staging_dir)
        if name[0].isdigit()
    ]
    new_rows = scan_table(spark, path, schema).select(
        *schema.names, "_metadata.file_path"
    )
    if staged_paths:
        processed_files = (
            spark.read.parquet(*staged_paths).select("file_path").distinct().collect()
        )
        new_rows = new_rows.filter(
            ~col("file_path").isin([name for (name,) in processed_files])
        )
    if row_count := new_rows.count():
        staged_paths.append(f"{staging_dir}/{len(staged_paths):010d}")
        rows_per_file = math.ceil(row_count / (num_batches * _FILES_PER_MICRO_BATCH))
        with files.appearing_at(spark, staged_paths[-1]) as temp_path:
            new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
    file_count = (
        len(scan_table(spark, staged_paths[-1], schema).inputFiles())
        if staged_paths
        else 0
    )
    return read_stream(
        spark, f"{staging_dir}/[0-9]*", schema, math.ceil(file_count / num_batches)
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, at least once.

    The query triggers every ``interval``. Without one, it processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(handler).trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def upsert_stream(
    aggregates: DataFrame, table: VersionedTable, interval: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation. Batch retries are idempotent."""
    return for_each_batch(
        aggregates, lambda batch, _: table.upsert(batch), table.path, interval
    )
