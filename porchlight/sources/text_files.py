"""Read text files as numbered lines, the input format for exports and legacy send logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from porchlight import schemas
from porchlight.frames import conform_to_schema
from porchlight.operators.joins import join_lookup
from porchlight.scratch import stage_to_parquet
from porchlight.sources import files
from porchlight.sources.exports import FEEDS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a directory's files, with its ``file_name`` and 1-based ``line_no``.

    Large files are split into blocks and read in parallel. Lines are numbered within each block,
    then offset by the line count of the preceding blocks.
    """
    block_keys = ["file_name", "file_block_start"]
    lines_df = stage_to_parquet(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in block_keys),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    line_count = count("*")
    prior_count = (
        F.sum(line_count).over(Window.partitionBy(block_keys[0]).orderBy(block_keys[1]))
        - line_count
    )
    offsets_df = lines_df.groupBy(*block_keys).agg(
        (prior_count + 1 - F.min("place")).alias("shift")
    )
    return join_lookup(lines_df, offsets_df, block_keys).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line"
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lines from the ``profiles``, ``activity`` and ``suppressions`` subdirectories.

    Each record must be a single line, so an unclosed quote cannot corrupt subsequent records. The
    trade-off is that records with embedded line breaks are quarantined.
    """
    feed_dfs = [
        conform_to_schema(
            read_lines(spark, f"{path}/{feed}"), schemas.EXPORT_LINES, feed=feed
        )
        for feed in FEEDS
        if files.exists(spark, f"{path}/{feed}")
    ]
    if not feed_dfs:
        raise FileNotFoundError(f"{path} has none of the folders {', '.join(FEEDS)}.")
    return reduce(DataFrame.union, feed_dfs)
