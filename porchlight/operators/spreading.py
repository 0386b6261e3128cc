"""Size partitions by expected downstream data volume, which shuffle statistics do not reflect."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

TARGET_PARTITION_BYTES = 128 * 2**20

# Smaller partitions do not justify the overhead of a task and a file, even if cores are idle.
_MIN_PARTITION_BYTES = 8 * 2**20

# Sorting this many snapshot rows takes about 200 MB.
TARGET_PARTITION_ROWS = 1_000_000


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Count ``df`` and return the partitions needed for about ``TARGET_PARTITION_ROWS`` rows each.

    Returns None if the session's shuffle partitions are sufficient, so that adaptive query
    execution (AQE) can still coalesce small partitions. AQE never splits large partitions in a
    sort or an aggregation.
    """
    num_partitions = math.ceil(df.count() / TARGET_PARTITION_ROWS)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return num_partitions if num_partitions > shuffle_partitions else None


def repartition_by_day(
    df: DataFrame,
    key: str,
    day_sizes: DataFrame,
    target_bytes: int = TARGET_PARTITION_BYTES,
) -> DataFrame:
    """Repartition ``df`` by day into partitions of about ``target_bytes`` or less.

    ``day_sizes`` holds the ``bytes`` per ``run_date``. It is collected to the driver, but has only
    one row per day. Days are mapped to consecutive byte ranges and the total is divided evenly, so
    small days share a partition and large days are split by the hash of ``key``. The sizes only
    affect partition assignment; no rows are dropped.
    """
    spark = df.sparkSession
    sizes = (
        day_sizes.filter(col("bytes") > 0)
        .select(col("run_date").alias("_day"), col("bytes").alias("_bytes"))
        .toArrow()
        .sort_by("_day")
    )
    *offsets, total_bytes = accumulate(sizes["_bytes"].to_pylist(), initial=0)
    day_ranges = spark.createDataFrame(
        sizes.append_column("_start", pa.array(offsets, pa.int64()))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_PARTITION_BYTES
    )
    num_partitions = max(1, parallelism, math.ceil(total_bytes / target_bytes))
    offset = col("_start") + pmod(xxhash64(key), col("_bytes"))
    part_id = call_function(
        "div", zeroifnull(offset), lit(total_bytes // num_partitions + 1)
    )
    return (
        df.join(broadcast(day_ranges), col("run_date").eqNullSafe(col("_day")), "left")
        .repartitionById(num_partitions, part_id.cast("int"))
        .select(*df.columns)
    )
