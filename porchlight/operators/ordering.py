"""Row numbering and running aggregates that scale to groups of any size.

A window function processes each group in a single task. These operators use range partitioning to
spread a large group over many tasks, then propagate one summary row per partition across the
boundaries. Boundaries are sampled, so the partitioned data is materialized before it is reused.

Rows with identical sort keys cannot be split across partitions. Aggregate them first.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from porchlight.scratch import materialize


class NumberedRows(NamedTuple):
    """A DataFrame with a ``row_no`` column, and the row count of its largest numbered group."""

    rows: DataFrame
    length: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    per_day: str | None = None,
    ranges: int | None = None,
) -> NumberedRows:
    """Assign consecutive zero-based row numbers in the given order.

    ``per_day`` names a non-null date column; numbering restarts for each date. Only one row per
    partition and date is collected and broadcast, regardless of table size.
    ``ranges`` is the number of range partitions to sort into; by default Spark chooses it.
    """
    date_cols = [per_day] if per_day else []
    sort_cols = [*date_cols, *order_by]
    if ranges:
        sorted_df = df.repartitionByRange(ranges, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    else:
        sorted_df = df.orderBy(*sort_cols)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    keys = ["_range", *date_cols]
    partition_stats = (
        indexed.groupBy(*keys)
        .agg(F.min("_place").alias("first_place"), count("*").alias("rows"))
        .toArrow()
        .sort_by("first_place")
    )
    row_counts, offset_values = Counter(), []
    for stats in partition_stats.to_pylist():
        day = stats.get(per_day)
        offset_values.append(row_counts[day] - stats["first_place"])
        row_counts[day] += stats["rows"]
    offsets = partition_stats.select(keys).append_column(
        "_shift", pa.array(offset_values, pa.int64())
    )
    numbered = indexed.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), keys
    ).select(*df.columns, (col("_place") + col("_shift")).alias("row_no"))
    return NumberedRows(numbered, max(row_counts.values(), default=0))


def running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, including the current row.

    ``sums`` and ``maxima`` map output column names to source column names. Null values are
    ignored. The ``group_by`` columns must not be null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, source) for name, source in sums.items()}
    aggs |= {name: (F.max, source) for name, source in maxima.items()}
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = ["_range", *group_by]

    range_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition, since only its first group can start in an earlier partition.
    prefix_aggs = (
        partitioned.groupBy(*partition_keys)
        .agg(*(agg_fn(source).alias(name) for name, (agg_fn, source) in aggs.items()))
        .select(
            *partition_keys,
            lag("_range").over(range_window).alias("_previous"),
            *(
                agg_fn(name).over(preceding).alias(f"_{name}")
                for name, (agg_fn, _) in aggs.items()
            ),
        )
        .filter(isnotnull("_previous"))
    )

    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_aggs = {
        name: agg_fn(source).over(window) for name, (agg_fn, source) in aggs.items()
    }
    # Repartition by ID, since the window's default hash partitioning would give some tasks
    # several ranges.
    return (
        partitioned.repartitionById(
            max(1, partitioned.rdd.getNumPartitions()), "_range"
        )
        .withColumns(local_aggs)
        .join(broadcast(prefix_aggs), partition_keys, "left")
        .select(
            *df.columns,
            *((zeroifnull(name) + zeroifnull(f"_{name}")).alias(name) for name in sums),
            *(greatest(name, f"_{name}").alias(name) for name in maxima),
        )
    )


def assign_chunks(df: DataFrame, order_by: Sequence[str], chunk_size: int) -> DataFrame:
    """Add a ``chunk`` ID that increases in sort order, with at most ``chunk_size`` rows per chunk.

    The IDs are non-consecutive and non-deterministic, so evaluate the result only once.
    """
    chunk_id = call_function("div", monotonically_increasing_id(), lit(chunk_size))
    return df.orderBy(*order_by).withColumn("chunk", chunk_id)
