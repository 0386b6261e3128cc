"""Assign batches to tasks and split large sends across Spark jobs.

The number of sending tasks caps the number of in-flight batches, so it cannot scale with the
audience. Each task sorts its entire input, once for sending and again for the ledger. A large send
is therefore split into segments: one Spark job each, in which every task processes the next part
of its queue.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, unix_date

from porchlight.delivery.worker import Assignment
from porchlight.operators.batching import Batches
from porchlight.operators.ordering import running_aggregates
from porchlight.scratch import get_scratch_dir
from porchlight.sources import files
from porchlight.sources.tables import scan_table

# A segment (``_leg``) consists of whole slices (``_piece``): consecutive batches in a task's queue.
_SLICE_KEYS = ["lane", "series", "_piece"]
_SLICES_PER_SEGMENT = 10


def assign_lanes(batches: Batches, assignment: Assignment) -> DataFrame:
    """Add the ``lane``, ``series`` and sending ``task`` columns to each recipient row."""
    num_tasks = assignment.tasks
    lane_length = assignment.sender.lane_length
    # When batch numbers restart at 0 each day, the date disambiguates batches with the same number
    # and prevents low-volume days from skewing the load toward the first tasks.
    series = unix_date("run_date") if "run_date" in batches.key else lit(0)
    if lane_length:
        lane = call_function("div", col("batch_no"), lit(lane_length)) + series
    else:
        lane = pmod(col("batch_no") + series, lit(num_tasks))
    task_id = pmod(lane, lit(num_tasks)).cast("int")
    return batches.rows.withColumns({"lane": lane, "series": series, "task": task_id})


def split_into_segments(wave: Batches, assignment: Assignment) -> Iterator[Batches]:
    """Split a wave into segments of about ``recipients_per_task`` recipients per task.

    Each batch keeps its task, lane and send order. Each segment is written to its own directory so
    that it scans only its own rows, and remains readable until iteration ends.
    """
    sender = assignment.sender
    spark = wave.rows.sparkSession
    limit = max(sender.recipients_per_task, sender.batch_size)
    assigned_df = assign_lanes(wave, assignment)
    num_batches = min(wave.count, sender.wave_size or wave.count)
    fits_one_job = (
        "run_date" not in wave.key and num_batches * sender.batch_size <= limit
    )
    if (
        fits_one_job
        or assigned_df.groupBy("task").count().filter(col("count") > limit).isEmpty()
    ):
        yield wave
        return

    slice_length = max(1, limit // (sender.batch_size * _SLICES_PER_SEGMENT))
    slice_id = call_function("div", col("batch_no"), lit(slice_length))
    assigned_df = assigned_df.withColumn("_piece", slice_id)
    with files.working_folder(spark, get_scratch_dir(spark)) as tmp_dir:
        # Round-trip the schedule through Parquet so the broadcast decision uses its actual size.
        _assign_segments(assigned_df, limit).write.parquet(f"{tmp_dir}/schedule")
        schedule_df = spark.read.parquet(f"{tmp_dir}/schedule")
        df = assigned_df.join(schedule_df, _SLICE_KEYS).select(
            *wave.rows.columns, "_leg"
        )
        df.write.partitionBy("_leg").option("maxRecordsPerFile", limit).parquet(
            f"{tmp_dir}/rows"
        )
        for (segment_id,) in sorted(schedule_df.select("_leg").distinct().collect()):
            segment_df = scan_table(
                spark, f"{tmp_dir}/rows/_leg={segment_id}", wave.rows.schema
            )
            yield replace(wave, rows=segment_df)


def _assign_segments(assigned_df: DataFrame, limit: int) -> DataFrame:
    """Assign each slice a segment (``_leg``) from the count of earlier recipients in its task."""
    slices_df = assigned_df.groupBy("task", *_SLICE_KEYS).count()
    cumulative_df = running_aggregates(
        slices_df, ["task"], _SLICE_KEYS, sums={"so_far": "count"}
    )
    segment_id = call_function("div", col("so_far") - col("count"), lit(limit))
    return cumulative_df.select(*_SLICE_KEYS, segment_id.alias("_leg"))
