"""Run status, SLA and reliability reports from the scheduler's task attempt history.

Attempts are first aggregated to one row per run and task; each run has only a few tasks.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from porchlight.functions.times import instant, to_micros, seconds_between, utc_date
from porchlight.operators.batch_log import (
    RUN_KEY,
    delivery_totals,
    distinct_batches_with_size,
)
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import running_aggregates


def _last_attempt_value(value: Column) -> Column:
    return max_by(value, "try_number")


def run_status(
    task_runs: DataFrame, send_batches: DataFrame, slow_threshold_seconds: float = 1800
) -> DataFrame:
    """Summarize each run's state, duration, retries and delivery totals.

    A task's state is taken from its last attempt.
    """
    state = col("state")
    timestamp_aggs = [
        F.min("scheduled_at").alias("scheduled_at"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
    ]
    tasks = task_runs.groupBy(*RUN_KEY, "task").agg(
        _last_attempt_value(state.isin("failed", "upstream_failed")).alias("failed"),
        _last_attempt_value(state.eqNullSafe("success")).alias("succeeded"),
        count_if(col("try_number") > 1).alias("retries"),
        *timestamp_aggs,
    )
    run_state = (
        when(bool_or("failed"), "FAILED")
        .when(bool_and("succeeded"), "SUCCESS")
        .otherwise("UNFINISHED")
    )
    runs = tasks.groupBy(*RUN_KEY).agg(
        run_state.alias("run_state"), F.sum("retries").alias("retries"), *timestamp_aggs
    )
    has_ended = col("run_state") != "UNFINISHED"
    duration = when(has_ended, seconds_between("started_at", "finished_at"))
    delivery_counts = delivery_totals(distinct_batches_with_size(send_batches), RUN_KEY)
    return runs.join(delivery_counts, list(RUN_KEY), "left").select(
        *RUN_KEY,
        "scheduled_at",
        "run_state",
        duration.alias("duration_seconds"),
        coalesce(duration > slow_threshold_seconds, lit(False)).alias("slow"),
        "retries",
        zeroifnull("total_sent").alias("total_sent"),
        zeroifnull("total_failed").alias("total_failed"),
    )


def sla_breaches(
    task_runs: DataFrame, as_of: datetime, sla: timedelta = timedelta(hours=3)
) -> DataFrame:
    """List each run's tasks that had not succeeded within ``sla`` of the run's scheduled time."""
    now = instant(as_of)
    finished_at = col("finished_at")
    succeeded = (col("state") == "success") & (finished_at <= now)
    tasks = task_runs.groupBy(*RUN_KEY, "task").agg(
        F.min("scheduled_at").alias("scheduled_at"),
        F.min(when(succeeded, finished_at)).alias("done_at"),
    )
    runs = tasks.groupBy(*RUN_KEY).agg(
        timestamp_micros(unix_micros(F.min("scheduled_at")) + to_micros(sla)).alias(
            "deadline"
        ),
        sort_array(collect_list(struct("task", "done_at"))).alias("tasks"),
    )
    overdue = F.filter(
        "tasks", lambda task: coalesce(task["done_at"], now) > col("deadline")
    )
    unfinished = F.filter("late", lambda task: task["done_at"].isNull())
    return (
        runs.withColumn("late", overdue)
        .filter(size("late") > 0)
        .select(
            *RUN_KEY,
            "deadline",
            array_join("late.task", ",").alias("late_tasks"),
            size("late").cast("long").alias("late_count"),
            size(unfinished).cast("long").alias("unfinished_count"),
        )
    )


def task_reliability(task_runs: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Compute retry counts, retry outcomes and exact duration percentiles per day and task."""
    state, attempts = col("state"), col("tries")
    duration = when(state == "success", seconds_between("started_at", "finished_at"))
    task_instances = task_runs.groupBy(*RUN_KEY, "task").agg(
        utc_date(F.min("scheduled_at")).alias("day"),
        F.max("try_number").alias("tries"),
        _last_attempt_value(state == "success").alias("succeeded"),
        _last_attempt_value(state == "failed").alias("failed"),
        _last_attempt_value(duration).alias("seconds"),
    )
    group_cols = ["day", "task"]
    count_aggs = {
        "instances": count("*"),
        "retried": count_if(attempts > 1),
        "recovered": count_if((attempts > 1) & col("succeeded")),
        "exhausted": count_if((attempts >= max_attempts) & col("failed")),
    }
    histogram = task_instances.groupBy(*group_cols, "seconds").agg(
        count("seconds").alias("timed"),
        *(expr.alias(name) for name, expr in count_aggs.items()),
    )
    cumulative = running_aggregates(
        histogram, group_cols, ["seconds"], sums={"place": "timed"}
    )
    group_totals = cumulative.groupBy(*group_cols).agg(
        F.sum("timed").alias("all_timed")
    )

    def percentile(percent: int) -> Column:
        reaches_rank = col("place") * 100 >= col("all_timed") * percent
        return F.min(when(reaches_rank, col("seconds")))

    return (
        join_lookup(cumulative, group_totals, group_cols)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
        )
    )
