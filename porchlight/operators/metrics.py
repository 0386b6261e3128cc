"""Build and aggregate the metrics reported by campaign runs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
)

from porchlight.functions.tags import run_tags, tag_value
from porchlight.operators.batch_log import RUN_KEY, error_rate, totals_with_calls
from porchlight.operators.validation import daily_totals, validate_days

# Metric names reported by runs.
AUDIENCE_SIZE = "audience.size"
AUDIENCE_RATIO = "audience.ratio_to_avg"
AUDIENCE_Z_SCORE = "audience.z_score"
SEND_SUCCESS = "esp.send.success"
SEND_FAILED = "esp.send.failed"
SEND_SKIPPED = "esp.send.skipped"
ERROR_RATE = "esp.error_rate"
RATE_LIMIT_HITS = "esp.rate_limit_hits"
RUN_DURATION = "dagrun.duration"
RUN_COMPLETED = "dagrun.completed"

_RUN_DAY_KEY = (*RUN_KEY, "run_date")


def with_tags(points: DataFrame, *names: str) -> DataFrame:
    """Extract the named tags into columns, dropping data points that lack any of them."""
    return points.withColumns({name: tag_value(name) for name in names}).dropna(
        subset=names
    )


def filter_finite_points(points: DataFrame, *metrics: str) -> DataFrame:
    """Keep data points with a finite value, optionally restricted to the given ``metrics``."""
    finite_points = points.filter(F.abs("value") < float("inf"))
    return (
        finite_points.filter(col("metric").isin(*metrics)) if metrics else finite_points
    )


def run_metrics(
    send_batches: DataFrame, provider_calls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Apply :func:`build_tagged_metrics` to a campaign's logged runs, given its ``snapshots``."""
    run_totals = totals_with_calls(send_batches, provider_calls, _RUN_DAY_KEY)
    validated = validate_days(run_totals, daily_totals(snapshots))
    return build_tagged_metrics(
        validated.withColumnRenamed("total_today", "audience_size")
    )


def build_tagged_metrics(
    runs: DataFrame, extra_metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpivot each run into eight audience and delivery metric rows, plus any ``extra_metrics``."""
    metrics = {
        AUDIENCE_SIZE: col("audience_size"),
        AUDIENCE_RATIO: col("ratio"),
        AUDIENCE_Z_SCORE: col("z_score"),
        SEND_SUCCESS: col("total_sent"),
        SEND_FAILED: col("total_failed"),
        SEND_SKIPPED: col("total_skipped"),
        ERROR_RATE: error_rate(),
        RATE_LIMIT_HITS: col("rate_limit_hits"),
        **(extra_metrics or {}),
    }
    values = array(*(value.cast("double") for value in metrics.values()))
    return runs.select(
        *_RUN_DAY_KEY,
        explode(map_from_arrays(lit(list(metrics)), values)).alias("metric", "value"),
        run_tags(*map(col, _RUN_DAY_KEY)).alias("tags"),
    )


def collapse_metrics(points: DataFrame) -> DataFrame:
    """Aggregate to one row per campaign, day and metric, with both counter and gauge values.

    The counter sums all values, including those re-emitted by retries; the gauge keeps the latest.
    """
    latest = F.max(struct("ts", "value"))
    return (
        with_tags(filter_finite_points(points), "dag_id", "execution_date")
        .groupBy("dag_id", "execution_date", "metric")
        .agg(
            count("*").alias("reports"),
            F.sum("value").alias("counter_value"),
            latest["value"].alias("gauge_value"),
            latest["ts"].alias("last_reported_at"),
        )
    )


def detect_repeat_runs(points: DataFrame) -> DataFrame:
    """Return the campaign days that reported metrics under more than one run ID."""
    run_ids = sort_array(collect_set("run_id"))
    return (
        with_tags(points, "dag_id", "run_id", "execution_date")
        .groupBy("dag_id", "execution_date")
        .agg(
            size(run_ids).cast("long").alias("runs"),
            array_join(run_ids, ",").alias("run_ids"),
            F.min("ts").alias("first_reported_at"),
            F.max("ts").alias("last_reported_at"),
        )
        .filter(col("runs") > 1)
    )
