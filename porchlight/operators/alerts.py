"""Alert rules over metric points, and detection of missing campaign heartbeats."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    session_window,
    struct,
    when,
)

from porchlight.functions.times import HOUR, instant, seconds_between, time_slot
from porchlight.operators.metrics import (
    AUDIENCE_RATIO,
    AUDIENCE_Z_SCORE,
    RUN_COMPLETED,
    RUN_DURATION,
    filter_finite_points,
    with_tags,
)


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires while a metric's trailing mean is strictly above ``limit``.

    With ``below``, it fires strictly below the limit instead. With ``absolute``, it compares the
    absolute value of the mean.
    """

    name: str
    metric: str
    limit: float
    below: bool = False
    absolute: bool = False

    def is_reached_between(self, low: Column, high: Column) -> Column:
        """Return whether any mean from ``low`` to ``high`` would reach or cross the limit."""
        if self.absolute:
            low, high = greatest(low, -high, lit(0.0)), greatest(-low, high)
        return low <= self.limit if self.below else high >= self.limit

    def judge(self, mean: Column) -> Column:
        """Return a struct of the rule's metadata, evaluated ``reading`` and ``firing`` flag."""
        reading = F.abs(mean) if self.absolute else mean
        firing = reading < self.limit if self.below else reading > self.limit
        return struct(
            lit(self.name).alias("rule"),
            lit(self.metric).alias("rule_metric"),
            lit(self.below).alias("lower_is_worse"),
            reading.alias("reading"),
            firing.alias("firing"),
        )


# The standard latency and audience alerts.
DEFAULT_ALERTS = (
    AlertRule("slow_run", RUN_DURATION, 1800),
    AlertRule("ratio_high", AUDIENCE_RATIO, 2),
    AlertRule("ratio_low", AUDIENCE_RATIO, 0.5, below=True),
    AlertRule("z_score", AUDIENCE_Z_SCORE, 3, absolute=True),
)


def evaluate_rules(
    points: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_ALERTS,
    window: str = "5 minutes",
    slide: str = "1 minute",
) -> DataFrame:
    """Evaluate every rule in every non-empty sliding window.

    Returns both firing and non-firing rows. Supports streaming DataFrames.
    """
    return (
        with_tags(
            filter_finite_points(points, *(rule.metric for rule in rules)), "dag_id"
        )
        .groupBy("dag_id", "metric", F.window("ts", window, slide))
        .agg(
            count("*").alias("points"),
            avg("value").alias("mean_value"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .select("*", inline(array(*(rule.judge(col("mean_value")) for rule in rules))))
        .filter(col("metric") == col("rule_metric"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window", "metric", "rule_metric")
    )


def may_have_fired(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate for the :func:`evaluate_rules` rows that may have fired at some point.

    It is false only for rows that could not have fired, whatever order their points arrived in.
    """
    condition = col("firing")
    for rule in rules:
        limit_reached = rule.is_reached_between(col("lowest"), col("highest"))
        condition |= (col("rule") == rule.name) & limit_reached
    return condition


def windowed_alerts(evaluations: DataFrame) -> DataFrame:
    """Return the firing rows of :func:`evaluate_rules`."""
    return evaluations.filter("firing").select(
        "dag_id", "rule", "window_start", "window_end", "points", "mean_value"
    )


def alert_episodes(
    points: DataFrame, rules: Sequence[AlertRule] = DEFAULT_ALERTS
) -> DataFrame:
    """Merge the consecutive minutes in which a rule fires into episodes.

    The session window gets at most one row per campaign, rule and minute, regardless of how many
    points are reported.
    """
    worst_mean = when(F.max("lower_is_worse"), F.min("reading")).otherwise(
        F.max("reading")
    )
    return (
        evaluate_rules(points, rules)
        .filter("firing")
        .groupBy(
            "dag_id", "rule", session_window("window_end", "1 minute").alias("episode")
        )
        .agg(count("*").alias("minutes"), worst_mean.alias("worst_mean"))
        .select(
            "dag_id",
            "rule",
            col("episode.start").alias("fired_at"),
            col("episode.end").alias("cleared_at"),
            "minutes",
            "worst_mean",
        )
    )


def heartbeat_time() -> Column:
    """Return a point's timestamp if it reports a completed run, otherwise null."""
    return when(col("metric") == RUN_COMPLETED, col("ts"))


def missing_heartbeats(
    points: DataFrame, as_of: datetime, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap`` with no completed run, including those open at ``as_of``.

    Heartbeats in the same ``max_gap``-wide time slot cannot be too far apart, so only the first
    and last of each slot are compared. A campaign that never completed gets a null ``gap_start``.
    """
    heartbeat_ts = heartbeat_time()
    slots = (
        with_tags(points.filter(col("ts") <= instant(as_of)), "dag_id")
        .groupBy("dag_id", time_slot(heartbeat_ts, max_gap).alias("slot"))
        .agg(
            F.min(heartbeat_ts).alias("first_beat"),
            F.max(heartbeat_ts).alias("gap_start"),
        )
    )
    next_heartbeat = lead("first_beat").over(
        Window.partitionBy("dag_id").orderBy("slot")
    )
    gap_end = coalesce("next_beat", instant(as_of))
    exceeds_max_gap = col("gap_seconds") > max_gap.total_seconds()
    return (
        slots.withColumn("next_beat", next_heartbeat)
        .select(
            "dag_id",
            "gap_start",
            gap_end.alias("gap_end"),
            seconds_between("gap_start", gap_end).alias("gap_seconds"),
            isnull("next_beat").alias("still_open"),
        )
        .filter(exceeds_max_gap | (isnull("gap_start") & col("still_open")))
    )
