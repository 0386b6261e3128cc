"""Boundary tests for alerts, heartbeats and SLA deadlines, with hand-computed expected results."""

from datetime import timedelta

from porchlight import schemas
from porchlight.operators import alerts, metrics, size_trends, task_runs
from tests.rows import NOW, MICROSECOND, TODAY, ago, create_df, point, values

MINUTE = timedelta(minutes=1)


def create_metric_points_df(spark, *rows):
    return create_df(spark, schemas.METRIC_POINTS, rows)


def make_task_attempt(task, state, finished_at, try_number=1, run_id="daily"):
    """Build a task attempt row that was scheduled and started four hours ago."""
    return {
        "campaign_id": "winback",
        "run_id": run_id,
        "task": task,
        "try_number": try_number,
        "scheduled_at": ago(hours=4),
        "started_at": ago(hours=4),
        "finished_at": finished_at,
        "state": state,
    }


def test_consecutive_firing_minutes_merge_into_one_episode(spark):
    z_scores = {0: -4.0, 5: 5.0, 11: 3.5, 30: 3.0, 40: float("inf")}
    rows = [point("audience.z_score", NOW + n * MINUTE, z) for n, z in z_scores.items()]
    episodes = alerts.alert_episodes(create_metric_points_df(spark, *rows))
    assert values(episodes, "fired_at", "cleared_at", "minutes", "worst_mean") == [
        (NOW + MINUTE, NOW + 11 * MINUTE, 10, 5.0),
        (NOW + 12 * MINUTE, NOW + 17 * MINUTE, 5, 3.5),
    ]


def test_heartbeat_gap_must_exceed_one_hour(spark):
    heartbeats = [
        ago(hours=3) - MICROSECOND,
        ago(hours=2),
        ago(hours=1),
        NOW + MICROSECOND,
    ]
    rows = [point("dagrun.completed", ts) for ts in heartbeats] + [
        point("other", NOW, dag_id="mute")
    ]
    gaps = alerts.missing_heartbeats(create_metric_points_df(spark, *rows), NOW)
    assert values(gaps, "dag_id", "gap_start", "gap_end", "still_open") == [
        ("mute", None, NOW, True),
        ("winback", heartbeats[0], heartbeats[1], False),
    ]


def test_retry_double_counts_counter_but_not_gauge(spark):
    tags = {"tags": ["execution_date=d", "dag_id=first", "dag_id=second"]}
    points = [point("sent", ago(hours=1), 90.0) | tags, point("sent", NOW, 80.0) | tags]
    aggregated_df = metrics.collapse_metrics(
        create_metric_points_df(spark, *points, point("sent", NOW))
    )
    assert values(aggregated_df, "dag_id", "counter_value", "gauge_value") == [
        ("first", 170, 80)
    ]


def test_anomaly_band_and_forecast_exclude_missing_days(spark):
    size_by_age = {5: 90.0, 4: 100.0, 3: 110.0, 1: 130.0}
    points = [
        point("audience.size", ago(age), size) for age, size in size_by_age.items()
    ]
    sizes = size_trends.daily_sizes(create_metric_points_df(spark, *points))

    band = values(size_trends.rolling_anomaly_band(sizes), "day", "expected", "verdict")
    assert band[1] == (ago(4).date(), 90, "NO_BASELINE")
    assert band[3] == (ago(1).date(), 100, "ABOVE")
    [(forecast,)] = values(size_trends.forecast_sizes(sizes, TODAY), "forecast_size")
    assert round(forecast, 6) == 140


def test_task_finishing_at_deadline_meets_sla(spark):
    deadline = ago(hours=1)
    attempts = [
        make_task_attempt("segment", "success", deadline),
        make_task_attempt("validate", "failed", ago(hours=3)),
        make_task_attempt("validate", "success", deadline + MICROSECOND, try_number=2),
        make_task_attempt("deliver", "success", NOW + MICROSECOND),
    ]
    breaches = task_runs.sla_breaches(
        create_df(spark, schemas.TASK_RUNS, attempts), NOW
    )
    assert values(breaches, "late_tasks", "unfinished_count") == [
        ("deliver,validate", 1)
    ]


def test_run_status_uses_latest_task_attempt(spark):
    attempts = [
        make_task_attempt("segment", "failed", ago(hours=3, minutes=50)),
        make_task_attempt("segment", "success", ago(hours=3, minutes=30), try_number=2),
        make_task_attempt("segment", "success", NOW, run_id="waiting"),
        make_task_attempt("validate", None, None, run_id="waiting"),
    ]
    no_batches = create_df(spark, schemas.SEND_BATCHES, [])
    status = task_runs.run_status(
        create_df(spark, schemas.TASK_RUNS, attempts), no_batches
    )
    assert values(status, "run_state", "duration_seconds", "slow", "retries") == [
        ("SUCCESS", 1800, False, 1),
        ("UNFINISHED", None, False, 0),
    ]
