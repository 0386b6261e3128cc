import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from porchlight import schemas
from porchlight.delivery.clocks import VirtualClock
from porchlight.delivery.waves import SendStopped
from porchlight.jobs import backlog
from porchlight.jobs.campaign import (
    DailyRun,
    NothingDelivered,
    run_campaign,
    run_scored_campaign,
)
from porchlight.operators.alerts import alert_episodes, missing_heartbeats
from porchlight.operators.batch_log import run_summaries
from porchlight.operators.metrics import collapse_metrics
from porchlight.sources.tables import SchemaMismatch
from tests.clients import FakeProvider
from tests.rows import (
    NOW,
    TODAY,
    ago,
    make_batch_log_row,
    make_eligible_renters,
    create_df,
    make_renter_ids,
    make_snapshot_rows,
    collect_records,
    score,
    values,
)


def read_run_log(campaign):
    return campaign.spark.read.parquet(campaign.run_log_path)


def test_stopped_run_resumes_on_restart(make_tables, campaign, tmp_path):
    provider = FakeProvider(tmp_path)
    notifications = []
    sender = provider.sender(batch_size=10)
    run = DailyRun(
        make_tables(**make_eligible_renters(45)),
        campaign,
        NOW,
        sender,
        notify=notifications.append,
    )
    stopping_sender = replace(sender, should_stop=lambda batch_no, _: batch_no >= 2)

    with pytest.raises(SendStopped):
        run_campaign(replace(run, sender=stopping_sender))
    assert provider.renter_ids() == make_renter_ids(20)
    run_campaign(run)
    last_result = run_campaign(run)

    assert provider.renter_ids() == make_renter_ids(45)
    assert last_result.snapshot.count() == 45
    assert values(read_run_log(campaign), "already_sent", "total_sent") == [
        (20, 25),
        (45, 0),
    ]
    summaries = [json.loads(message) for message in notifications]
    assert [(s["audience_size"], s["total_sent"]) for s in summaries] == [
        (45, 25),
        (45, 0),
    ]


def test_audience_size_anomaly_against_campaign_history_blocks_delivery(
    make_tables, campaign, tmp_path
):
    yesterday_provider = FakeProvider(tmp_path)
    today_provider = FakeProvider(tmp_path)
    run_campaign(
        DailyRun(
            make_tables(**make_eligible_renters(4)),
            campaign,
            ago(1),
            yesterday_provider.sender(),
        )
    )
    anomalous_tables = make_tables(**make_eligible_renters(9))
    result = run_campaign(
        DailyRun(anomalous_tables, campaign, NOW, today_provider.sender())
    )

    assert result.reason == "ANOMALY_RATIO: total_today=9, avg=4.00, ratio=2.25"
    assert (yesterday_provider.renter_ids(), today_provider.calls()) == (
        make_renter_ids(4),
        [],
    )
    logged_runs = values(read_run_log(campaign), "gate_status", "total_sent")
    assert logged_runs == [("ANOMALY_RATIO", 0), ("OK", 4)]


def test_empty_audience_blocks_delivery(make_tables, campaign, tmp_path):
    result = run_campaign(
        DailyRun(make_tables(), campaign, NOW, FakeProvider(tmp_path).sender())
    )
    assert values(result.summary, "gate_status", "batches", "elapsed_seconds") == [
        ("EMPTY", 0, 0)
    ]


def test_run_log_write_failure_raises_without_notifying(
    make_tables, campaign, tmp_path
):
    Path(campaign.root).mkdir()
    Path(campaign.run_log_path).write_text("a file where the folder should be")
    notifications = []
    run = DailyRun(
        make_tables(),
        campaign,
        NOW,
        FakeProvider(tmp_path).sender(),
        notify=notifications.append,
    )
    with pytest.raises(Py4JJavaError):
        run_campaign(run)
    assert notifications == []


def test_suppression_list_missing_renter_id_column_fails_run(
    make_tables, campaign, tmp_path
):
    tables = make_tables(**make_eligible_renters(3))
    provider = FakeProvider(tmp_path)
    pq.write_table(
        pa.table({"user_id": make_renter_ids(3)}), tables.path("suppression_list")
    )
    with pytest.raises(SchemaMismatch, match="renter_id is missing"):
        run_campaign(DailyRun(tables, campaign, NOW, provider.sender()))
    assert provider.calls() == []


@pytest.mark.parametrize(
    ("min_coverage", "status", "order"),
    [(0.5, "OK", ["r00003", "r00002", "r00000", "r00001"]), (0.51, "LOW_COVERAGE", [])],
)
def test_scored_run_requires_min_coverage_and_sends_highest_scores_first(
    make_tables, campaign, tmp_path, min_coverage, status, order
):
    scores = [
        score("r00003", 0.7, NOW),
        score("r00001", None, NOW),
        score("r00002", 0.4, ago(1)),
    ]
    tables = make_tables(**make_eligible_renters(4), renter_send_scores=scores)
    provider = FakeProvider(tmp_path)
    result = run_scored_campaign(
        DailyRun(tables, campaign, NOW, provider.sender()), min_coverage
    )
    assert (result.coverage, result.gate_status) == (0.5, status)
    assert [row["renter_id"] for row in provider.recipients()] == order


def test_backlog_records_blocked_day_and_delivers_later_days(spark, campaign, tmp_path):
    sizes = {ago(2).date(): 4, ago(1).date(): 9, TODAY: 5}
    rows = [
        row
        for run_date, size in sizes.items()
        for row in make_snapshot_rows(size, run_date)
    ]
    snapshots = create_df(spark, schemas.SNAPSHOTS, rows)
    provider = FakeProvider(tmp_path)
    backlog.deliver_validated_days(snapshots, campaign, provider.sender(), "run")

    assert provider.renter_ids() == sorted(make_renter_ids(4) + make_renter_ids(5))
    assert values(read_run_log(campaign), "run_date", "total_sent") == [
        (ago(2).date(), 4),
        (TODAY, 5),
    ]
    [(blocked_date, reason)] = values(
        spark.read.parquet(campaign.blocked_days_path), "run_date", "reason"
    )
    assert blocked_date == ago(1).date() and reason.startswith("ANOMALY_RATIO")


def test_next_backlog_run_retries_undelivered_batches(spark, campaign, tmp_path):
    snapshots = create_df(
        spark,
        schemas.SNAPSHOTS,
        make_snapshot_rows(3, ago(1).date()) + make_snapshot_rows(3),
    )
    failing_sender = FakeProvider(tmp_path, {1: [500]}).sender(batch_size=2)
    backlog.deliver_backlog(snapshots, campaign, failing_sender, "first", TODAY)

    undelivered_df = backlog.get_undelivered_rows(snapshots, campaign)
    provider = FakeProvider(tmp_path)
    assert values(undelivered_df, "run_date", "renter_id") == [
        (ago(1).date(), "r00002"),
        (TODAY, "r00000"),
    ]
    backlog.deliver_backlog(
        undelivered_df, campaign, provider.sender(), "second", TODAY
    )
    assert provider.renter_ids() == ["r00000", "r00002"]
    assert backlog.get_undelivered_rows(snapshots, campaign).isEmpty()


def test_retry_queue_is_overwritten_and_used_by_next_send(spark, make_tables, campaign):
    def enqueue_failures(failed_ids):
        log_rows = [make_batch_log_row(1, failed_ids, status_code=None)]
        tables = make_tables(**make_eligible_renters(3), send_batches=log_rows)
        backlog.queue_failed_recipients(tables, campaign, tables["send_batches"], NOW)

    enqueue_failures(["r00000"])
    enqueue_failures(["r00001", "no longer eligible"])
    retry_df = backlog.get_retry_queue_rows(
        create_df(spark, schemas.SNAPSHOTS, make_snapshot_rows(3)), campaign
    )
    assert values(retry_df, "renter_id") == [("r00001",)]


def test_failed_recipients_are_logged_queued_and_retried_first(
    make_tables, campaign, tmp_path
):
    tables = make_tables(**make_eligible_renters(5))
    failing_sender = FakeProvider(tmp_path, {1: [503]}).sender(batch_size=3)
    first_result = run_campaign(DailyRun(tables, campaign, ago(1), failing_sender))

    batch_log = campaign.read_batch_log()
    assert batch_log.dtypes == tables["send_batches"].dtypes
    assert [row["recipients"] for row in collect_records(batch_log, "status_code")] == [
        make_renter_ids(3),
        make_renter_ids(5)[3:],
    ]
    summary_columns = (
        "run_id",
        "batches",
        "total_sent",
        "total_failed",
        "total_skipped",
    )
    assert values(run_summaries(batch_log), *summary_columns) == values(
        first_result.summary, *summary_columns
    )

    provider = FakeProvider(tmp_path)
    run_campaign(DailyRun(tables, campaign, NOW, provider.sender()))
    assert [row["renter_id"] for row in provider.recipients()] == make_renter_ids(5)[
        3:
    ] + make_renter_ids(3)


def test_run_with_no_deliveries_queues_all_recipients_before_raising(
    make_tables, campaign, tmp_path
):
    def run(size, run_ts, status):
        sender = FakeProvider(tmp_path, default=status).sender(
            clock=VirtualClock(run_ts)
        )
        run_campaign(
            DailyRun(
                make_tables(**make_eligible_renters(size)), campaign, run_ts, sender
            )
        )

    for run_ts in (ago(1), ago(1, minutes=-5)):
        with pytest.raises(NothingDelivered):
            run(3, run_ts, 503)
    assert (
        values(campaign.retry_queue.read(), "status_code", "failures") == [(503, 2)] * 3
    )
    assert values(read_run_log(campaign), "total_failed") == [(3,), (3,)]
    run(2, NOW, 200)
    assert values(campaign.retry_queue.read(), "renter_id", "failures") == [
        ("r00002", 2)
    ]


def test_runs_emit_metrics_used_by_monitors(make_tables, campaign, tmp_path):
    for run_ts, size in ((ago(1), 4), (NOW, 9)):
        sender = FakeProvider(tmp_path, {0: [429, 200]}).sender(
            clock=VirtualClock(run_ts)
        )
        run_campaign(
            DailyRun(
                make_tables(**make_eligible_renters(size)), campaign, run_ts, sender
            )
        )

    metrics = campaign.read_metrics()
    first_day_metrics = collapse_metrics(metrics).filter(
        "execution_date = '2026-04-28'"
    )
    assert dict(values(first_day_metrics, "metric", "gauge_value")) == {
        "audience.size": 4,
        "dagrun.completed": 1,
        "dagrun.duration": 0,
        "esp.error_rate": 0,
        "esp.rate_limit_hits": 1,
        "esp.send.failed": 0,
        "esp.send.skipped": 1,
        "esp.send.success": 4,
    }
    assert values(alert_episodes(metrics), "dag_id", "rule") == [
        ("winback", "ratio_high")
    ]
    assert values(missing_heartbeats(metrics, NOW), "gap_start", "still_open") == [
        (ago(1), True)
    ]
