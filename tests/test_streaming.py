"""Behaviour between the portions of a stream. Final results are compared with SQL elsewhere."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from porchlight import schemas
from porchlight.operators.alerts import AlertRule, missing_heartbeats, windowed_alerts
from porchlight.plans import streams
from porchlight.plans.catalog import duckdb_sql
from porchlight.sources.versioned import VersionedTable
from porchlight.streaming import audience, delivery, gauges, ingest, watchdog
from porchlight.streaming.runner import for_each_batch, read_stream, replay_table
from tests.clients import FakeProvider
from tests.comparing import assert_same_rows, run_duckdb
from tests.rows import (
    NOW,
    ago,
    make_batch_log_row,
    event,
    create_df,
    make_renter_ids,
    make_snapshot_row,
    point,
    profile,
    score,
    values,
)


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = f"{folder}/inbox"
        self.schema = schema

    def add(self, *rows):
        create_df(self.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return read_stream(self.spark, self.path, self.schema)


def run_and_crash_after_write(monkeypatch, owner, name, start):
    """Run a stream that dies right after a write, before its checkpoint can record the batch."""
    write = getattr(owner, name)

    def write_and_crash(*args, **options):
        write(*args, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, name, write_and_crash)
        start().awaitTermination()


def test_scores_survive_a_crash_and_a_late_older_score(spark, tmp_path, monkeypatch):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.SCORES)
    folder = f"{tmp_path}/job"
    stream = inbox.add(score("r1", 0.9, NOW))
    run_and_crash_after_write(
        monkeypatch,
        VersionedTable,
        "upsert",
        lambda: gauges.track_scores(stream, folder),
    )
    gauges.track_scores(
        inbox.add(score("r1", 0.1, ago(300))), folder
    ).awaitTermination()
    table = gauges.score_table(spark, folder).read()
    assert values(table, "score_bucket", "scores_seen") == [("HIGH", 2)]


def test_a_renter_joins_with_the_third_search_even_across_a_crash(
    spark, tmp_path, monkeypatch
):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.ACTIVITY)
    folder = f"{tmp_path}/job"
    profiles = create_df(spark, schemas.PROFILES, [profile()] * 2)
    standing = profiles, create_df(spark, schemas.SUPPRESSIONS, [])

    def start(*rows):
        return audience.track_audience(inbox.add(*rows), *standing, NOW, folder)

    def members():
        return values(
            audience.read_live_audience(spark, folder), "search_count", "qualified_at"
        )

    run_and_crash_after_write(
        monkeypatch, VersionedTable, "upsert", lambda: start(*[event(at=ago(5))] * 2)
    )
    start().awaitTermination()
    assert members() == []
    start(event(at=ago(1))).awaitTermination()
    assert members() == [(3, ago(1))]
    start(event(at=ago(80))).awaitTermination()
    assert members() == [(4, ago(5))]


def test_a_late_point_can_undo_an_alert(spark, tmp_path):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.METRIC_POINTS)
    folder = f"{tmp_path}/job"
    firing = []
    for duration in (2000.0, 1600.0):
        stream = inbox.add(
            point("dagrun.duration", ago(9), duration), point("other", NOW)
        )
        gauges.track_alerts(stream, folder).awaitTermination()
        firing.append(windowed_alerts(gauges.alert_table(spark, folder).read()).count())
    assert firing == [5, 0]

    gauges.track_alerts(
        inbox.add(point("dagrun.duration", ago(3), 5.0)), folder
    ).awaitTermination()
    assert (
        gauges.alert_table(spark, folder).read().count() == 5
    ), "quiet windows are not stored"


def test_an_alert_is_undone_even_if_no_single_point_was_past_its_limit(spark, tmp_path):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.METRIC_POINTS)
    folder = f"{tmp_path}/job"
    rules = [AlertRule("stalled", "growth", 1, below=True, absolute=True)]
    firing = []
    for readings in ([-5.0, 5.0], [90.0]):
        stream = inbox.add(*(point("growth", ago(9), reading) for reading in readings))
        gauges.track_alerts(stream, folder, rules=rules).awaitTermination()
        firing.append(windowed_alerts(gauges.alert_table(spark, folder).read()).count())
    assert firing == [5, 0]


def test_a_limit_on_lateness_lets_old_state_go(spark, tmp_path):
    jobs = {
        gauges.track_alerts: (
            schemas.METRIC_POINTS,
            lambda _, at: point("dagrun.duration", at),
            5,
        ),
        gauges.track_deliveries: (
            schemas.SEND_BATCHES,
            lambda n, at: make_batch_log_row(n, ["a"], at),
            1,
        ),
    }
    for job, (schema, row, old_rows) in jobs.items():
        folder = tmp_path / job.__name__
        stream = ParquetStreamSource(spark, folder, schema).add(
            row(1, ago(9)), row(2, NOW)
        )
        query = job(stream, f"{folder}/job", max_lateness="1 day")
        query.awaitTermination()
        operators = [
            state for step in query.recentProgress for state in step.stateOperators
        ]
        assert sum(state.numRowsRemoved for state in operators) == old_rows


def test_a_stopped_replay_goes_on_from_its_checkpoint(
    spark, sample, tmp_path, monkeypatch
):
    def replay():
        return streams.stream_latest_scores(spark, sample.root, out_dir=str(tmp_path))

    expected = run_duckdb(duckdb_sql("stream_latest_scores"), sample.root)
    run_and_crash_after_write(monkeypatch, VersionedTable, "upsert", replay)
    assert (
        0 < gauges.score_table(spark, str(tmp_path)).read().count() < expected.num_rows
    )
    assert_same_rows(replay().toArrow(), expected)


def test_a_replayed_table_may_grow_between_restarts(spark, tmp_path):
    table = ParquetStreamSource(spark, tmp_path, schemas.ACTIVITY)
    folder = f"{tmp_path}/job"
    portions = []
    unused = iter(make_renter_ids(4 * 6))

    def take(rows, _):
        portions.append([row.renter_id for row in rows.collect()])

    table.add()
    for new_files in (0, 1, 1, 2, 0):
        for _ in range(new_files):
            table.add(*(event(next(unused)) for _ in range(6)))
        stream = replay_table(spark, table.path, schemas.ACTIVITY, folder)
        for_each_batch(stream, take, folder, None).awaitTermination()

    assert [len(portion) for portion in portions] == [2, 2, 2, 2, 2, 2, 4, 4, 4]
    assert sorted(
        renter_id for portion in portions for renter_id in portion
    ) == make_renter_ids(4 * 6)


@pytest.mark.parametrize("last_write", ["append_events", "append_to"])
def test_ingest_lands_events_once_under_their_own_date(
    spark, tmp_path, monkeypatch, last_write
):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.ACTIVITY)
    folder = f"{tmp_path}/job"
    stream = inbox.add(event(at=NOW), event(None))
    run_and_crash_after_write(
        monkeypatch, ingest, last_write, lambda: ingest.ingest_events(stream, folder)
    )
    for rows in ([], [event(at=NOW), event(at=ago(300))]):
        ingest.ingest_events(inbox.add(*rows), folder).awaitTermination()
    days = [ago(300).date(), NOW.date(), NOW.date()]
    assert values(ingest.read_ingested_events(spark, folder), "event_date") == [
        (day,) for day in days
    ]
    assert all(
        (tmp_path / "job" / "events" / f"event_date={day}").is_dir() for day in days
    )
    assert values(ingest.read_quarantined_events(spark, folder), "verdict") == [
        ("NO_RENTER",)
    ]


def test_delivery_resends_nothing_and_sees_new_opt_outs(
    spark, campaign, tmp_path, monkeypatch
):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.SNAPSHOTS)
    provider = FakeProvider(tmp_path)
    opt_outs = []

    def start(*rows):
        return delivery.start_delivery_stream(
            inbox.add(*rows),
            lambda: create_df(spark, schemas.SUPPRESSIONS, opt_outs),
            campaign,
            provider.sender(),
        )

    opt_outs.append({"renter_id": "gone"})
    first_rows = make_snapshot_row("a"), make_snapshot_row("gone")
    run_and_crash_after_write(
        monkeypatch, delivery, "send_and_record", lambda: start(*first_rows)
    )
    opt_outs.append({"renter_id": "b"})
    start(
        make_snapshot_row("a"), make_snapshot_row("b"), make_snapshot_row("c")
    ).awaitTermination()

    assert provider.renter_ids() == ["a", "c"]
    assert values(campaign.read_ledger(), "renter_id", "outcome") == [
        ("a", "SENT"),
        ("b", "SUPPRESSED"),
        ("c", "SENT"),
        ("gone", "SUPPRESSED"),
    ]


def test_the_watchdog_alerts_on_a_silent_stream_and_closes_the_alert(spark, tmp_path):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.METRIC_POINTS)
    folder = f"{tmp_path}/job"
    later = NOW + timedelta(minutes=61)
    times = [NOW + timedelta(hours=1)]
    notes = []

    def wait_for(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)

    query = watchdog.watch_for_dead_runs(
        inbox.add(point("dagrun.completed", NOW)),
        folder,
        "200 milliseconds",
        clock=lambda: times[-1],
        notify=lambda changes: notes.extend(
            values(changes, "silent_since", "closed_at")
        ),
    )
    try:
        wait_for(lambda: query.lastProgress)
        assert notes == [], "an hour exactly is not too long"
        times.append(later)
        wait_for(lambda: notes)
        inbox.add(point("dagrun.completed", later))
        alerts = watchdog.get_dead_run_alerts_table(spark, folder)
        wait_for(
            lambda: values(alerts.read(), "raised_at", "closed_at") == [(later, later)]
        )
    finally:
        query.stop()
    assert notes == [(NOW, None), (NOW, later)]


def test_a_heartbeat_counts_once_it_is_due_and_a_late_one_withdraws_an_alert(
    spark, tmp_path
):
    inbox = ParquetStreamSource(spark, tmp_path, schemas.METRIC_POINTS)
    folder = f"{tmp_path}/job"

    def alerts_at(minute, *beats):
        stream = inbox.add(
            *(point("dagrun.completed", ago(minutes=-beat)) for beat in beats)
        )
        now = ago(minutes=-minute)
        watchdog.watch_for_dead_runs(
            stream, folder, clock=lambda: now
        ).awaitTermination()
        alerts = watchdog.get_dead_run_alerts_table(spark, folder).read()
        return [
            (*(at and (at - NOW) // timedelta(minutes=1) for at in times), withdrawn)
            for *times, withdrawn in values(
                alerts, "silent_since", "closed_at", "withdrawn"
            )
        ]

    assert alerts_at(90, 0, 200) == [(0, None, False)]
    assert alerts_at(270) == [(0, 270, False), (200, None, False)]
    assert alerts_at(280, 250) == [(0, 270, False), (200, 280, True)]


@pytest.mark.parametrize("run_ts", [ago(14, hours=1), ago(20, hours=-2)])
def test_the_watchdog_agrees_with_the_batch_report_at_any_time(
    spark, larger_sample, run_ts
):
    alerts = streams.stream_dead_run_alerts(
        spark, larger_sample.root, run_ts=run_ts
    ).selectExpr(
        "dag_id",
        "if(ever_completed, silent_since, NULL) AS gap_start",
        "closed_at IS NULL AS still_open",
    )
    expected = values(
        missing_heartbeats(larger_sample["metric_points"], run_ts), *alerts.columns
    )
    assert (
        values(alerts.filter("still_open OR gap_start IS NOT NULL"), *alerts.columns)
        == expected
    )
    assert {still_open for _, _, still_open in expected} == {False, True}
