from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from porchlight import schemas
from porchlight.delivery import sending
from porchlight.delivery.clocks import Clock, FixedIntervalClock
from porchlight.delivery.journal import Journal
from porchlight.delivery.sandbox import OutageClient, make_dry_run_sender
from porchlight.delivery.settings import BreakerPolicy, RetryPolicy
from porchlight.delivery.waves import SendStopped
from porchlight.jobs import backlog
from porchlight.plans import campaigns
from porchlight.plans.catalog import duckdb_sql
from porchlight.scratch import get_scratch_dir
from porchlight.sources import files
from porchlight.sources.campaign import Campaign
from tests.clients import CRASH, CRASH_ONCE, RAISE, FakeProvider
from tests.comparing import assert_same_rows, run_duckdb
from tests.rows import (
    NOW,
    TODAY,
    ago,
    create_df,
    make_renter_ids,
    make_snapshot_row,
    make_snapshot_rows,
    collect_records,
    count_rows_per_task,
    values,
)


def run_delivery(campaign, sender, audience_size):
    snapshot = create_df(
        campaign.spark, schemas.SNAPSHOTS, make_snapshot_rows(audience_size)
    )
    return backlog.deliver_day(snapshot, campaign, sender, "run", TODAY)


def get_batch_outcomes(delivery):
    return [outcome for _, outcome in values(delivery.batches, "batch_no", "outcome")]


def test_client_receives_ordered_batches_of_complete_records(spark, campaign, tmp_path):
    provider = FakeProvider(tmp_path)
    rows = make_snapshot_rows(250) + [
        make_snapshot_row("r00000", last_login=ago(40), search_count=9)
    ]
    snapshot = create_df(spark, schemas.SNAPSHOTS, reversed(rows))
    backlog.deliver_day(snapshot, campaign, provider.sender(), "run", TODAY)

    calls = sorted(provider.calls(), key=lambda call: call["batch_no"])
    assert {call["campaign_id"] for call in calls} == {"winback"}
    assert [len(call["recipients"]) for call in calls] == [100, 100, 50]
    assert [
        row["renter_id"] for call in calls for row in call["recipients"]
    ] == make_renter_ids(250)
    assert len({row["idempotency_key"] for row in provider.recipients()}) == 250
    first_recipient = calls[0]["recipients"][0]
    assert list(first_recipient) == [*schemas.AUDIENCE.names, "idempotency_key"]
    assert (
        first_recipient["email"],
        first_recipient["last_login"],
        first_recipient["search_count"],
    ) == (None, str(ago(40)), 9)


def test_retry_counts_backoff_and_totals(campaign, tmp_path):
    responses = {
        1: [429, 429, 200],
        2: [429],
        3: [RAISE],
        4: [500],
        5: [202],
        6: [429, RAISE],
    }
    provider = FakeProvider(tmp_path, responses)
    delivery = run_delivery(campaign, provider.sender(batch_size=10), 65)

    batch_columns = (
        "batch_no",
        "calls",
        "rate_limit_hits",
        "status_code",
        "outcome",
        "base_wait_seconds",
    )
    assert values(delivery.batches, *batch_columns) == [
        (0, 1, 0, 200, "SENT", 0),
        (1, 3, 2, 200, "SENT", 1 + 2),
        (2, 5, 5, 429, "RATE_LIMITED", 1 + 2 + 4 + 8),
        (3, 5, 0, None, "FAILED", 2 + 4 + 8 + 16),
        (4, 1, 0, 500, "FAILED", 0),
        (5, 1, 0, 202, "FAILED", 0),
        (6, 5, 1, 429, "RATE_LIMITED", 1 + 4 + 8 + 16),
    ]
    batches = collect_records(delivery.batches, "batch_no")
    for batch in batches:
        jitter = batch["waited_seconds"] - batch["base_wait_seconds"]
        assert 0 <= jitter <= batch["rate_limit_hits"]
        assert bool(jitter) == bool(batch["rate_limit_hits"])
    assert (batches[0]["error_body"], batches[4]["error_body"]) == (
        None,
        '{"total_skipped": 1}',
    )
    assert "TimeoutError" in batches[3]["error"]
    summary_columns = (
        "batches",
        "calls",
        "total_sent",
        "total_failed",
        "total_skipped",
    )
    assert values(delivery.totals(), *summary_columns) == [(7, 21, 20, 45, 2)]
    assert len(provider.calls()) == 21, "reading the results must not send again"


def test_large_backlog_retries_within_task_size_and_concurrency_limits(
    spark, campaign, tmp_path
):
    provider = FakeProvider(
        tmp_path, {1: [429, 200], 7: [RAISE], 11: [429, RAISE, 500]}
    )
    sender = provider.sender(
        batch_size=5, concurrency=2, lane_length=2, recipients_per_task=15
    )
    snapshots = create_df(
        spark,
        schemas.SNAPSHOTS,
        make_snapshot_rows(31, ago(1).date()) + make_snapshot_rows(27),
    )
    delivery = backlog.deliver_backlog(snapshots, campaign, sender, "run", TODAY)

    expected_retries = {
        1: (5, 2, "SENT", 1),
        7: (5, 5, "FAILED", 30),
        11: (3, 3, "FAILED", 1 + 4),
    }
    actual = values(
        delivery.batches, "batch_no", "size", "calls", "outcome", "base_wait_seconds"
    )
    assert actual == [
        (batch_no, *expected_retries.get(batch_no, (5, 1, "SENT", 0)))
        for batch_no in range(12)
    ]
    assert values(campaign.undelivered.read(), "batch_no") == [(7,)] * 5 + [(11,)] * 3
    assert len(provider.calls()) == 19
    assert all(call["task"] == call["batch_no"] // 2 % 2 for call in provider.calls())
    assert sorted(count_rows_per_task(campaign.ledger_path)) == [13, 15, 15, 15]


def test_rerun_sends_only_to_undelivered_recipients(campaign, tmp_path):
    run_delivery(campaign, FakeProvider(tmp_path, {1: [503]}).sender(batch_size=10), 30)
    provider = FakeProvider(tmp_path)
    delivery = run_delivery(campaign, provider.sender(batch_size=10), 30)
    assert provider.renter_ids() == make_renter_ids(30)[10:20]
    assert values(delivery.totals(), "total_sent", "already_sent", "total_skipped") == [
        (10, 20, 1)
    ]


def test_malformed_response_fails_only_affected_batch(campaign, tmp_path):
    provider = FakeProvider(
        tmp_path, {0: [None], 1: ["fine"], 2: [None, 200], 3: [2**40]}
    )
    delivery = run_delivery(campaign, provider.sender(batch_size=1), 5)
    assert get_batch_outcomes(delivery) == [
        "FAILED",
        "FAILED",
        "SENT",
        "FAILED",
        "SENT",
    ]


def test_task_retry_repeats_only_last_call_with_same_idempotency_keys(
    campaign, tmp_path
):
    provider = FakeProvider(tmp_path, {3: [CRASH_ONCE]})
    delivery = run_delivery(campaign, provider.sender(batch_size=1, concurrency=1), 5)

    assert [call["batch_no"] for call in provider.calls()] == [0, 1, 2, 3, 3, 4]
    assert list(Path(campaign.journal_path).iterdir()) == []
    assert len({row["idempotency_key"] for row in provider.recipients()}) == 5
    assert values(delivery.ledger, "renter_id", "outcome") == [
        (renter_id, "SENT") for renter_id in make_renter_ids(5)
    ]


def test_shuffle_output_loss_between_waves_does_not_duplicate_sends(
    campaign, tmp_path, monkeypatch
):
    spark_env = campaign.spark._jvm.org.apache.spark.SparkEnv.get()
    original_append = sending.append_delivery_ledger

    def append_and_drop_shuffle_output(*args, **kwargs):
        original_append(*args, **kwargs)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(
        sending, "append_delivery_ledger", append_and_drop_shuffle_output
    )
    provider = FakeProvider(tmp_path)
    delivery = run_delivery(campaign, provider.sender(batch_size=2, wave_size=2), 9)

    assert values(delivery.ledger, "renter_id") == [
        (renter_id,) for renter_id in make_renter_ids(9)
    ]
    assert provider.renter_ids() == make_renter_ids(9)


@pytest.mark.parametrize("application_dies", [False, True])
def test_restart_after_crash_repeats_only_in_flight_calls(
    campaign, tmp_path, monkeypatch, application_dies
):
    crashing_provider = FakeProvider(tmp_path, {38: [CRASH]})
    with monkeypatch.context() as patch, pytest.raises(
        (Py4JJavaError, PySparkException)
    ):
        if application_dies:
            patch.setattr(sending, "recover_ledger", lambda *_, **__: None)
        run_delivery(campaign, crashing_provider.sender(), 6000)
    assert campaign.read_ledger().isEmpty() == application_dies
    [outcomes_dir] = Path(campaign.journal_path).glob("*/outcomes/2")
    (outcomes_dir / "batch-0-38").write_text(
        '{"lane": 2, "batch_no": 38, "renter_ids": ["r03800"], "ru'
    )

    provider = FakeProvider(tmp_path)
    for _ in range(2):
        run_delivery(campaign, provider.sender(), 6000)
    resent_ids = set(crashing_provider.renter_ids()) & set(provider.renter_ids())
    assert (
        set(make_renter_ids(6000)[3800:3900]) <= resent_ids
        and len(resent_ids) <= 4 * 100
    ), "a batch per lane"
    ledger_rows = values(campaign.read_ledger(), "renter_id", "outcome")
    assert ledger_rows == [(renter_id, "SENT") for renter_id in make_renter_ids(6000)]


def test_journal_is_disabled_for_unsupported_filesystem(caplog):
    journal = Journal.at("unknown://store/folder").section("notes")
    journal.write("note", 1)
    assert (journal.read("note"), journal.names()) == (None, set())
    assert "No journal" in caplog.text


def test_breaker_opens_probes_and_closes(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {batch_no: [500] for batch_no in range(10)})
    sender = provider.sender(
        batch_size=1,
        concurrency=1,
        breaker=BreakerPolicy(),
        clock=FixedIntervalClock(NOW, 15),
    )
    delivery = run_delivery(campaign, sender, 16)

    blocked = ["CIRCUIT_OPEN"] * 4
    assert (
        get_batch_outcomes(delivery)
        == ["FAILED"] * 5 + blocked + ["FAILED"] + blocked + ["SENT"] * 2
    )
    assert [call["batch_no"] for call in provider.calls()] == [0, 1, 2, 3, 4, 9, 14, 15]
    assert values(delivery.totals(), "total_sent", "total_failed") == [(2, 14)]


def test_breaker_is_per_lane_and_resets_on_client_error(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {5: [400]}, default=500)
    policy = BreakerPolicy(threshold=2)
    sender = provider.sender(batch_size=1, concurrency=1, lane_length=4, breaker=policy)
    first_lane = ["FAILED"] * 2 + ["CIRCUIT_OPEN"] * 2
    second_lane = ["FAILED"] * 4
    assert (
        get_batch_outcomes(run_delivery(campaign, sender, 8))
        == first_lane + second_lane
    )


@pytest.mark.parametrize("lane_length", [None, 6])
def test_breaker_stays_open_across_waves(campaign, tmp_path, lane_length):
    provider = FakeProvider(tmp_path, default=500)
    sender = provider.sender(
        batch_size=1, concurrency=1, breaker=BreakerPolicy(threshold=3)
    )
    delivery = run_delivery(
        campaign, replace(sender, wave_size=2, lane_length=lane_length), 6
    )
    assert get_batch_outcomes(delivery) == ["FAILED"] * 3 + ["CIRCUIT_OPEN"] * 3


def test_large_send_limits_task_size_and_preserves_breaker_state(
    spark, campaign, tmp_path
):
    provider = FakeProvider(
        tmp_path, {batch_no: [500] for batch_no in range(48) if batch_no % 16 < 10}
    )
    lane_options = {
        "lane_length": 16,
        "breaker": BreakerPolicy(),
        "clock": FixedIntervalClock(NOW, 15),
    }
    sender = provider.sender(
        batch_size=2, concurrency=2, recipients_per_task=14, **lane_options
    )
    scratch_before = set(files.list_names(spark, get_scratch_dir(spark)))
    delivery = run_delivery(campaign, sender, 96)

    blocked = ["CIRCUIT_OPEN"] * 4
    lane_outcomes = ["FAILED"] * 5 + blocked + ["FAILED"] + blocked + ["SENT"] * 2
    assert get_batch_outcomes(delivery) == lane_outcomes * 3
    assert len(provider.calls()) == 8 * 3
    assert max(count_rows_per_task(campaign.ledger_path)) == 14
    new_scratch_entries = (
        set(files.list_names(spark, get_scratch_dir(spark))) - scratch_before
    )
    assert all(
        name.startswith("rdd-") for name in new_scratch_entries
    ), "only checkpoints stay"


@pytest.mark.parametrize("lane_length", [None, 2])
def test_task_size_limit_does_not_change_multi_day_outcomes(
    spark, tmp_path, lane_length
):
    sizes = [4, 4, 4, 40, 4, 4]
    rows = [
        row
        for day, size in enumerate(sizes)
        for row in make_snapshot_rows(size, ago(6 - day).date())
    ]
    snapshots = create_df(spark, schemas.SNAPSHOTS, rows)
    lane_options = {
        "concurrency": 2,
        "lane_length": lane_length,
        "breaker": BreakerPolicy(threshold=3),
    }

    def deliver(max_task_size):
        campaign = Campaign(spark, "winback", f"{tmp_path}/{max_task_size}")
        provider = FakeProvider(tmp_path, {1: [200]}, default=500)
        sender = provider.sender(
            batch_size=1, recipients_per_task=max_task_size, **lane_options
        )
        summaries_df = backlog.deliver_validated_days(
            snapshots, campaign, sender, "run"
        )
        ledger = values(
            campaign.read_ledger(), "run_date", "batch_no", "lane", "outcome"
        )
        return (collect_records(summaries_df, "run_date"), ledger), max(
            count_rows_per_task(campaign.ledger_path)
        )

    (unchunked_result, unchunked_task_size), (chunked_result, chunked_task_size) = (
        deliver(1000),
        deliver(5),
    )
    summaries, ledger = chunked_result
    assert [summary["batches"] for summary in summaries] == [4, 4, 4, 0, 4, 4]
    assert {row[-1] for row in ledger} == {"SENT", "FAILED", "CIRCUIT_OPEN"}
    assert chunked_result == unchunked_result
    assert chunked_task_size == 5 < unchunked_task_size


def test_task_size_is_bounded_by_default(spark, campaign):
    template = create_df(spark, schemas.SNAPSHOTS, make_snapshot_rows(1)).drop(
        "renter_id"
    )
    snapshot = (
        spark.range(300_000).selectExpr("string(id) AS renter_id").crossJoin(template)
    )
    sender = make_dry_run_sender(NOW, batch_size=1000, concurrency=1)
    backlog.deliver_day(snapshot, campaign, sender, "run", TODAY)
    assert sorted(count_rows_per_task(campaign.ledger_path)) == [50_000, 250_000]


def test_stopped_task_skips_remaining_chunks_while_other_tasks_finish(
    campaign, tmp_path
):
    provider = FakeProvider(tmp_path)
    sender = provider.sender(batch_size=1, concurrency=2, recipients_per_task=2)
    with pytest.raises(SendStopped, match="told to stop"):
        run_delivery(
            campaign, replace(sender, should_stop=lambda batch_no, _: batch_no == 2), 9
        )
    assert sorted(call["batch_no"] for call in provider.calls()) == [0, 1, 3, 5, 7]
    assert campaign.read_ledger().count() == 5


def test_tasks_respect_global_rate_limit_with_real_clock(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {0: [429, 429, 200]})
    sender = provider.sender(
        batch_size=1,
        concurrency=3,
        calls_per_second=10,
        clock=Clock(),
        retry=RetryPolicy(5, 0, 0),
    )
    run_delivery(campaign, sender, 22)

    calls = provider.calls()
    assert len(calls) == 24
    assert {call["task"] for call in calls} == {0, 1, 2}
    # Each task's first call may start late, reducing the measured duration by up to one
    # rate limit interval per task.
    assert calls[-1]["time"] - calls[0]["time"] >= (24 - 1 - 3) / 10


def test_rate_limit_interval_is_enforced_across_waves(campaign, tmp_path):
    sender = FakeProvider(tmp_path).sender(
        batch_size=1, concurrency=3, calls_per_second=4, wave_size=7
    )
    finish_times = [
        ts
        for (ts,) in values(run_delivery(campaign, sender, 20).batches, "finished_at")
    ]
    assert (
        min(
            (later - earlier).total_seconds()
            for earlier, later in pairwise(finish_times)
        )
        == 0.25
    )


def make_shared_breaker_sender(provider):
    policy = BreakerPolicy(threshold=4, shared=True, max_probes=2)
    return provider.sender(batch_size=1, concurrency=4, wave_size=4, breaker=policy)


def test_failures_across_lanes_open_shared_breaker(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {batch_no: [503] for batch_no in range(5)})
    delivery = run_delivery(campaign, make_shared_breaker_sender(provider), 8)

    assert get_batch_outcomes(delivery) == ["FAILED"] * 5 + ["SENT"] * 3
    start_offsets = [
        batch["started_at"] - NOW
        for batch in collect_records(delivery.batches, "batch_no")
    ]
    assert [offset.total_seconds() for offset in start_offsets] == [
        0,
        0,
        0,
        0,
        60,
        120,
        120,
        120,
    ]


def test_shared_breaker_stays_open_across_task_chunks(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {batch_no: [503] for batch_no in range(5)})
    sender = replace(
        make_shared_breaker_sender(provider), wave_size=None, recipients_per_task=1
    )
    delivery = run_delivery(campaign, sender, 8)

    assert get_batch_outcomes(delivery) == ["FAILED"] * 5 + ["SENT"] * 3
    start_offsets = [
        batch["started_at"] - NOW
        for batch in collect_records(delivery.batches, "batch_no")
    ]
    assert [offset.total_seconds() for offset in start_offsets] == [
        0,
        0,
        0,
        0,
        60,
        120,
        120,
        120,
    ]


@pytest.mark.parametrize("wave_size", [None, 150])
def test_shared_breaker_pauses_all_lanes_probes_once_and_resumes_within_rate_limit(
    campaign, wave_size
):
    client = OutageClient(NOW, ago(seconds=-45))
    limits = {
        "calls_per_second": 10,
        "breaker": BreakerPolicy(shared=True),
        "concurrency": 8,
    }
    sender = make_dry_run_sender(
        NOW, lambda: client, batch_size=1, wave_size=wave_size, **limits
    )
    batches = collect_records(
        run_delivery(campaign, sender, 400).batches, "finished_at"
    )

    failed_count = sum(batch["outcome"] != "SENT" for batch in batches)
    assert (
        5 <= failed_count <= 5 + 2 * 8
    ), "the threshold, and the calls that were under way"
    assert [batch["outcome"] for batch in batches] == ["FAILED"] * failed_count + [
        "SENT"
    ] * (400 - failed_count)
    intervals = [
        (b["finished_at"] - a["finished_at"]).total_seconds()
        for a, b in pairwise(batches)
    ]
    assert min(intervals) >= 0.0999
    assert [index for index, interval in enumerate(intervals, 1) if interval >= 60] == [
        failed_count
    ]


def test_shared_breaker_stops_delivery_after_max_probes(campaign, tmp_path):
    provider = FakeProvider(tmp_path, default=503)
    with pytest.raises(SendStopped, match="still down"):
        run_delivery(campaign, make_shared_breaker_sender(provider), 12)
    assert len(provider.calls()) == campaign.read_ledger().count() == 4 + 2


def test_shared_breaker_probe_is_not_blocked_by_lane_breaker(campaign, tmp_path):
    provider = FakeProvider(tmp_path, {batch_no: [503] for batch_no in range(4)})
    sender = replace(make_shared_breaker_sender(provider), concurrency=1)
    assert (
        get_batch_outcomes(run_delivery(campaign, sender, 6))
        == ["FAILED"] * 4 + ["SENT"] * 2
    )


def test_send_batch_is_not_split_at_arrow_batch_boundaries(
    campaign, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    provider = FakeProvider(tmp_path)
    run_delivery(campaign, provider.sender(batch_size=10, concurrency=1), 25)
    assert [len(call["recipients"]) for call in provider.calls()] == [10, 10, 5]


def test_settings_must_be_positive(tmp_path):
    with pytest.raises(ValueError, match="concurrency"):
        FakeProvider(tmp_path).sender(concurrency=0)


def test_breaker_plan_matches_reference_sql_with_blocked_batches(spark, larger_sample):
    expected = run_duckdb(duckdb_sql("deliver_with_breaker"), larger_sample.root)
    assert "CIRCUIT_OPEN" in expected["outcome"].to_pylist()
    assert_same_rows(
        campaigns.deliver_with_breaker(spark, larger_sample.root).toArrow(), expected
    )


@pytest.mark.parametrize("name", ["awkward", "sample"])
def test_rate_limit_plan_delivers_to_all_recipients_within_limit(spark, request, name):
    tables = request.getfixturevalue(name)
    batches_df = campaigns.deliver_within_rate_limit(
        spark, tables.root, calls_per_second=2
    )
    batches = collect_records(batches_df, "finished_at")
    recipient_keys = {
        (row["run_date"], row["renter_id"])
        for row in collect_records(tables["audience_stage"])
    }
    assert len(batches) <= 10 or 500 in {batch["status_code"] for batch in batches}
    assert sum(
        batch["recipients"] for batch in batches if batch["outcome"] == "SENT"
    ) == len(recipient_keys)
    for earlier, later in pairwise(batches):
        assert (later["finished_at"] - earlier["finished_at"]).total_seconds() >= 0.5
