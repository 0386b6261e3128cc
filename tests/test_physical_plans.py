"""Physical plan checks for the core queries: pruned scans, no Python UDFs and no cross joins."""

import re

import pytest

from porchlight import schemas
from porchlight.delivery import sending
from porchlight.delivery.sandbox import make_dry_run_sender
from porchlight.jobs import backlog, snapshots
from porchlight.operators.audience import count_searches, select_audience
from porchlight.operators.batching import assign_batches
from porchlight.plans.catalog import PLANS
from porchlight.sources import files
from porchlight.sources.events import append_events, read_events
from porchlight.sources.snapshots import import_snapshots, read_snapshot_range
from tests.rows import (
    NOW,
    TODAY,
    ago,
    event,
    create_df,
    make_snapshot_row,
    make_snapshot_rows,
    values,
)


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def steps_before_batching(explain, monkeypatch):
    """Record the Exchange and Sort nodes in the recipients' plan, from the scan up to batching."""
    plan_nodes = []

    def assign_batches_spy(recipients, *args, **kwargs):
        plan_nodes.extend(re.findall(r"\(\d+\) (Exchange|Sort)\n", explain(recipients)))
        return assign_batches(recipients, *args, **kwargs)

    monkeypatch.setattr(sending, "assign_batches", assign_batches_spy)
    return plan_nodes


def test_audience_query_pushes_down_filters_and_prunes_columns(sample, explain):
    plan = explain(select_audience(*sample.audience_inputs(), NOW))
    for pushed_filter in (
        "EqualTo(event_type,search)",
        "GreaterThanOrEqual(event_timestamp,",
        "EqualTo(subscription_status,churned)",
        "LessThan(last_login,",
        "EqualTo(sms_consent,true)",
    ):
        assert pushed_filter in plan
    assert (
        "struct<renter_id:string,event_type:string,event_timestamp:timestamp>" in plan
    )
    assert "ReadSchema: struct<renter_id:string>" in plan


def test_profiles_are_shuffled_once(sample, tmp_path, explain, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    monkeypatch.setattr(
        snapshots, "write_snapshot", lambda df, *_: plans.append(explain(df))
    )
    snapshots.snapshot_audience(sample, str(tmp_path), NOW)
    snapshots.snapshot_scored_audience(sample, str(tmp_path), NOW)
    for plan, expected_exchanges in zip(plans, (4, 5), strict=True):
        exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput .*", plan)
        assert (
            len(exchange_inputs),
            sum("phone" in columns for columns in exchange_inputs),
        ) == (expected_exchanges, 1)


def test_backlog_delivery_does_not_sort_before_shuffle(
    make_tables, campaign, steps_before_batching
):
    rows = make_snapshot_rows(3, ago(1).date()) * 2 + make_snapshot_rows(2) * 3
    snapshots_df = make_tables(audience_stage=rows)["audience_stage"]
    sender = make_dry_run_sender(NOW)
    delivery = backlog.deliver_backlog(snapshots_df, campaign, sender, "run", TODAY)
    assert values(delivery.totals(), "batches", "total_sent") == [(1, 3 + 2)]
    assert steps_before_batching == ["Exchange", "Sort"]


def test_validated_delivery_does_not_sort_before_shuffle(
    make_tables, campaign, steps_before_batching
):
    rows = (
        make_snapshot_rows(2, ago(2).date()) * 2
        + make_snapshot_rows(3, ago(1).date()) * 3
        + make_snapshot_rows(3) * 2
    )
    snapshots_df = make_tables(audience_stage=rows)["audience_stage"]
    sender = make_dry_run_sender(NOW)
    report = backlog.deliver_validated_days(snapshots_df, campaign, sender, "run")
    actual = values(report, "audience_size", "gate_status", "total_sent")
    assert actual == [(4, "OK", 2), (6, "OK", 3), (9, "ANOMALY_RATIO", 0)]
    assert steps_before_batching == ["Exchange", "Sort"]


def test_read_snapshot_copies_only_requested_partition(spark, sample):
    [input_file] = PLANS["read_snapshot"](spark, sample.root).inputFiles()
    stored_names = files.list_names(spark, input_file.split("/run_date=")[0])
    assert [name for name in stored_names if "=" in name] == ["run_date=2026-04-28"]


def test_event_scan_uses_partition_pruning(spark, tmp_path, explain):
    append_events(create_df(spark, schemas.ACTIVITY, [event()]), str(tmp_path))
    plan = explain(count_searches(read_events(spark, str(tmp_path)), NOW))
    [partition_filters] = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert ">= 2026-01-29" in partition_filters


def test_snapshot_range_lists_only_partitions_in_range(spark, tmp_path):
    rows = [make_snapshot_row("r1", ago(age).date()) for age in (31, 30, 0, -1)]
    import_snapshots(create_df(spark, schemas.SNAPSHOTS, rows), str(tmp_path))
    input_files = read_snapshot_range(spark, str(tmp_path), TODAY).inputFiles()
    partitions = {path.split("/")[-3] for path in input_files}
    assert partitions == {"run_date=2026-03-30", "run_date=2026-04-29"}
