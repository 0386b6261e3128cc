import json

import pytest

from porchlight import cli, schemas
from porchlight.plans.catalog import PLANS
from porchlight.streaming.ingest import read_ingested_events
from tests.clients import FakeProvider
from tests.rows import make_eligible_renters, event, create_df

CLIENT_IMPORT_PATH = "porchlight.delivery.sandbox:AcceptingClient"


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command_line):
        return cli.main(command_line.split()), capsys.readouterr()

    return run_cli


def test_backfill_then_run_then_check(command, make_tables, tmp_path):
    data_dir = make_tables(**make_eligible_renters(3)).root
    snapshots_dir = f"{tmp_path}/snapshots"
    date_args = "--first 2026-04-27 --last 2026-04-28"
    assert (
        command(f"backfill --data {data_dir} --snapshots {snapshots_dir} {date_args}")[
            0
        ]
        == 0
    )

    run_command = f"run --campaign winback --store {tmp_path} --client {CLIENT_IMPORT_PATH} --breaker shared"
    exit_code, output = command(
        f"{run_command} --data {data_dir} --run-ts 2026-04-29T05:00"
    )
    assert (exit_code, json.loads(output.out)["total_sent"]) == (0, 3)

    exit_code, output = command(
        f"check --snapshots {snapshots_dir} --run-date 2026-04-29"
    )
    assert (exit_code, output.out) == (0, "OK: total_today=3\n")

    exit_code, output = command(
        f"{run_command} --data {make_tables().root} --run-ts 2026-04-30T05:00"
    )
    assert (exit_code, output.err) == (
        cli.BLOCKED,
        "Blocked. EMPTY: total_today=0, avg=3.00\n",
    )


def test_loaded_csv_exports_are_available_to_next_run(command, tmp_path):
    # The exported renter records are synthetic.
    exports = {
        "profiles": [
            f"{renter_id},,+15550100,2026-01-01T00:00:00,churned,True,,,"
            for renter_id in "abc"
        ],
        "activity": [
            f"{renter_id},search,2026-04-01T00:00:00,,," for renter_id in "abc" * 3
        ]
        + ["damaged"],
        "suppressions": ["c,unsubscribed,"],
    }
    for feed, lines in exports.items():
        (tmp_path / "exports" / feed).mkdir(parents=True)
        (tmp_path / "exports" / feed / "1.csv").write_text(
            "\n".join(["header", *lines])
        )
    command(f"load --exports {tmp_path}/exports --data {tmp_path}/data")

    run_args = f"--campaign winback --store {tmp_path}/store --data {tmp_path}/data --run-ts 2026-04-29"
    assert (
        json.loads(command(f"run {run_args} --client {CLIENT_IMPORT_PATH}")[1].out)[
            "total_sent"
        ]
        == 2
    )
    assert command(f"requeue {run_args}")[1].out == "0 queued\n"


def test_load_raises_when_export_directory_has_no_feeds(command, tmp_path):
    with pytest.raises(FileNotFoundError, match="suppressions"):
        command(f"load --exports {tmp_path} --data {tmp_path}/data")


def test_run_returns_stopped_exit_code_when_breaker_opens(
    command, make_tables, tmp_path, monkeypatch
):
    provider = FakeProvider(tmp_path, default=503)
    monkeypatch.setattr(cli, "resolve_name", lambda _: lambda: provider)
    data_dir = make_tables(**make_eligible_renters(501)).root
    run_args = f"--campaign winback --store {tmp_path}/store --data {data_dir} --run-ts 2026-04-29"

    exit_code, output = command(
        f"run {run_args} --client down:Client --concurrency 1 --breaker lane"
    )

    assert json.loads(output.out)["total_failed"] == 501
    assert exit_code == cli.EXIT_STOPPED and "held back 1 " in output.err


def test_stream_processes_available_files_and_exits(spark, command, tmp_path):
    create_df(spark, schemas.ACTIVITY, [event(), event(None)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    assert (
        command(f"stream events --inbox {tmp_path}/inbox --store {tmp_path}/job")[0]
        == 0
    )
    assert read_ingested_events(spark, f"{tmp_path}/job").count() == 1


def test_run_reads_converted_streamed_and_loaded_events(spark, command, tmp_path):
    # The exported renter records are synthetic.
    exports = {
        "profiles": "r1,,+15550100,2026-01-01T00:00:00,churned,True,,,",
        "activity": "r1,search,2026-04-01T00:00:00,,,",
        "suppressions": "other,unsubscribed,",
    }
    for feed, line in exports.items():
        (tmp_path / "exports" / feed).mkdir(parents=True)
        (tmp_path / "exports" / feed / "1.csv").write_text(f"header\n{line}")
    create_df(spark, schemas.ACTIVITY, [event()]).write.parquet(f"{tmp_path}/one")
    data_arg = f"--data {tmp_path}/data"
    command(f"convert --activity {tmp_path}/one {data_arg}")
    command(f"stream events --inbox {tmp_path}/one --store {tmp_path}/job {data_arg}")
    command(f"load --exports {tmp_path}/exports {data_arg}")

    command(f"count {data_arg} --run-ts 2026-04-29")
    counts = spark.read.parquet(f"{tmp_path}/data/search_counts/*-whole")
    assert counts.filter("renter_id = 'r1'").first().search_count == 3
    run_command = f"run --campaign c --store {tmp_path}/store {data_arg} --run-ts 2026-04-29 --client {CLIENT_IMPORT_PATH}"
    assert json.loads(command(run_command)[1].out)["total_sent"] == 1


def test_plans_are_listed_and_saved(spark, command, sample, tmp_path):
    assert len(command("plans")[1].out.splitlines()) == len(PLANS)
    plan_command = f"plan validate_audience --data {sample.root} --run-date 2026-04-17"
    command(f"{plan_command} --save {tmp_path}/r")
    assert spark.read.parquet(f"{tmp_path}/r").count() == 1


@pytest.mark.parametrize(
    "line",
    [
        "plan double_sends --data x --run-ts 2026-04-29",
        "run --campaign c --run-ts 2026-04-29 --data x --store y --client no.such:thing",
    ],
)
def test_invalid_options_exit_with_usage_error(command, line):
    with pytest.raises(SystemExit, match="2"):
        command(line)
