"""Tests for the load jobs. All export and log lines, including malformed ones, are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, isnotnull

from porchlight import schemas
from porchlight.functions.records import is_valid_record, parse_record_fields
from porchlight.jobs import loads
from porchlight.jobs.reports import refresh_search_counts
from porchlight.sources import files
from porchlight.sources.events import append_events, convert_events, read_events
from porchlight.sources.exports import parse_exports
from porchlight.sources.tables import Tables
from porchlight.sources.text_files import read_lines
from porchlight.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.rows import (
    ago,
    make_batch_log_row,
    event,
    create_df,
    make_renter_ids,
    collect_records,
    count_rows_per_task,
    values,
)


def create_export_lines_df(spark, lines, feed=None, file_name="a"):
    rows = [
        {"file_name": file_name, "line_no": line_no, "feed": feed, "line": line}
        for line_no, line in enumerate(lines, start=2)
    ]
    return create_df(spark, schemas.EXPORT_LINES, rows)


def as_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a ,"\\\r\né\U0001f3e0', max_size=6)] * 3), min_size=30
    )
)
def test_csv_records_round_trip(spark, rows):
    line = col("line")
    valid_df = create_export_lines_df(spark, map(as_record, rows)).filter(
        is_valid_record(line, 3)
    )
    parsed_rows = collect_records(
        valid_df.withColumn("fields", parse_record_fields(line)), "line_no"
    )
    assert [row["fields"] for row in parsed_rows] == [
        [text or None for text in row] for row in rows
    ]


def test_export_line_validation(spark):
    expected = {
        "r1,bounced,2026-04-01T10:00:00": "LOADED",
        ",,": "LOADED",
        'r1,"' + 'long ""text"", ' * 20_000 + '",': "LOADED",
        "": "BAD_SHAPE",
        "r1,bounced": "BAD_SHAPE",
        "r1,bounced,,": "BAD_SHAPE",
        'r1,"bounced,': "BAD_SHAPE",
        'r1,"bounced"x,': "BAD_SHAPE",
        "r1,bounced,2026-02-30T10:00:00": "BAD_VALUE",
        "r1,bounced,2026-04-01T10:00:00.123": "BAD_VALUE",
        "r1,bounced,0000-01-01T10:00:00": "BAD_VALUE",
        "r1,bounced, ": "BAD_VALUE",
    }
    parsed_df = parse_exports(
        create_export_lines_df(spark, expected, "suppressions"), "suppressions"
    )
    assert dict(values(parsed_df, "line", "verdict")) == expected


def test_profile_load_is_idempotent(awkward, tmp_path):
    def load_and_count():
        paths = f"{tmp_path}/typed", f"{tmp_path}/quarantine"
        return [
            df.count()
            for df in loads.load_exports(awkward["export_lines"], "profiles", *paths)
        ]

    assert load_and_count() == load_and_count()


def test_interrupted_activity_load_completes_on_retry(spark, tmp_path, monkeypatch):
    valid_line = "r1,search,2026-04-01T23:30:00,,,"
    first_file_df = create_export_lines_df(
        spark, [valid_line, valid_line, "r2,search,,,,", "damaged"], "activity"
    )
    both_files_df = first_file_df.union(
        create_export_lines_df(spark, [valid_line], "activity", file_name="b")
    )
    paths = [f"{tmp_path}/{name}" for name in ("events", "quarantine", "manifest")]

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "quarantine", interrupt)
        loads.load_activity_feed(first_file_df, *paths)
    for _ in range(2):
        loads.load_activity_feed(both_files_df, *paths)

    loaded_keys = values(read_events(spark, paths[0]), *loads.LINE_KEY_COLUMNS)
    assert loaded_keys == [("a", 2), ("a", 3), ("a", 4), ("b", 2)]
    assert (tmp_path / "events" / "event_date=2026-04-01").is_dir()
    assert values(spark.read.parquet(paths[1]), *loads.LINE_KEY_COLUMNS, "line") == [
        ("a", 5, "damaged")
    ]


def test_append_does_not_commit_temporary_files_from_killed_load(spark, tmp_path):
    events = create_df(spark, schemas.ACTIVITY, [event()])
    path = f"{tmp_path}/events"
    append_events(events, f"{path}/_temporary/0/task_202604290500_0001_m_000000")

    append_events(events, path)

    assert read_events(spark, path).count() == 1


@pytest.mark.parametrize(
    ("name", "merge"),
    [
        ("suppression_list", loads.merge_suppression_feed),
        ("renter_profiles", loads.merge_profile_feed),
    ],
)
def test_merge_is_idempotent(spark, awkward, tmp_path, name, merge):
    table = VersionedTable(spark, f"{tmp_path}/table", schemas.TABLES[name])
    table.replace(awkward[name])

    def merge_and_read():
        merge(awkward["export_lines"], table, f"{tmp_path}/quarantine")
        return (
            table.read().toArrow(),
            spark.read.parquet(f"{tmp_path}/quarantine").toArrow(),
        )

    (stored, quarantined), (stored_again, quarantined_again) = (
        merge_and_read(),
        merge_and_read(),
    )
    assert_same_rows(stored_again, stored)
    assert_same_rows(quarantined_again, quarantined)
    assert set(quarantined["verdict"].to_pylist()) == {
        "BAD_SHAPE",
        "BAD_VALUE",
        "NO_ID",
    }


def test_older_export_cannot_restore_withdrawn_consent(spark, make_tables):
    tables = make_tables(renter_profiles=[{"renter_id": "r1"}])
    consents = []
    for file_name, consent in (("p1", True), ("p2", False), ("p1", True), ("p3", True)):
        loads.load_feeds(
            create_export_lines_df(
                spark, [f"r1,,,,,{consent},,,"], "profiles", file_name
            ),
            tables,
        )
        consents += values(tables["renter_profiles"], "sms_consent")
    assert consents == [(True,), (False,), (False,), (True,)]


def test_interrupted_event_conversion_completes_on_retry(spark, tmp_path, monkeypatch):
    unpartitioned_df = create_df(
        spark, schemas.ACTIVITY, [event(), event(), {"renter_id": "timeless"}, {}]
    )
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: None)
        convert_events(create_df(spark, schemas.ACTIVITY, [event()]), str(tmp_path))
    assert read_events(spark, str(tmp_path)).isEmpty()
    for _ in range(2):
        convert_events(unpartitioned_df, str(tmp_path))
    stored_df = read_events(spark, str(tmp_path)).select(*unpartitioned_df.columns)
    assert_same_rows(stored_df.toArrow(), unpartitioned_df.toArrow())


def test_stored_counts_include_and_expire_late_arriving_searches(spark, tmp_path):
    def append_and_count(as_of, *ages):
        path = f"{tmp_path}/events"
        append_events(
            create_df(spark, schemas.ACTIVITY, [event(at=ago(age)) for age in ages]),
            path,
        )
        counts = refresh_search_counts(
            read_events(spark, path), f"{tmp_path}/counts", as_of
        )
        return counts.first().search_count

    assert append_and_count(ago(1), 10, 10, 20) == 3
    assert append_and_count(ago(0), 5, 30, 90.5, 200) == 5
    assert append_and_count(ago(0), 2, -1) == 7
    assert append_and_count(ago(-75)) == 5
    assert append_and_count(ago(-100)) == 0


def test_send_log_load_quarantines_unmatched_lines(spark, tmp_path):
    log_lines = [
        "Batch failed: [{'renter_id': 'a'}]",
        " Error 503: {}",
        " Error 500: {}",
        "",
        "Batch failed: [{'renter_id': 'b'}]",
        "Batch sent: [{'renter_id': 'c'}, {'rent",
    ]
    for _ in range(2):
        loaded_df = loads.load_send_log(
            create_export_lines_df(spark, log_lines), f"{tmp_path}/t", f"{tmp_path}/q"
        )
    assert values(loaded_df, "renter_id", "status_code") == [("a", 503), ("b", None)]
    quarantined = values(spark.read.parquet(f"{tmp_path}/q"), "line_no", "verdict")
    assert quarantined == [(4, "STRAY_ERROR"), (7, "NOT_AN_ENTRY")]


def test_loading_overlapping_batch_logs_stores_each_batch_once(awkward, tmp_path):
    batches = awkward["send_batches"]
    calls = awkward["provider_calls"]
    full_load_df = loads.load_batch_log(batches, calls, f"{tmp_path}/at_once")
    loads.load_batch_log(
        batches.filter("batch_id < 900"), calls, f"{tmp_path}/in_steps"
    )
    incremental_df = loads.load_batch_log(batches, calls, f"{tmp_path}/in_steps")
    assert_same_rows(incremental_df.toArrow(), full_load_df.toArrow())


@pytest.mark.parametrize(("status_code", "most_rows"), [(200, 6000), (500, 1500)])
def test_batch_log_write_tasks_are_sized_by_recipient_fan_out(
    spark, tmp_path, status_code, most_rows
):
    high_volume_rows = [
        make_batch_log_row(
            n, make_renter_ids(20), status_code=status_code, body="x" * 800
        )
        for n in range(1000)
    ]
    low_volume_rows = [
        make_batch_log_row(-age, ["a", None], ago(age)) for age in range(1, 4)
    ]
    edge_case_rows = [
        make_batch_log_row(-8, [], ago(8)),
        make_batch_log_row(-9, ["a"], run_date=None),
    ]
    batches = create_df(
        spark,
        schemas.SEND_BATCHES,
        high_volume_rows + low_volume_rows * 2 + edge_case_rows,
    )
    calls = create_df(spark, schemas.TABLES["provider_calls"], [])
    for log_df in (batches, batches.filter(isnotnull("run_date"))):
        stored_df = loads.load_batch_log(
            log_df, calls, f"{tmp_path}/t", task_bytes=1_000_000
        )

    rows_per_task = count_rows_per_task(f"{tmp_path}/t")
    assert (
        sum(rows_per_task)
        == stored_df.select("batch_id", "position").distinct().count()
        == 20_007
    )
    assert max(rows_per_task) <= most_rows


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_by_file = {
        "long.csv": ["é" * (n % 17) for n in range(300)],
        "short.csv": ["only", "", "three"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    actual = values(read_lines(spark, str(tmp_path)), "file_name", "line_no", "line")

    assert actual == [
        (name, *line)
        for name, text in lines_by_file.items()
        for line in enumerate(text, 1)
    ]


def test_merged_exports_are_visible_to_readers_without_modifying_base_table(
    spark, make_tables, tmp_path
):
    tables = make_tables(suppression_list=[{"renter_id": "old"}])
    export_df = create_export_lines_df(spark, ["new,bounced,"], "suppressions")
    loads.merge_suppression_feed(
        export_df, tables.versions("suppression_list"), f"{tmp_path}/q"
    )

    assert values(tables["suppression_list"], "renter_id") == [("new",), ("old",)]
    assert spark.read.parquet(f"{tables.root}/suppression_list.parquet").count() == 1


def test_missing_feed_is_not_treated_as_empty_table(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    loads.load_feeds(
        create_export_lines_df(spark, ["r1,search,,,,"], "activity"), tables
    )
    assert tables["renter_activity"].count() == 1
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables.check("suppression_list")


def test_loading_events_into_unpartitioned_table_raises(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    create_df(spark, schemas.ACTIVITY, [event()]).write.parquet(
        tables.path("renter_activity")
    )
    with pytest.raises(ValueError, match="append_events"):
        loads.load_feeds(
            create_export_lines_df(spark, ["r1,search,,,,"], "activity"), tables
        )
