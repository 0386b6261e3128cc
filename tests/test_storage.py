import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, spark_partition_id

from porchlight import schemas
from porchlight.jobs import reports
from porchlight.jobs.snapshots import purge_suppressed, clear_snapshot
from porchlight.plans import campaigns
from porchlight.scratch import materialize, new_scratch_path, get_scratch_dir
from porchlight.sources import files
from porchlight.sources.csv_files import csv_round_trip
from porchlight.sources.snapshots import (
    list_current_partitions,
    read_snapshot,
    read_snapshots,
    write_snapshot,
)
from porchlight.sources.tables import SchemaMismatch, check_schema
from porchlight.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.rows import (
    NOW,
    MICROSECOND,
    TODAY,
    ago,
    create_arrow_table,
    create_df,
    make_snapshot_rows,
    profile,
    collect_records,
    values,
)

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.INT, value=schemas.STRING)


def create_key_value_df(spark, mapping):
    return create_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in mapping.items()],
    )


def inject_task_failure(df):
    return df.repartition(2).filter(assert_true(spark_partition_id() < 0).isNull())


def test_snapshot_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    audience_df = create_df(spark, schemas.AUDIENCE, make_snapshot_rows(3))
    path = str(tmp_path)
    write_snapshot(audience_df, path, ago(1).date())
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("_rows/*/*/*")
    }
    write_snapshot(audience_df, path, TODAY)

    purge_suppressed(
        path, TODAY, create_df(spark, schemas.SUPPRESSIONS, [{"renter_id": "r00001"}])
    )
    assert values(read_snapshot(spark, path, TODAY), "renter_id") == [
        ("r00000",),
        ("r00002",),
    ]
    [partition_path] = list_current_partitions(spark, path, TODAY, TODAY)
    assert spark.read.parquet(partition_path).columns == schemas.AUDIENCE.names
    clear_snapshot(spark, path, TODAY)
    assert read_snapshot(spark, path, TODAY).isEmpty()
    assert (
        original_mtimes
        and {file: file.stat().st_mtime_ns for file in original_mtimes}
        == original_mtimes
    )
    assert values(read_snapshots(spark, path), "run_date") == [(ago(1).date(),)] * 3


def test_snapshot_overwrite_is_visible_only_after_commit(spark, tmp_path, monkeypatch):
    def write_and_read(row_count):
        write_snapshot(
            create_df(spark, schemas.AUDIENCE, make_snapshot_rows(row_count)),
            str(tmp_path),
            TODAY,
        )
        return read_snapshot(spark, str(tmp_path), TODAY)

    original_df = write_and_read(3)
    with monkeypatch.context() as patch:
        patch.setattr(files, "touch", lambda *_: None)
        assert write_and_read(5).count() == 3
    assert write_and_read(2).count() == 2
    assert (
        original_df.count() == 3
    ), "a reader of the old version must be able to finish"


def test_direct_parquet_read_fails_instead_of_returning_stale_rows(spark, tmp_path):
    for row_count in (3, 0):
        write_snapshot(
            create_df(spark, schemas.AUDIENCE, make_snapshot_rows(row_count)),
            str(tmp_path),
            TODAY,
        )
    reader_with_schema = spark.read.schema(schemas.AUDIENCE).option(
        "recursiveFileLookup", True
    )
    for reader in (spark.read, reader_with_schema):
        with pytest.raises(
            (Py4JJavaError, PySparkException), match="READ_WITH_PORCHLIGHT"
        ):
            reader.parquet(str(tmp_path)).collect()


def test_purge_preserves_score_columns(spark, tmp_path):
    scored_df = create_df(
        spark, schemas.SCORED_AUDIENCE, [{"renter_id": "a", "score_bucket": "HIGH"}]
    )
    write_snapshot(scored_df, str(tmp_path), TODAY)
    purge_suppressed(str(tmp_path), TODAY, create_df(spark, schemas.SUPPRESSIONS, []))
    stored_df = read_snapshot(spark, str(tmp_path), TODAY, schemas.SCORED_AUDIENCE)
    assert collect_records(stored_df) == collect_records(scored_df)


def test_failed_overwrite_preserves_previous_snapshot(spark, tmp_path):
    audience_df = create_df(spark, schemas.AUDIENCE, make_snapshot_rows(3))
    write_snapshot(audience_df, str(tmp_path), TODAY)
    with pytest.raises(PySparkException):
        write_snapshot(inject_task_failure(audience_df), str(tmp_path), TODAY)
    assert read_snapshot(spark, str(tmp_path), TODAY).count() == 3


def test_upserts_and_replacements_across_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",), max_changes=3
    )
    expected = {}
    assert table.read().isEmpty()
    for changes in ({1: "a", 2: "b"}, {2: None}, {3: "c"}, {1: "d"}, {}):
        table.upsert(create_key_value_df(spark, changes))
        expected |= changes
        assert values(table.read(), "key", "value") == sorted(expected.items())
    assert (
        len({file_path.split("/")[-3] for file_path in table.read().inputFiles()}) == 2
    )
    table.replace(create_key_value_df(spark, {9: "z"}))
    assert values(table.read(), "key", "value") == [(9, "z")]


def test_upsert_io_scales_with_changed_data(spark, tmp_path, monkeypatch):
    partition_expr = floor(col("key") / 1000)
    table = VersionedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ("key",),
        max_changes=4,
        part=partition_expr,
    )
    table.upsert(create_key_value_df(spark, dict.fromkeys(range(500), "cold")))
    original_list_names = files.list_names
    listings = []

    def spy_list_names(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    monkeypatch.setattr(files, "list_names", spy_list_names)
    for step in range(50):
        table.upsert(
            create_key_value_df(spark, {1000: str(step), 1001 + step: "new"}).coalesce(
                1
            )
        )

    assert set(map(tuple, listings)) == {
        ("_SUCCESS", "_part=1")
    }, "only the new folder is listed"
    assert (
        len(list(tmp_path.glob("*/_part=0"))) == 1
    ), "the cold part is never written again"
    written_df = spark.read.parquet(*map(str, tmp_path.glob("*/_part=1")))
    assert (
        written_df.count() < 3 * 100
    ), "once as a change, and once in each of two merges"
    hot_partition_df = table.read(parts_of=create_key_value_df(spark, {1000: None}))
    assert len(hot_partition_df.inputFiles()) == 3 + 0 + 2, "the digits of 50 in base 4"
    assert values(hot_partition_df, "key", "value") == [
        (1000, "49"),
        *((1001 + n, "new") for n in range(50)),
    ]
    assert table.read().count() == 551


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.replace(create_key_value_df(spark, {1: "old"}))
    with pytest.raises(PySparkException):
        table.replace(inject_task_failure(create_key_value_df(spark, {1: "lost"})))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    create_key_value_df(spark, {1: "half"}).write.options(**no_marker_options).parquet(
        f"{tmp_path}/0000000007-0-whole"
    )

    assert values(table.read(), "value") == [("old",)]
    table.upsert(create_key_value_df(spark, {2: "new"}))
    assert values(table.read(), "value") == [("new",), ("old",)]


@pytest.mark.parametrize(
    "name", ["renter_profiles", "renter_activity", "suppression_list"]
)
def test_csv_round_trip_preserves_values_except_empty_strings(awkward, tmp_path, name):
    schema = schemas.TABLES[name]
    rows = collect_records(awkward[name])
    expected_rows = [
        {k: None if v == "" else v for k, v in row.items()} for row in rows
    ]
    actual_df = csv_round_trip(awkward[name], f"{tmp_path}/csv", schema)
    assert_same_rows(actual_df.toArrow(), create_arrow_table(schema, expected_rows))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        '"',
        '""',
        '"""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    texts += [first + second for first in texts for second in texts] + [
        "﻿x",
        "\x00",
        None,
    ]
    rows = [{"renter_id": text, "utm_source": text} for text in texts]
    input_df = create_df(spark, schemas.ACTIVITY, rows)
    actual_df = csv_round_trip(input_df, f"{tmp_path}/csv", schemas.ACTIVITY)
    assert_same_rows(actual_df.toArrow(), create_arrow_table(schemas.ACTIVITY, rows))


def test_csv_output_has_header_iso_timestamps_and_boolean_literals(spark, tmp_path):
    row = profile(
        email="", last_login=NOW + MICROSECOND, email_consent=False, created_at=None
    )
    csv_round_trip(
        create_df(spark, schemas.PROFILES, [row]), f"{tmp_path}/csv", schemas.PROFILES
    )
    lines = {
        line
        for file in tmp_path.glob("csv/*.csv")
        for line in file.read_text().splitlines()
    }
    assert lines == {
        ",".join(schemas.PROFILES.names),
        "r1,,+15550100,2026-04-29T05:00:00.000001,churned,True,False,,",
    }


def test_payload_files_are_partitioned_by_date_and_preserve_nulls(
    spark, make_tables, tmp_path
):
    tables = make_tables(audience_stage=make_snapshot_rows(1))
    campaigns.recipient_batches(spark, tables.root, out_dir=f"{tmp_path}/payloads")
    [file] = tmp_path.glob(f"payloads/run_date={TODAY}/*.json")
    [record] = json.loads(file.read_text())["recipients"]
    assert list(record) == schemas.AUDIENCE.names
    assert (record["email"], record["last_login"]) == (
        None,
        "2026-03-01T05:00:00.000000Z",
    )


@pytest.mark.parametrize(
    "refresh",
    [
        reports.refresh_run_status,
        lambda tables, path: reports.emit_run_metrics(tables, "winback", path),
    ],
    ids=["status", "metrics"],
)
def test_report_refresh_is_idempotent(awkward, tmp_path, refresh):
    first = refresh(awkward, str(tmp_path)).toArrow()
    second = refresh(awkward, str(tmp_path)).toArrow()
    assert sorted(map(str, second.to_pylist())) == sorted(map(str, first.to_pylist()))


def test_check_schema_rejects_column_type_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("id AS key", "'x' AS value").write.parquet(
        f"{tmp_path}/t"
    )
    with pytest.raises(SchemaMismatch, match="key is bigint, expected int"):
        check_schema(spark, f"{tmp_path}/t", KEY_VALUE_SCHEMA)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_scratch_path(spark, "x")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
