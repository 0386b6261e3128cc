"""Test data builders. All names, addresses and phone numbers are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from porchlight import schemas

NOW = datetime(2026, 4, 29, 5, tzinfo=UTC)
TODAY = NOW.date()
MICROSECOND = timedelta(microseconds=1)


def ago(days=0, **kwargs):
    return NOW - timedelta(days=days, **kwargs)


def profile(renter_id="r1", **changes):
    """Build a profile row that passes every eligibility rule by default."""
    return {
        "renter_id": renter_id,
        "email": f"{renter_id}@example.com",
        "phone": "+15550100",
        "last_login": ago(59),
        "subscription_status": "churned",
        "sms_consent": True,
        "email_consent": True,
        "created_at": ago(400),
    } | changes


def event(renter_id="r1", at=None, event_type="search", **changes):
    row = {
        "renter_id": renter_id,
        "event_type": event_type,
        "event_timestamp": at or ago(28),
    }
    return row | changes


def score(renter_id, probability, at, version="v1"):
    return {
        "renter_id": renter_id,
        "predicted_conversion_probability": probability,
        "model_version": version,
        "scored_at": at,
    }


def make_snapshot_row(renter_id, run_date=TODAY, **changes):
    """Build an audience snapshot row."""
    return {
        "renter_id": renter_id,
        "phone": "+15550100",
        "last_login": ago(59),
        "search_count": 3,
        "days_since_login": 59,
        "run_date": run_date,
    } | changes


def make_renter_ids(count):
    return [f"r{i:05d}" for i in range(count)]


def make_snapshot_rows(count, run_date=TODAY):
    return [
        make_snapshot_row(renter_id, run_date) for renter_id in make_renter_ids(count)
    ]


def make_eligible_renters(count):
    """Build profile and activity rows for `count` eligible renters."""
    return {
        "renter_profiles": [profile(renter_id) for renter_id in make_renter_ids(count)],
        "renter_activity": [event(renter_id) for renter_id in make_renter_ids(count)]
        * 3,
    }


def make_batch_log_row(batch_id, recipients, at=NOW, status_code=200, **changes):
    """Build a batch log row."""
    return {
        "batch_id": batch_id,
        "campaign_id": "winback",
        "run_id": "daily",
        "run_date": at.date(),
        "started_at": at,
        "finished_at": at,
        "status_code": status_code,
        "recipients": list(recipients),
    } | changes


def point(metric, at, value=1.0, dag_id="winback"):
    return {"metric": metric, "ts": at, "value": value, "tags": [f"dag_id={dag_id}"]}


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(output_dir, **rows):
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def collect_records(df, *order_by):
    """Collect rows as dicts, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(c, "ascending") for c in order_by]) if order_by else table
    ).to_pylist()


def values(df, *columns):
    """Collect the given columns as tuples, sorted ascending with nulls last."""
    return [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]


def count_rows_per_task(path):
    """Count the rows each task wrote to a date-partitioned table.

    A task uses the same file name in every partition directory.
    """
    row_counts = Counter()
    for file in Path(path).glob("*/part-*.parquet"):
        row_counts[file.name] += pq.read_metadata(file).num_rows
    return list(row_counts.values())
