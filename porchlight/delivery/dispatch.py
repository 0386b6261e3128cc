"""Spark job that distributes batches across sending tasks and returns their outcomes."""

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_from_unix_date,
    from_json,
    lit,
    sha2,
    size,
    timestamp_seconds,
    transform,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from porchlight.delivery.client import RecipientBatch
from porchlight.delivery.journal import OUTCOMES, Journal
from porchlight.delivery.lanes import assign_lanes
from porchlight.delivery.worker import Assignment, TaskReport, Worker
from porchlight.functions.responses import (
    CIRCUIT_OPEN,
    parse_accepted_response,
    batch_outcome,
    is_accepted,
    response_field,
)
from porchlight.functions.times import EPOCH
from porchlight.operators.batching import Batches
from porchlight.schemas import AUDIENCE, BIGINT, DATE, DOUBLE, INT, STRING, columns
from porchlight.session import enable_pickle_by_value

_RECIPIENT_COLUMNS = (*AUDIENCE.names, "idempotency_key")

_ATTEMPTS_SCHEMA = columns(
    lane=BIGINT,
    batch_no=BIGINT,
    renter_ids=ArrayType(STRING),
    run_dates=ArrayType(DATE),
    started=DOUBLE,
    finished=DOUBLE,
    calls=INT,
    rate_limit_hits=INT,
    status_code=INT,
    body=STRING,
    error=STRING,
    base_wait_seconds=DOUBLE,
    waited_seconds=DOUBLE,
)
_ATTEMPTS_PER_CHUNK = 100


def idempotency_key(campaign_id: str) -> Column:
    """Hash the campaign, run date and renter into a key that is stable across runs and batches."""
    return sha2(concat_ws("\n", lit(campaign_id), "run_date", "renter_id"), 256)


def deliver_batches(
    batches: Batches, assignment: Assignment, on_done: Callable[[int, TaskReport], None]
) -> DataFrame:
    """Return one outcome row per batch, with its recipients in ``renter_ids`` and ``run_dates``.

    Every evaluation of the result triggers a send. Use
    :func:`porchlight.delivery.sending.send_once`, which evaluates it once by writing it to the
    ledger. Each non-empty task calls ``on_done`` with its partition ID and report when it finishes.
    """
    enable_pickle_by_value()
    arrow_schema = to_arrow_schema(_ATTEMPTS_SCHEMA)

    def send(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(chunks, None)
        if first is None:
            return
        task_id = TaskContext.get().partitionId()
        worker = Worker(assignment, task_id)
        journal = assignment.journal.section(f"{OUTCOMES}/{task_id}")
        for rows in batched(
            _send_partition(worker, journal, chain([first], chunks)),
            _ATTEMPTS_PER_CHUNK,
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        # A task that stopped early must still drain its remaining input.
        deque(chunks, maxlen=0)
        on_done(task_id, worker.report())

    return _derive_outcomes(
        _repartition_by_task(batches, assignment).mapInArrow(send, _ATTEMPTS_SCHEMA)
    )


def read_journal_outcomes(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read a journal's outcomes in the format returned by :func:`deliver_batches`."""
    # Journal entries store dates as days since the epoch.
    base_schema = StructType(
        [field for field in _ATTEMPTS_SCHEMA if field.name != "run_dates"]
    )
    attempts_df = (
        spark.read.schema(base_schema.add("run_dates", ArrayType(INT)))
        .options(recursiveFileLookup=True, mode="DROPMALFORMED")
        .json(f"{journal_path}/{OUTCOMES}")
    )
    run_dates = transform("run_dates", lambda epoch_day: date_from_unix_date(epoch_day))
    return _derive_outcomes(attempts_df.withColumn("run_dates", run_dates))


def _derive_outcomes(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.withColumn("reply", parse_accepted_response()).withColumns(
        {
            "size": size("renter_ids"),
            "outcome": when(col("calls") == 0, CIRCUIT_OPEN).otherwise(batch_outcome()),
            "skipped": response_field(col("reply")),
            "error_body": when(~is_accepted(), col("body")),
            "started_at": timestamp_seconds("started"),
            "finished_at": timestamp_seconds("finished"),
        }
    )


def _repartition_by_task(batches: Batches, assignment: Assignment) -> DataFrame:
    """Repartition recipients by task and sort them into send order, using a single shuffle."""
    df = assign_lanes(batches, assignment)
    task_id = col("task")
    epoch_day = unix_date("run_date")
    if assignment.stopped:
        df = df.where(~task_id.isin(*assignment.stopped))
    if assignment.resume_at is not None:
        offsets = from_json(
            lit(json.dumps(assignment.resume_at)), "map<string, array<long>>"
        )
        df = df.where(
            array("lane", "series", "batch_no") >= offsets[task_id.cast("string")]
        )
    return (
        df.repartitionById(assignment.tasks, task_id)
        .sortWithinPartitions("lane", "series", "row_no")
        .withColumn("idempotency_key", idempotency_key(assignment.campaign_id))
        .select(
            "lane", "series", "batch_no", epoch_day.alias("day"), *_RECIPIENT_COLUMNS
        )
    )


def _send_partition(
    worker: Worker, journal: Journal, chunks: Iterable[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    """Send a partition's rows in batches, yielding an ``_ATTEMPTS_SCHEMA`` row per handled batch.

    Batches journaled by an earlier attempt of this task are not resent.
    """
    rows = chain.from_iterable(map(_iter_recipient_rows, chunks))
    journaled_names = journal.names()
    for batch_key, batch_rows in groupby(rows, itemgetter(0)):
        lane, series, batch_no = batch_key
        entry_name = f"batch-{series}-{batch_no}"
        outcome = journal.read(entry_name) if entry_name in journaled_names else None
        if outcome is None:
            _, days, records = zip(*batch_rows, strict=True)
            ids = [record["renter_id"] for record in records]
            attempt = worker.handle(batch_key, RecipientBatch(batch_no, records))
            if attempt is None:
                return
            outcome = {
                "lane": lane,
                "batch_no": batch_no,
                "renter_ids": ids,
                "run_dates": days,
            }
            outcome |= vars(attempt)
            journal.write(entry_name, outcome)
        yield outcome


def _iter_recipient_rows(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[tuple, int, dict[str, Any]]]:
    """Iterate over the rows as (batch key, epoch day, recipient record) tuples."""
    lanes, series, batch_nos, days, *fields = map(_to_pylist, chunk.columns)
    records = (dict(zip(_RECIPIENT_COLUMNS, values)) for values in zip(*fields))
    return zip(zip(lanes, series, batch_nos), days, records)


def _to_pylist(column: pa.Array) -> list:
    """Convert an Arrow array to a list, avoiding ``to_pylist``'s slow per-value scalars if able."""
    if pa.types.is_timestamp(column.type):
        durations = _to_pylist(column.view(pa.duration(column.type.unit)))
        return [
            None if duration is None else EPOCH + duration for duration in durations
        ]
    if column.null_count and not pa.types.is_string(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
