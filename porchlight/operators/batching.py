"""Split audiences into batches to send to the provider."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from porchlight import schemas
from porchlight.operators.ordering import number_rows
from porchlight.operators.spreading import estimate_sort_partitions

BATCH_SIZE = 100

# A renter gets at most one message per campaign and day.
RECIPIENT_KEY = ["run_date", "renter_id"]

# JSON serialization options for recipient records.
PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Batches:
    """Recipients with their ``batch_no`` and their ``row_no`` in send order.

    ``key`` holds the columns that identify a batch; batch numbers are less than ``count``.
    """

    rows: DataFrame
    key: tuple[str, ...]
    count: int


def deduplicate_recipients(snapshots: DataFrame) -> DataFrame:
    """Keep one row per day and renter, preferring the latest login, then the most searches.

    The aggregation requires a sort, so the rows are repartitioned first. Otherwise each scan task
    would sort its whole input split, many times larger in memory than on disk, to drop a few
    duplicates. Non-streaming input is counted first, so that a large table gets more partitions
    rather than larger ones.
    """
    priority_cols = ["last_login", "search_count"]
    other_cols = [
        name for name in snapshots.columns if name not in RECIPIENT_KEY + priority_cols
    ]
    best_record = F.max(struct(*priority_cols, *other_cols))
    num_partitions = (
        None if snapshots.isStreaming else estimate_sort_partitions(snapshots)
    )
    repartitioned = (
        snapshots.repartition(num_partitions, *RECIPIENT_KEY)
        if num_partitions
        else snapshots.repartition(*RECIPIENT_KEY)
    )
    return (
        repartitioned.groupBy(*RECIPIENT_KEY)
        .agg(best_record.alias("best"))
        .select(*RECIPIENT_KEY, "best.*")
    )


def exclude_already_sent(recipients: DataFrame, already_sent: DataFrame) -> DataFrame:
    """Drop the deduplicated recipients whose run date and renter ID are in ``already_sent``."""
    return recipients.join(
        already_sent.select(*RECIPIENT_KEY).distinct(), RECIPIENT_KEY, "left_anti"
    )


def assign_batches(
    recipients: DataFrame,
    size: int = BATCH_SIZE,
    order_by: Sequence[Column | str] = tuple(RECIPIENT_KEY),
    *,
    per_day: bool = False,
) -> Batches:
    """Split the recipients, in order, into batches numbered from 0; only the last may be partial.

    With ``per_day``, each ``run_date`` is batched and numbered independently. The recipients are
    counted first, to bound the partition size for the sort and for later reads of the batches.
    """
    date_col = "run_date" if per_day else None
    numbered, row_count = number_rows(
        recipients,
        order_by,
        per_day=date_col,
        ranges=estimate_sort_partitions(recipients),
    )
    return Batches(
        rows=numbered.withColumn(
            "batch_no", call_function("div", col("row_no"), lit(size))
        ),
        key=("run_date", "batch_no") if per_day else ("batch_no",),
        count=math.ceil(row_count / size),
    )


def build_recipient_payloads(
    df: DataFrame,
    batch_key: Sequence[str],
    fields: Sequence[str] = tuple(schemas.AUDIENCE.names),
) -> DataFrame:
    """Aggregate to one row per batch, with its ``recipients`` as an ordered array of structs."""
    numbered_record = struct("row_no", struct(*fields).alias("record"))
    sorted_records = sort_array(collect_list(numbered_record))
    return df.groupBy(*batch_key).agg(sorted_records["record"].alias("recipients"))
