"""Simulate a circuit breaker over the runs in the batch log.

Breaker state is sequential, and one run may account for much of the log. Runs are therefore split
into chunks that are replayed in parallel, assuming that each starts with the breaker closed. A
chunk whose predecessor ends in a different state is replayed from that state, until the states
converge. A single healthy response resets the breaker, so corrections propagate no further than
the end of an outage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from porchlight.functions.responses import is_accepted, is_down
from porchlight.operators.batch_log import RUN_KEY, distinct_batches_with_size
from porchlight.operators.ordering import assign_chunks
from porchlight.scratch import stage_to_parquet

_CHUNK_KEY = [*RUN_KEY, "chunk"]
_COUNTER_COLUMNS = (
    "times_opened",
    "probes",
    "blocked_batches",
    "blocked_recipients",
    "lost_sends",
)


def replay_breaker(
    send_batches: DataFrame,
    failure_threshold: int = 5,
    recovery_seconds: float = 60,
    *,
    chunk_size: int = 100_000,
) -> DataFrame:
    """Count a simulated breaker's openings, probes and blocked batches and recipients per run.

    ``lost_sends`` counts the blocked recipients that the provider actually accepted.
    """

    def build_replay_columns(entry_state: Column) -> list[Column]:
        result = _replay_chunk(
            entry_state, failure_threshold, int(recovery_seconds * 1_000_000)
        )
        return [
            entry_state.alias("entry"),
            size("batches").alias("size"),
            result.alias("result"),
        ]

    closed_state = _state(lit(0), lit(None).cast("long"))
    chunks = stage_to_parquet(
        _chunk_batches(send_batches, chunk_size).select(
            "*", *build_replay_columns(closed_state)
        )
    )
    results = chunks.drop("batches")
    previous_state = lag("result.state").over(
        Window.partitionBy(*RUN_KEY).orderBy("chunk")
    )
    entry_matches = col("entry").eqNullSafe(col("actual_entry"))
    while True:
        with_actual_entry = results.withColumn(
            "actual_entry", coalesce(previous_state, closed_state)
        )
        stale_chunks = with_actual_entry.filter(~entry_matches).select(
            *_CHUNK_KEY, "actual_entry"
        )
        if stale_chunks.isEmpty():
            break
        recomputed = chunks.join(stale_chunks, _CHUNK_KEY).select(
            *_CHUNK_KEY, *build_replay_columns(col("actual_entry"))
        )
        results = stage_to_parquet(
            with_actual_entry.filter(entry_matches)
            .drop("actual_entry")
            .unionByName(recomputed)
        )
    return results.groupBy(*RUN_KEY).agg(
        F.sum("size").alias("batches"),
        *(F.sum(f"result.{name}").alias(name) for name in _COUNTER_COLUMNS),
    )


def _chunk_batches(send_batches: DataFrame, chunk_size: int) -> DataFrame:
    """Group each run's batches into ordered arrays of at most ``chunk_size`` elements."""
    batch = struct(
        unix_micros("started_at").alias("started"),
        "batch_id",
        unix_micros("finished_at").alias("finished"),
        is_down().alias("down"),
        is_accepted().alias("accepted"),
        "size",
    )
    chunked = assign_chunks(
        distinct_batches_with_size(send_batches),
        [*RUN_KEY, "started_at", "batch_id"],
        chunk_size,
    )
    return chunked.groupBy(*_CHUNK_KEY).agg(
        sort_array(collect_list(batch)).alias("batches")
    )


def _state(failures: Column, open_until: Column) -> Column:
    return struct(failures.alias("failures"), open_until.alias("open_until"))


def _replay_chunk(
    entry_state: Column, failure_threshold: int, recovery_micros: int
) -> Column:
    """Fold a chunk's batches into its final ``state`` and the ``_COUNTER_COLUMNS``.

    The failure count is capped at the threshold, and ``open_until`` is null while the breaker is
    closed, so equivalent states compare equal.
    """

    def apply_batch(acc: Column, batch: Column) -> Column:
        state = acc["state"]
        failures = state["failures"]
        open_until = state["open_until"]
        is_open = open_until.isNotNull()
        is_blocked = is_open & (batch["started"] <= open_until)
        next_failures = when(
            batch["down"], least(failures + 1, lit(failure_threshold))
        ).otherwise(0)
        should_trip = next_failures == failure_threshold
        state_after_attempt = _state(
            next_failures, when(should_trip, batch["finished"] + recovery_micros)
        )
        increments = {
            "times_opened": (~is_open & should_trip).cast("int"),
            "probes": (is_open & ~is_blocked).cast("int"),
            "blocked_batches": is_blocked.cast("int"),
            "blocked_recipients": when(is_blocked, batch["size"]).otherwise(0),
            "lost_sends": when(is_blocked & batch["accepted"], batch["size"]).otherwise(
                0
            ),
        }
        return struct(
            when(is_blocked, state).otherwise(state_after_attempt).alias("state"),
            *((acc[name] + increments[name]).alias(name) for name in _COUNTER_COLUMNS),
        )

    initial_counters = (lit(0).cast("long").alias(name) for name in _COUNTER_COLUMNS)
    return aggregate(
        "batches", struct(entry_state.alias("state"), *initial_counters), apply_batch
    )
