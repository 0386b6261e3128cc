"""Tests for batch log audits, using datasets small enough to verify by hand."""

from datetime import timedelta

from porchlight import schemas
from porchlight.operators import provider
from porchlight.operators.batch_log import distinct_batches_with_size
from porchlight.operators.breaker_replay import replay_breaker
from tests.rows import NOW, MICROSECOND, make_batch_log_row, create_df, values

SECOND = timedelta(seconds=1)


def create_batch_log_df(spark, *batches):
    """Create a batch log DataFrame with every row duplicated."""
    return create_df(spark, schemas.SEND_BATCHES, batches * 2)


def test_skipped_count_requires_top_level_integer_in_valid_200_response(spark):
    # The malformed response bodies are synthetic.
    expected_by_response = {
        (200, '{"total_skipped": 3}'): 3,
        (200, ' {"a": [1], "total_skipped": 4}\n'): 4,
        (202, '{"total_skipped": 3}'): 0,
        (200, '{"total_skipped": "3"}'): 0,
        (200, '{"total_skipped": 3.5}'): 0,
        (200, '{"Total_Skipped": 3}'): 0,
        (200, '{"detail": {"total_skipped": 3}}'): 0,
        (200, '[{"total_skipped": 3}]'): 0,
        (200, '{"total_skipped": 3'): 0,
        (200, '{"total_skipped": 3} and more'): 0,
        (200, None): 0,
    }
    rows = [
        make_batch_log_row(i, "a", status_code=code, body=body)
        for i, (code, body) in enumerate(expected_by_response)
    ]
    skipped_counts = values(
        distinct_batches_with_size(create_batch_log_df(spark, *rows)),
        "batch_id",
        "skipped",
    )
    assert skipped_counts == list(enumerate(expected_by_response.values()))


def test_outage_requires_five_consecutive_failures_and_ends_on_non_5xx_response(spark):
    statuses = [500] * 4 + [429] + [None] * 5 + [400] + [503] * 6
    rows = [
        make_batch_log_row(i, "ab", NOW + i * SECOND, code)
        for i, code in enumerate(statuses)
    ]
    outages = provider.detect_provider_outages(create_batch_log_df(spark, *rows))
    assert values(
        outages, "first_batch_id", "batches", "recipients", "recovered_at"
    ) == [
        (5, 5, 10, NOW + 10 * SECOND),
        (11, 6, 12, None),
    ]


def test_breaker_replay_blocks_for_sixty_seconds_inclusive(spark):
    failures = [make_batch_log_row(i, "a", status_code=500) for i in range(5)]
    blocked = make_batch_log_row(5, "abc", NOW + 60 * SECOND)
    probe = make_batch_log_row(6, "a", NOW + 60 * SECOND + MICROSECOND)
    replay = replay_breaker(create_batch_log_df(spark, *failures, blocked, probe))
    columns = ("batches", "times_opened", "probes", "blocked_batches", "lost_sends")
    assert values(replay, *columns) == [(7, 1, 1, 1, 3)]


def test_backoff_is_measured_from_end_of_previous_call(spark):
    def make_retry_calls(batch_id, first_status, backoff):
        first_call = {
            "call_no": 1,
            "called_at": NOW,
            "latency_ms": 1000,
            "status_code": first_status,
        }
        retry_call = {"call_no": 2, "called_at": NOW + SECOND + backoff}
        return [call | {"batch_id": batch_id} for call in (first_call, retry_call)]

    calls = [
        *make_retry_calls(1, 429, SECOND),
        *make_retry_calls(2, 429, SECOND - MICROSECOND),
        *make_retry_calls(3, None, SECOND),
        *make_retry_calls(4, 500, 9 * SECOND),
        {"batch_id": 5, "call_no": 6, "called_at": NOW},
    ]
    violations = provider.find_retry_violations(
        create_df(spark, schemas.PROVIDER_CALLS, calls * 2)
    )
    assert values(violations, "batch_id", "violation", "waited_ms") == [
        (2, "TOO_EARLY", 999),
        (3, "TOO_EARLY", 1000),
        (4, "AFTER_FINAL", 9000),
        (5, "OVER_BUDGET", None),
    ]
