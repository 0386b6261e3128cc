import pytest

from porchlight import schemas
from porchlight.operators.validation import (
    AudienceRejected,
    validate_day,
    require_passing_day,
    validate_audience,
)
from tests.rows import TODAY, ago, create_df, make_snapshot_rows

BASELINE_COUNTS = {1: 90, 2: 100, 3: 110}


def snapshots(spark, sizes):
    rows = [
        row
        for days_ago, size in sizes.items()
        for row in make_snapshot_rows(size, ago(days_ago).date())
    ]
    return create_df(spark, schemas.SNAPSHOTS, rows)


@pytest.mark.parametrize(
    ("history", "today", "ratio", "z_score", "status"),
    [
        (BASELINE_COUNTS, 130, 1.3, 3.0, "OK"),
        (BASELINE_COUNTS, 131, 1.31, 3.1, "ANOMALY_ZSCORE"),
        (BASELINE_COUNTS, 200, 2.0, 10.0, "ANOMALY_ZSCORE"),
        (BASELINE_COUNTS, 201, 2.01, 10.1, "ANOMALY_RATIO"),
        (BASELINE_COUNTS, 40, 0.4, -6.0, "ANOMALY_ZSCORE"),
        (BASELINE_COUNTS, 0, None, None, "EMPTY"),
        ({1: 100, 2: 100, -1: 7}, 1, 0.01, None, "OK"),
        ({30: 100, 31: 900}, 300, 3.0, None, "ANOMALY_RATIO"),
        ({}, 5, None, None, "OK"),
    ],
)
def test_validate_day_returns_status_and_metrics(
    spark, history, today, ratio, z_score, status
):
    result = validate_day(snapshots(spark, history | {0: today}), TODAY)
    assert (result.total_today, result.status) == (today, status)
    assert (result.ratio, result.z_score) == pytest.approx((ratio, z_score))


def test_empty_snapshot_has_no_validation_row(spark):
    assert validate_audience(snapshots(spark, BASELINE_COUNTS), TODAY).isEmpty()


@pytest.mark.parametrize(
    ("sizes", "message"),
    [
        (
            BASELINE_COUNTS | {0: 131},
            "ANOMALY_ZSCORE: total_today=131, avg=100.00, ratio=1.31, z_score=3.10",
        ),
        ({1: 3, 0: 10}, "ANOMALY_RATIO: total_today=10, avg=3.00, ratio=3.33"),
        ({}, "EMPTY: total_today=0"),
    ],
)
def test_failed_validation_raises_with_available_metrics(spark, sizes, message):
    with pytest.raises(AudienceRejected) as exc_info:
        require_passing_day(snapshots(spark, sizes), TODAY)
    assert str(exc_info.value) == message


def test_successful_validation_has_no_message(spark):
    assert (
        require_passing_day(snapshots(spark, BASELINE_COUNTS | {0: 100}), TODAY).message
        is None
    )
