"""Boundary tests for scoring and lease attribution windows, with hand-computed expected values."""

import pytest

from porchlight import schemas
from porchlight.functions.scores import PROBABILITY
from porchlight.operators import conversions, score_quality, scores
from porchlight.operators.drift import score_drift
from tests.rows import (
    NOW,
    MICROSECOND,
    ago,
    make_batch_log_row,
    event,
    create_df,
    make_renter_ids,
    score,
    values,
)


def create_leases_df(spark, **signed_at_by_renter):
    rows = [
        event(renter_id, signed_at, "lease_signed")
        for renter_id, signed_at in signed_at_by_renter.items()
    ]
    return create_df(spark, schemas.ACTIVITY, rows * 2)


def test_latest_score_is_selected_even_if_invalid(spark):
    rows = [
        *(score("nan", 0.9, ago(2)), score("nan", float("nan"), ago(1))),
        *(
            score("tie", 0.9, NOW, "v1"),
            score("tie", 0.4, NOW, "v2"),
            score("tie", 1, NOW, None),
        ),
        *(score("edge", 0.7, ago(7)), score("stale", 0.9, ago(7) - MICROSECOND)),
    ]
    latest_df = scores.latest_scores(create_df(spark, schemas.SCORES, rows), NOW)
    assert values(latest_df, "renter_id", PROBABILITY, "score_bucket") == [
        ("edge", 0.7, "HIGH"),
        ("nan", None, "LOW"),
        ("tie", 0.4, "MEDIUM"),
    ]


@pytest.mark.parametrize(("size", "taken"), [(30, 3), (31, 4)])
def test_top_decile_rounds_up_and_breaks_ties_by_renter_id(spark, size, taken):
    tied_rows = [
        {"renter_id": renter_id, PROBABILITY: 0.5}
        for renter_id in make_renter_ids(size)
    ]
    top_df = scores.select_top_scored(
        create_df(spark, schemas.SCORED_AUDIENCE, tied_rows * 2)
    )
    assert values(top_df, "priority", "renter_id") == list(
        enumerate(make_renter_ids(taken), start=1)
    )


def test_lease_is_attributed_to_last_touch_strictly_before_signing(spark):
    sends = [
        make_batch_log_row(1, "abc", ago(7) - MICROSECOND),
        make_batch_log_row(2, "ab", ago(7)),
        make_batch_log_row(3, "aa", ago(1)),
        make_batch_log_row(4, "a", ago(hours=1), status_code=500),
        make_batch_log_row(5, "abc", NOW),
    ]
    attributions = conversions.attribute_leases(
        create_leases_df(spark, a=NOW, b=NOW, c=NOW),
        create_df(spark, schemas.SEND_BATCHES, sends * 2),
    )
    columns = ("renter_id", "touches", "batch_id")
    assert values(attributions, *columns) == [("a", 2, 3), ("b", 1, 2), ("c", 0, None)]


def test_contact_uses_score_as_of_send_time(spark):
    sent_at = ago(8)
    score_rows = [
        *(score("a", 0.8, sent_at), score("a", 0.1, sent_at + MICROSECOND)),
        *(score("b", 0.5, ago(15)), score("c", 0.9, ago(15) - MICROSECOND)),
    ]
    outcomes = conversions.outcomes_by_bucket(
        create_df(
            spark,
            schemas.SEND_BATCHES,
            [make_batch_log_row(1, "abc", sent_at), make_batch_log_row(2, "a", ago(6))],
        ),
        create_df(spark, schemas.SCORES, score_rows),
        create_leases_df(spark, a=ago(1), b=ago(1) + MICROSECOND, c=sent_at),
        NOW,
    )
    assert values(outcomes, "score_bucket", "contacts", "unscored", "conversions") == [
        ("HIGH", 1, 0, 1),
        ("LOW", 1, 1, 0),
        ("MEDIUM", 1, 0, 0),
    ]


def test_auc_counts_tied_pairs_as_half(spark):
    predictions = {"a": 0.9, "b": 0.7, "c": 0.7, "d": 0.1}
    scores_df = create_df(
        spark,
        schemas.SCORES,
        [score(renter_id, p, ago(8)) for renter_id, p in predictions.items()],
    )
    labeled_df = score_quality.label_scores(
        scores_df, create_leases_df(spark, a=ago(3), b=ago(3)), NOW
    )
    metrics = values(
        score_quality.ranking_quality(labeled_df),
        "auc",
        "high_precision",
        "high_recall",
    )
    assert metrics == [(3.5 / 4, 2 / 3, 1)]


def test_detects_drift_within_single_narrow_bin(spark):
    scores_by_age = {9: [0.9], 1: [0.50001, 0.50003], 0: [0.50002, 0.50004]}
    rows = [
        score("r", p, ago(age))
        for age, probabilities in scores_by_age.items()
        for p in probabilities
    ]
    drift = score_drift(create_df(spark, schemas.SCORES, rows))
    assert values(drift, "score_date", "baseline_scores", "distance") == [
        (ago(9).date(), 0, None),
        (ago(1).date(), 0, None),
        (NOW.date(), 2, 0.5),
    ]
