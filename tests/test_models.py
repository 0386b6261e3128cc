from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from porchlight import schemas
from porchlight.functions.scores import PROBABILITY
from porchlight.jobs import models
from porchlight.operators.recalibration import apply_calibration, fit_calibration
from porchlight.operators.score_quality import label_scores, count_by_probability
from porchlight.plans import scores
from tests.rows import NOW, ago, create_df, profile, collect_records, score, values

CUTOFF = ago(30)


def pairwise_auc(scores_by_renter, converted_ids):
    positives = np.array(
        [
            value
            for renter_id, value in scores_by_renter.items()
            if renter_id in converted_ids
        ]
    )
    negatives = np.array(
        [
            value
            for renter_id, value in scores_by_renter.items()
            if renter_id not in converted_ids
        ]
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_model_beats_event_count_baseline_on_holdout_period(
    spark, larger_sample, tmp_path
):
    scored_df = scores.train_conversion_model(
        spark, larger_sample.root, out_dir=str(tmp_path)
    )
    predictions = dict(values(scored_df, "renter_id", PROBABILITY))

    events = collect_records(
        larger_sample["renter_activity"].dropna(subset="event_timestamp")
    )
    recent_counts = Counter(
        e["renter_id"] for e in events if ago(120) <= e["event_timestamp"] < CUTOFF
    )
    leases = [e for e in events if e["event_type"] == "lease_signed"]
    converted_ids = {
        e["renter_id"] for e in leases if CUTOFF <= e["event_timestamp"] < NOW
    }
    auc = pairwise_auc(predictions, converted_ids)
    assert auc > pairwise_auc(
        {renter_id: recent_counts[renter_id] for renter_id in predictions},
        converted_ids,
    )
    assert 0.5 < sum(predictions.values()) / len(converted_ids & predictions.keys()) < 2
    assert scored_df.schema == schemas.SCORES
    assert spark.read.parquet(f"{tmp_path}/quality").first().auc == pytest.approx(auc)


def test_post_cutoff_and_null_timestamp_events_do_not_leak_into_scores(
    awkward, tmp_path
):
    profiles, activity, _ = awkward.audience_inputs()
    pre_cutoff_df = activity.filter(col("event_timestamp") < CUTOFF)

    def train_and_predict(events, subdir):
        scored_df = models.train_and_score(
            profiles, events, CUTOFF, f"{tmp_path}/{subdir}"
        )
        return dict(values(scored_df, "renter_id", PROBABILITY))

    predictions = train_and_predict(activity, "all")
    assert predictions == train_and_predict(pre_cutoff_df, "earlier")
    assert predictions.keys() == {
        row["renter_id"] for row in collect_records(profiles)
    } - {None}


def test_training_without_leases_still_produces_probabilities(make_tables, tmp_path):
    profiles, activity, _ = make_tables(renter_profiles=[profile()]).audience_inputs()
    scored_df = models.train_and_score(profiles, activity, CUTOFF, str(tmp_path))
    [(probability, scored_at)] = values(scored_df, PROBABILITY, "scored_at")
    assert 0 < probability < 0.5 and scored_at == CUTOFF


def assert_is_isotonic_fit(rows):
    """Assert that each model version matches the max-min formula for isotonic regression."""
    levels_by_version = defaultdict(list)
    for row in rows:
        levels_by_version[row["model_version"]].append(row)
    assert levels_by_version
    for levels in levels_by_version.values():
        cum_cases = [0, *accumulate(level["cases"] for level in levels)]
        cum_conversions = [0, *accumulate(level["conversions"] for level in levels)]
        for index, level in enumerate(levels):
            ends = range(index + 1, len(levels) + 1)
            expected = max(
                min(
                    (cum_conversions[end] - cum_conversions[start])
                    / (cum_cases[end] - cum_cases[start])
                    for end in ends
                )
                for start in range(index + 1)
            )
            assert level["calibrated_probability"] == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_recalibration_matches_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables).root
    assert_is_isotonic_fit(
        collect_records(scores.recalibrate_scores(spark, data_dir), PROBABILITY)
    )


def test_calibration_fit_is_independent_of_partitioning(awkward):
    labeled_df = label_scores(
        awkward["renter_send_scores"], awkward["renter_activity"], NOW
    )
    counts_df = count_by_probability(labeled_df)
    calibrated_df = apply_calibration(counts_df, fit_calibration(counts_df, ranges=70))
    assert_is_isotonic_fit(collect_records(calibrated_df, PROBABILITY))


def test_saved_calibration_applies_to_new_scores(spark, tmp_path):
    outcomes = [(0.2, True), (0.2, False), (0.3, False), (0.3, False), (0.8, True)]
    labeled_rows = [
        score("r", p, NOW) | {"converted": converted} for p, converted in outcomes
    ]
    schema = schemas.columns(schemas.SCORES, converted=schemas.BOOLEAN)
    models.recalibrate(create_df(spark, schema, labeled_rows), str(tmp_path))

    expected = {0.0: 0.25, 0.7999: 0.25, 0.8: 1.0, 1.0: 1.0, 1.5: None, None: None}
    new_scores = [score("r", p, NOW) for p in expected] + [
        score("r", 0.5, NOW, "unknown")
    ]
    calibrated_df = models.calibrated_scores(
        create_df(spark, schemas.SCORES, new_scores), str(tmp_path)
    )
    assert dict(
        values(calibrated_df, PROBABILITY, "calibrated_probability")
    ) == expected | {0.5: None}
