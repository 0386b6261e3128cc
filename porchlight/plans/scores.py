"""Plans for applying, evaluating and generating conversion scores."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.times import days_before
from porchlight.jobs import models
from porchlight.jobs.snapshots import snapshot_scored_audience
from porchlight.operators import conversions, drift, effects, score_quality, scores
from porchlight.operators.audience import select_audience
from porchlight.plans.defaults import RUN_TS, SCORE_CHECK_TIME
from porchlight.scratch import new_scratch_path
from porchlight.sources.tables import Tables


def _load_labelled_scores(tables: Tables, run_ts: datetime) -> DataFrame:
    activity_df = tables["renter_activity"]
    return score_quality.label_scores(tables["renter_send_scores"], activity_df, run_ts)


def latest_scores(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return each renter's latest score from the last seven days, with its bucket."""
    return scores.latest_scores(Tables(spark, data_dir)["renter_send_scores"], run_ts)


def build_scored_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and write the daily audience snapshot, with each renter's latest score and bucket."""
    path = out_dir or new_scratch_path(spark, "snapshots")
    return snapshot_scored_audience(Tables(spark, data_dir), path, run_ts)


def top_scored_audience(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS, share: float = 0.1
) -> DataFrame:
    """Return the top ``share`` of the audience, ranked by conversion score."""
    audience_df = select_audience(*Tables(spark, data_dir).audience_inputs(), run_ts)
    latest_scores_df = latest_scores(spark, data_dir, run_ts=run_ts)
    return scores.select_top_scored(
        scores.attach_scores(audience_df, latest_scores_df), share
    )


def score_coverage_check(
    spark: SparkSession,
    data_dir: str,
    *,
    check_time: time = SCORE_CHECK_TIME,
    min_coverage: float = scores.MIN_COVERAGE,
) -> DataFrame:
    """Check the fraction of each day's audience with a fresh score against ``min_coverage``."""
    tables = Tables(spark, data_dir)
    fresh_scores_df = scores.fresh_scores(tables["renter_send_scores"], check_time)
    return scores.score_coverage(
        tables["audience_stage"], fresh_scores_df, min_coverage
    )


def send_outcomes_by_bucket(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compare post-message lease conversion rates by the renter's score bucket at send time."""
    tables = Tables(spark, data_dir)
    return conversions.outcomes_by_bucket(
        tables["send_batches"],
        tables["renter_send_scores"],
        tables["renter_activity"],
        run_ts,
    )


def conversion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each signed lease to the last message in a seven-day lookback window."""
    tables = Tables(spark, data_dir)
    return conversions.attribute_leases(
        tables["renter_activity"], tables["send_batches"]
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compare predicted probabilities with observed lease rates in ten bins per model version."""
    return score_quality.calibration_bins(
        _load_labelled_scores(Tables(spark, data_dir), run_ts)
    )


def score_ranking_quality(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Measure how well each model version ranks renters who convert above those who don't."""
    return score_quality.ranking_quality(
        _load_labelled_scores(Tables(spark, data_dir), run_ts)
    )


def message_lift(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compare lease conversion rates between reached and unreached renters for each campaign."""
    tables = Tables(spark, data_dir)
    return effects.message_lift(
        tables["send_batches"], tables["renter_activity"], run_ts
    )


def time_to_lease(
    spark: SparkSession, data_dir: str, *, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compute each campaign's cumulative lease conversion rate by days since the first message."""
    tables = Tables(spark, data_dir)
    return effects.time_to_lease(
        tables["send_batches"], tables["renter_activity"], run_ts
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model version's daily score drift relative to the preceding week."""
    return drift.score_drift(Tables(spark, data_dir)["renter_send_scores"])


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily score quantiles per model version, for evaluating the bucket thresholds."""
    return score_quality.score_quantiles(Tables(spark, data_dir)["renter_send_scores"])


def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a monotonic mapping from scores to lease rates for each model version."""
    labelled_df = _load_labelled_scores(Tables(spark, data_dir), run_ts)
    return models.recalibrate(
        labelled_df, out_dir or new_scratch_path(spark, "calibration")
    )


def train_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run_ts: datetime = RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and score as of 30 days before the run, so that labels are available for evaluation."""
    tables = Tables(spark, data_dir)
    output_dir = out_dir or new_scratch_path(spark, "model")
    cutoff = days_before(run_ts, models.HORIZON_DAYS)
    profiles_df = tables["renter_profiles"]
    activity_df = tables["renter_activity"]
    return models.train_and_score(profiles_df, activity_df, cutoff, output_dir)
