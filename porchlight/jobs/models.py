"""Jobs that train, apply and calibrate conversion models."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit

from porchlight import schemas
from porchlight.frames import create_single_row_df
from porchlight.functions.scores import PROBABILITY
from porchlight.functions.times import to_utc_date, days_before, instant
from porchlight.operators.audience import renter_ids
from porchlight.operators.features import (
    empty_feature_vector,
    with_features,
    with_conversion_label,
)
from porchlight.operators.recalibration import (
    CALIBRATION_STEPS,
    apply_calibration,
    fit_calibration,
)
from porchlight.operators.score_quality import ranking_quality, count_by_probability
from porchlight.scratch import materialize
from porchlight.sources.tables import scan_table
from porchlight.sources.versioned import VersionedTable

HORIZON_DAYS = 30


def fit_conversion_model(
    renters: DataFrame,
    activity: DataFrame,
    cutoff: datetime,
    horizon_days: int = HORIZON_DAYS,
) -> LogisticRegressionModel:
    """Fit a model of lease signing within the horizon, using only events before ``cutoff``.

    Labels come from the last ``horizon_days`` before the cutoff, and features from earlier events.
    """
    feature_cutoff = days_before(cutoff, horizon_days)
    features_df = with_features(renters, activity, feature_cutoff)
    labelled_df = with_conversion_label(
        features_df, activity, feature_cutoff, horizon_days
    )
    # Add one inactive renter per class as a prior, so the model fits even without any conversions.
    prior_df = create_single_row_df(renters.sparkSession).select(
        empty_feature_vector(), explode(lit([0.0, 1.0]))
    )
    training_df = labelled_df.select(
        "features", col("converted").cast("double").alias("label")
    )
    return LogisticRegression(regParam=0.01, tol=1e-5).fit(
        materialize(training_df.union(prior_df))
    )


def score_renters(
    model_path: str,
    renters: DataFrame,
    activity: DataFrame,
    cutoff: datetime,
    model_version: str,
) -> DataFrame:
    """Score renters with a saved model as of ``cutoff``, using the score table's schema."""
    predictions_df = LogisticRegressionModel.load(model_path).transform(
        with_features(renters, activity, cutoff)
    )
    return predictions_df.select(
        "renter_id",
        F.round(vector_to_array("probability")[1], 6).alias(PROBABILITY),
        lit(model_version).alias("model_version"),
        instant(cutoff).alias("scored_at"),
    )


def train_and_score(
    profiles: DataFrame, activity: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Write a ``model``, its ``scores`` and ``quality`` metrics to a new directory; return the scores.

    Quality is evaluated on the horizon after the cutoff, which is held out from training.
    """
    renters_df = renter_ids(profiles)
    model_path = f"{output_dir}/model"
    scores_path = f"{output_dir}/scores"
    fit_conversion_model(renters_df, activity, cutoff).save(model_path)
    model_version = f"lease-logit-{to_utc_date(cutoff):%Y%m%d}"
    score_renters(
        model_path, renters_df, activity, cutoff, model_version
    ).write.parquet(scores_path)
    scores_df = scan_table(profiles.sparkSession, scores_path, schemas.SCORES)

    labelled_df = with_conversion_label(scores_df, activity, cutoff, HORIZON_DAYS)
    mean_scores_df = scores_df.groupBy("model_version").agg(
        avg(PROBABILITY).alias("mean_predicted")
    )
    ranking_quality(labelled_df).join(mean_scores_df, "model_version").write.parquet(
        f"{output_dir}/quality"
    )
    return scores_df


def recalibrate(labelled_scores: DataFrame, path: str) -> DataFrame:
    """Fit and save a calibration per model version.

    Return the counts for each predicted probability, along with its calibrated value.
    """
    score_counts_df = materialize(count_by_probability(labelled_scores))
    calibration_table = VersionedTable(
        labelled_scores.sparkSession, path, CALIBRATION_STEPS
    )
    calibration_table.replace(fit_calibration(score_counts_df))
    return apply_calibration(score_counts_df, calibration_table.read())


def calibrated_scores(scores: DataFrame, path: str) -> DataFrame:
    """Apply the calibration saved by :func:`recalibrate` to new scores."""
    calibration_table = VersionedTable(scores.sparkSession, path, CALIBRATION_STEPS)
    return apply_calibration(scores, calibration_table.read())
