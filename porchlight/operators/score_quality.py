"""Score evaluation metrics per model version.

There are only a few versions, each with many rows, so the exact rank statistics pre-aggregate by
probability and compute range-partitioned running totals instead of using one window per version.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, least, lit

from porchlight import schemas
from porchlight.functions.aggregates import approx_percentiles, total
from porchlight.functions.anomalies import safe_ratio
from porchlight.functions.scores import HIGH_THRESHOLD, PROBABILITY, is_probability
from porchlight.functions.times import WEEK, as_utc, instant, utc_date
from porchlight.operators.conversions import mark_conversions
from porchlight.operators.ordering import running_aggregates


def select_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct score rows that have no nulls and a valid probability."""
    non_null_scores = scores.select(*schemas.SCORES.names).dropna()
    return non_null_scores.filter(is_probability(col(PROBABILITY))).distinct()


def label_scores(
    scores: DataFrame, activity: DataFrame, as_of: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Label each valid score with whether a lease followed within ``horizon``.

    Scores whose horizon has not elapsed by ``as_of`` are excluded.
    """
    matured_scores = scores.filter(col("scored_at") <= instant(as_utc(as_of) - horizon))
    return mark_conversions(
        select_valid_scores(matured_scores), activity, "scored_at", horizon
    )


def count_by_probability(labeled_scores: DataFrame) -> DataFrame:
    """Count cases and conversions per model version and distinct probability."""
    return labeled_scores.groupBy("model_version", PROBABILITY).agg(
        count("*").alias("cases"), count_if("converted").alias("conversions")
    )


def calibration_bins(labeled_scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute predicted and observed conversion rates and the Brier score per equal-width bin."""
    probability = col(PROBABILITY)
    label = col("converted").cast("int")
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    return labeled_scores.groupBy("model_version", bin_index.alias("band")).agg(
        count("*").alias("cases"),
        F.sum(label).alias("conversions"),
        avg(probability).alias("mean_predicted"),
        avg(label).alias("observed_rate"),
        avg((probability - label) ** 2).alias("brier"),
    )


def ranking_quality(
    labeled_scores: DataFrame, high_threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Compute the exact ROC AUC and the top bucket's precision and recall per model version."""
    positives = col("conversions")
    negatives = col("misses")
    cumulative_counts = running_aggregates(
        count_by_probability(labeled_scores).withColumn(
            "misses", col("cases") - positives
        ),
        ["model_version"],
        [PROBABILITY],
        sums={"misses_so_far": "misses"},
    )
    # Each positive outranks all negatives with a lower probability; ties count as half.
    concordant_pairs = F.sum(positives * (col("misses_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    is_high = col(PROBABILITY) >= high_threshold
    return cumulative_counts.groupBy("model_version").agg(
        F.sum("cases").alias("cases"),
        F.sum(positives).alias("conversions"),
        safe_ratio(concordant_pairs, total_pairs).alias("auc"),
        safe_ratio(total(positives, is_high), total("cases", is_high)).alias(
            "high_precision"
        ),
        safe_ratio(total(positives, is_high), F.sum(positives)).alias("high_recall"),
    )


def score_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate probability percentiles (``p10`` etc.) per model version and UTC day."""
    return (
        scores.dropna(subset=["model_version", "scored_at"])
        .filter(is_probability(col(PROBABILITY)))
        .groupBy("model_version", utc_date("scored_at").alias("score_date"))
        .agg(
            count("*").alias("scores"),
            *approx_percentiles(col(PROBABILITY), percentiles)
        )
    )
