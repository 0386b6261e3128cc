"""Column expressions for model scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, struct, when

PROBABILITY = "predicted_conversion_probability"

# Score buckets from highest to lowest, and the minimum probabilities for the top two.
BUCKETS = ("HIGH", "MEDIUM", "LOW")
HIGH_THRESHOLD = 0.7
MEDIUM_THRESHOLD = 0.4


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers, so it would rank as a top score."""
    return when(~isnan(value), value)


def is_probability(value: Column) -> Column:
    """Return whether ``value`` is between 0 and 1, inclusive. False for NaN."""
    return value.between(0.0, 1.0)


def score_bucket(
    probability: Column, high: float = HIGH_THRESHOLD, medium: float = MEDIUM_THRESHOLD
) -> Column:
    """Return ``HIGH``, ``MEDIUM`` or ``LOW``. Lower bounds are inclusive; null or NaN is ``LOW``."""
    score = nan_to_null(probability)
    return when(score >= high, "HIGH").when(score >= medium, "MEDIUM").otherwise("LOW")


def score_record() -> Column:
    """Return a score row as a sortable struct whose maximum is the latest score.

    Ties on ``scored_at`` are broken by highest model version, then highest probability.
    """
    return struct(
        "scored_at", "model_version", nan_to_null(col(PROBABILITY)).alias(PROBABILITY)
    )
