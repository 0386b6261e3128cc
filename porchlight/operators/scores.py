"""Select model scores and join them to the audience."""

import math
from datetime import date, datetime, time, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    unix_micros,
)

from porchlight.functions.scores import PROBABILITY, score_bucket, score_record
from porchlight.functions.times import DAY, to_micros, utc_date, within_lookback
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import number_rows

MAX_SCORE_AGE = timedelta(hours=6)
MIN_COVERAGE = 0.5


def aggregate_latest_scores(scores: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each renter's latest score and bucket, plus any named aggregates in ``extra_aggs``.

    The latest row is selected even if its probability is invalid. Supports streaming DataFrames.
    """
    return (
        scores.filter(isnotnull("renter_id") & isnotnull("scored_at"))
        .groupBy("renter_id")
        .agg(
            F.max(score_record()).alias("newest"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
        .select(
            "renter_id",
            f"newest.{PROBABILITY}",
            "newest.model_version",
            "newest.scored_at",
            score_bucket(col(f"newest.{PROBABILITY}")).alias("score_bucket"),
            *extra_aggs,
        )
    )


def latest_scores(scores: DataFrame, run_ts: datetime, days: int = 7) -> DataFrame:
    """Return each renter's latest score since ``days`` before the run, across model versions."""
    return aggregate_latest_scores(
        scores.filter(within_lookback(col("scored_at"), run_ts, days))
    )


def attach_scores(
    audience: DataFrame, latest: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Add probability, model version and bucket. Unscored renters are kept and bucketed as ``LOW``.

    Set ``distinct`` if the audience is unique by renter: the join key then has no skew, so the
    audience's partitioning can be preserved.
    """
    lookup = latest.select("renter_id", PROBABILITY, "model_version")
    if distinct:
        scored = audience.join(lookup, "renter_id", "left")
    else:
        scored = join_lookup(audience, lookup, "renter_id", "left")
    return scored.withColumn("score_bucket", score_bucket(col(PROBABILITY)))


def fresh_scores(
    scores: DataFrame, check_time: time, max_age: timedelta = MAX_SCORE_AGE
) -> DataFrame:
    """Keep scores that pass the freshness check for their UTC day, and add it as ``run_date``.

    A score is fresh if it is no older than ``max_age`` at ``check_time`` UTC on that day.
    """
    check_offset = datetime.combine(date.min, check_time, tzinfo=None) - datetime.min
    time_of_day = pmod(unix_micros("scored_at"), lit(to_micros(DAY)))
    fresh_scores = scores.filter(time_of_day >= to_micros(check_offset - max_age))
    return fresh_scores.withColumn("run_date", utc_date("scored_at"))


def score_coverage(
    snapshots: DataFrame, fresh_scores: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Compute the fraction of renters in each daily snapshot who have a fresh score."""
    key_cols = ["run_date", "renter_id"]
    combined = snapshots.select(*key_cols, lit(False).alias("is_score")).union(
        fresh_scores.select(*key_cols, lit(True))
    )
    coverage = col("fresh_renters") / col("renters")
    return (
        combined.groupBy(*key_cols)
        .agg(
            bool_or(~col("is_score")).alias("listed"),
            bool_or("is_score").alias("fresh"),
        )
        .filter("listed")
        .groupBy("run_date")
        .agg(count("*").alias("renters"), count_if("fresh").alias("fresh_renters"))
        .withColumns({"coverage": coverage, "low_coverage": coverage < min_coverage})
    )


def select_top_scored(
    scored_audience: DataFrame, top_fraction: float = 0.1
) -> DataFrame:
    """Return the highest-scoring ``top_fraction`` of distinct renters, rounding the count up.

    ``priority`` is a 1-based rank by descending probability (nulls last), then by renter ID.
    """
    renters = scored_audience.select(
        "renter_id", PROBABILITY, "score_bucket"
    ).distinct()
    ranked, num_renters = number_rows(
        renters, [desc_nulls_last(PROBABILITY), "renter_id"]
    )
    # Use Fraction: a float product can land just above a whole number and be rounded up.
    limit = math.ceil(num_renters * Fraction(str(top_fraction)))
    return ranked.filter(col("row_no") < limit).select(
        (col("row_no") + 1).alias("priority"), *renters.columns
    )
