"""Daily score drift for each model version.

Drift is the exact Kolmogorov-Smirnov distance: the maximum gap between the empirical CDFs of a
day's scores and its baseline. Sorting every score once for each baseline that includes it would
be expensive, so the scores are first counted in narrow probability bins. The histogram gives the
gap at every bin edge and an upper bound within each bin, and only the scores in the few bins that
could contain a larger gap are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from porchlight.functions.aggregates import total
from porchlight.functions.anomalies import safe_ratio
from porchlight.functions.scores import HIGH_THRESHOLD, PROBABILITY
from porchlight.functions.times import utc_date
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import running_aggregates
from porchlight.operators.score_quality import select_valid_scores
from porchlight.scratch import materialize, stage_to_parquet

_DAY_KEY = ["model_version", "score_date"]
_BIN_KEY = [*_DAY_KEY, "cell"]

# Columns needed to compute the CDF gap within a bin, in addition to the bin's own scores.
_BIN_STATS_COLUMNS = ["own_below", "earlier_below", "scores", "baseline_scores"]


def score_drift(
    scores: DataFrame,
    baseline_days: int = 7,
    high_threshold: float = HIGH_THRESHOLD,
    *,
    cells: int = 1024
) -> DataFrame:
    """Compute the KS ``distance`` from the preceding days' scores, per model version and UTC day.

    ``cells`` is the number of histogram bins; it affects performance but not the result.
    """
    probability = col(PROBABILITY)
    binned_scores = materialize(
        select_valid_scores(scores).select(
            "model_version",
            utc_date("scored_at").alias("score_date"),
            floor(probability * cells).alias("cell"),
            probability,
        )
    )
    day_offsets = explode(sequence(lit(0), lit(baseline_days)))
    histogram = stage_to_parquet(
        _build_histogram(binned_scores, day_offsets, high_threshold)
    )
    within_bin_gaps = _cdf_gaps_within_bins(
        binned_scores, histogram.filter("may_hide_more"), day_offsets
    )
    score_count = col("scores")
    return (
        histogram.unionByName(within_bin_gaps, allowMissingColumns=True)
        .groupBy(*_DAY_KEY, score_count)
        .agg(
            (F.sum("score_sum") / score_count).alias("mean_score"),
            (F.sum("high_scores") / score_count).alias("high_share"),
            F.max("baseline_scores").alias("baseline_scores"),
            F.max("gap").alias("distance"),
        )
    )


def _cdf_difference(current_count: Column, baseline_count: Column) -> Column:
    """Return the day's CDF minus the baseline CDF, given cumulative counts within a bin."""
    current_cdf = safe_ratio(col("own_below") + current_count, col("scores"))
    return current_cdf - safe_ratio(
        col("earlier_below") + baseline_count, col("baseline_scores")
    )


def _build_histogram(
    binned_scores: DataFrame, day_offsets: Column, high_threshold: float
) -> DataFrame:
    """Count scores per day and bin, and compute the CDF gap at each bin's upper edge.

    ``own`` counts the day's scores and ``earlier`` counts the baseline's.
    """
    is_current_day = col("age") == 0
    current_count = col("own")
    baseline_count = col("earlier")
    day_window = Window.partitionBy(*_DAY_KEY)
    cumulative_window = day_window.orderBy("cell")
    gap_upper_bound = greatest(
        _cdf_difference(current_count, lit(0)), -_cdf_difference(lit(0), baseline_count)
    )
    return (
        binned_scores.groupBy(*_BIN_KEY)
        .agg(
            count("*").alias("count"),
            F.sum(PROBABILITY).alias("score_sum"),
            count_if(col(PROBABILITY) >= high_threshold).alias("high_scores"),
        )
        .withColumn("age", day_offsets)
        .groupBy(
            "model_version", date_add("score_date", "age").alias("score_date"), "cell"
        )
        .agg(
            total("count", is_current_day).alias("own"),
            total("count", ~is_current_day).alias("earlier"),
            total("score_sum", is_current_day).alias("score_sum"),
            total("high_scores", is_current_day).alias("high_scores"),
        )
        .withColumns(
            {
                "own_below": F.sum(current_count).over(cumulative_window)
                - current_count,
                "earlier_below": F.sum(baseline_count).over(cumulative_window)
                - baseline_count,
                "scores": F.sum(current_count).over(day_window),
                "baseline_scores": F.sum(baseline_count).over(day_window),
            }
        )
        .filter(col("scores") > 0)
        .withColumn("gap", F.abs(_cdf_difference(current_count, baseline_count)))
        .withColumn("may_hide_more", gap_upper_bound > F.max("gap").over(day_window))
    )


def _cdf_gaps_within_bins(
    binned_scores: DataFrame, candidate_bins: DataFrame, day_offsets: Column
) -> DataFrame:
    """Compute the CDF gap at every distinct probability within ``candidate_bins``."""
    age = col("age")
    bin_lookup = (
        candidate_bins.withColumn("age", day_offsets)
        .groupBy(
            "model_version", date_sub("score_date", age).alias("score_date"), "cell"
        )
        .agg(collect_list(struct(age, *_BIN_STATS_COLUMNS)).alias("days"))
    )
    counts_by_probability = (
        join_lookup(binned_scores, bin_lookup, _BIN_KEY)
        .select(*binned_scores.columns, inline("days"))
        .withColumn("score_date", date_add("score_date", age))
        .groupBy(*_BIN_KEY, *_BIN_STATS_COLUMNS, PROBABILITY)
        .agg(count_if(age == 0).alias("own"), count_if(age > 0).alias("earlier"))
    )
    cumulative_counts = running_aggregates(
        counts_by_probability,
        _BIN_KEY,
        [PROBABILITY],
        sums={"own_so_far": "own", "earlier_so_far": "earlier"},
    )
    gap = F.abs(_cdf_difference(col("own_so_far"), col("earlier_so_far")))
    return cumulative_counts.select(*_DAY_KEY, "scores", gap.alias("gap"))
