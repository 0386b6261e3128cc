"""Monotonic calibration of each model version's scores to observed lease rates.

Fits an isotonic regression with the pool adjacent violators algorithm (PAVA). The result does not
depend on pooling order, so range partitions of scores are pooled in parallel and only their few
remaining steps are merged. Each task streams through its partition, holding only one chunk and
the accumulated steps in memory regardless of partition size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    floor,
    lead,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from porchlight.functions.scores import PROBABILITY, is_probability
from porchlight.operators.joins import join_lookup
from porchlight.schemas import BIGINT, DOUBLE, INT, STRING, columns
from porchlight.session import enable_pickle_by_value

# Each step applies from its ``from_probability`` up to that of the model version's next step.
CALIBRATION_STEPS = columns(
    model_version=STRING, from_probability=DOUBLE, calibrated_probability=DOUBLE
)

_POOLS = columns(
    model_version=STRING,
    piece=INT,
    from_probability=DOUBLE,
    cases=BIGINT,
    conversions=BIGINT,
)
_GROUP_KEY = ["model_version", "piece"]
_MERGE_FAN_IN = 64
_LOOKUP_BINS = 1024


def _pool_adjacent_violators(score_counts: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent rows of sorted input until each group's conversion rates strictly increase."""
    group_ids = (
        score_counts.groupby(_GROUP_KEY, sort=False, dropna=False).ngroup().to_numpy()
    )
    cases = score_counts["cases"].to_numpy()
    conversions = score_counts["conversions"].to_numpy()
    starts = np.arange(len(score_counts))
    while True:
        is_boundary = (np.diff(conversions / cases) > 0) | (
            np.diff(group_ids[starts]) != 0
        )
        if is_boundary.all():
            return score_counts.iloc[starts].assign(
                cases=cases, conversions=conversions
            )
        idx = np.flatnonzero(np.append(True, is_boundary))
        starts = starts[idx]
        cases = np.add.reduceat(cases, idx)
        conversions = np.add.reduceat(conversions, idx)


def _pool_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pending = []
    for chunk in filter(len, chunks):
        pools = _pool_adjacent_violators(
            pd.concat([*pending, chunk], ignore_index=True)
        )
        group_ids = pools.groupby(_GROUP_KEY, sort=False, dropna=False).ngroup()
        yield pools[group_ids != group_ids.iloc[-1]]
        pending = [pools[group_ids == group_ids.iloc[-1]]]
    yield from pending


def fit_calibration(score_counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fit ``CALIBRATION_STEPS`` to case and conversion counts per model version and probability.

    ``ranges`` is the number of range partitions; by default it depends on the input size.
    """
    enable_pickle_by_value()
    num_partitions = ranges or int(
        score_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def pool_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.select(*_POOLS.names).sortWithinPartitions(
            *_GROUP_KEY, "from_probability"
        )
        return sorted_df.mapInPandas(_pool_chunks, _POOLS)

    keys = ["model_version", "from_probability"]
    steps = score_counts.withColumnRenamed(PROBABILITY, "from_probability")
    partitioned = (
        steps.repartitionByRange(ranges, *keys)
        if ranges
        else steps.repartitionByRange(*keys)
    )
    pools = pool_partitions(partitioned.withColumn("piece", spark_partition_id()))
    while num_partitions > 1:
        merged = pools.withColumn("piece", (col("piece") / _MERGE_FAN_IN).cast("int"))
        pools = pool_partitions(merged.repartition(*_GROUP_KEY))
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
    rate = col("conversions") / col("cases")
    return pools.select(
        "model_version", "from_probability", rate.alias("calibrated_probability")
    )


def _probability_bin(probability: Column) -> Column:
    return when(is_probability(probability), floor(probability * _LOOKUP_BINS))


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, null for unknown model versions and scores outside [0, 1].

    Scores below a version's first step get that step's value. Steps are indexed by the narrow
    probability bins they overlap, so each score is compared with only a few candidate steps.
    """
    window = Window.partitionBy("model_version").orderBy("from_probability")
    start = when(row_number().over(window) > 1, col("from_probability")).otherwise(0.0)
    end = lead("from_probability", default=1.0).over(window)
    steps_by_bin = (
        steps.withColumns({"start": start, "end": end})
        .withColumn(
            "_cell",
            explode(
                sequence(_probability_bin(col("start")), _probability_bin(col("end")))
            ),
        )
        .groupBy("model_version", "_cell")
        .agg(collect_list(struct("start", "calibrated_probability")).alias("_steps"))
    )
    probability = col(PROBABILITY)
    step = array_max(
        F.filter("_steps", lambda candidate: candidate["start"] <= probability)
    )
    binned_scores = scores.withColumn("_cell", _probability_bin(probability))
    return join_lookup(
        binned_scores, steps_by_bin, ["model_version", "_cell"], "left"
    ).select(
        *scores.columns, step["calibrated_probability"].alias("calibrated_probability")
    )
