"""Approximate distinct counts of renters reached, using daily HyperLogLog sketches per campaign."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from porchlight.functions.responses import is_accepted
from porchlight.schemas import DATE, STRING, columns

REACH_SKETCHES = columns(campaign_id=STRING, run_date=DATE, sketch=BinaryType())

# 2^14 HyperLogLog registers: at most 16 KiB and a 40-byte header, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_reach_sketches(send_batches: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the renters in accepted batches for each campaign and day."""
    renter_hash = when(isnotnull("renter_id"), xxhash64("renter_id"))
    return (
        send_batches.filter(is_accepted())
        .withColumn("renter_id", explode_outer("recipients"))
        .groupBy("campaign_id", "run_date")
        .agg(hll_sketch_agg(renter_hash, _SKETCH_PRECISION).alias("sketch"))
    )


def reach_between(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate each campaign's ``reach`` from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(col("run_date").between(start_date, end_date))
        .groupBy("campaign_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"))
    )


def rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate reach over each trailing window, as ``reach_<n>d`` columns per campaign and day."""
    window = Window.partitionBy("campaign_id").orderBy("day_no")
    unions = {
        n: hll_union_agg("sketch").over(window.rangeBetween(1 - n, 0))
        for n in window_days
    }
    return sketches.withColumn("day_no", unix_date("run_date")).select(
        "campaign_id",
        "run_date",
        *(
            hll_sketch_estimate(union).alias(f"reach_{n}d")
            for n, union in unions.items()
        ),
    )
