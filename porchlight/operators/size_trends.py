"""Anomaly bands and forecasts for the audience sizes that campaigns report.

Metric points are first aggregated to one row per campaign and day, so the size of each window
partition is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    regr_intercept,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from porchlight.functions.times import utc_date
from porchlight.operators.metrics import AUDIENCE_SIZE, filter_finite_points, with_tags

# Prevents floating-point error from flagging a size that is exactly on the band boundary.
_TOLERANCE = 1e-6


def daily_sizes(points: DataFrame) -> DataFrame:
    """Return the latest ``audience_size`` per campaign and UTC ``day``, using the max on ties."""
    return (
        with_tags(filter_finite_points(points, AUDIENCE_SIZE), "dag_id")
        .groupBy("dag_id", utc_date("ts").alias("day"))
        .agg(F.max(struct("ts", "value"))["value"].alias("audience_size"))
    )


def rolling_anomaly_band(
    sizes: DataFrame, days: int = 30, num_std: float = 2
) -> DataFrame:
    """Classify each daily size as above, below or inside its rolling band.

    The band is the mean of the preceding ``days``, plus or minus ``num_std`` standard deviations.
    """
    window = (
        Window.partitionBy("dag_id").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    size = col("audience_size")
    expected = col("expected")
    margin = num_std * col("deviation")
    status = (
        when(col("history_days") < 2, "NO_BASELINE")
        .when(size - (expected + margin) > _TOLERANCE, "ABOVE")
        .when((expected - margin) - size > _TOLERANCE, "BELOW")
        .otherwise("INSIDE")
    )
    return sizes.select(
        "*",
        count(size).over(window).alias("history_days"),
        avg(size).over(window).alias("expected"),
        stddev_samp(size).over(window).alias("deviation"),
    ).withColumn("verdict", status)


def forecast_sizes(sizes: DataFrame, run_date: date, days: int = 30) -> DataFrame:
    """Forecast each campaign's size on ``run_date`` by linear regression on the prior ``days``."""
    # Day offsets are relative to the run date, so the regression intercept is the forecast.
    day_offset = datediff("day", lit(run_date))
    size = col("audience_size")
    return (
        sizes.filter(day_offset.between(-days, -1))
        .groupBy("dag_id")
        .agg(
            count("*").alias("history_days"),
            avg(size).alias("mean_size"),
            coalesce(regr_intercept(size, day_offset), avg(size)).alias(
                "forecast_size"
            ),
        )
    )
