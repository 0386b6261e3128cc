"""Pre-cutoff features and post-cutoff labels for the conversion model."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
)

from porchlight.functions.times import DAY, as_utc, days_before, within_lookback
from porchlight.operators.activity import (
    APPLICATION_COMPLETE,
    APPLICATION_START,
    LEASE_SIGNED,
    SEARCH,
    select_events,
)

# Event count features as (event type, lookback days before the cutoff). None matches any type.
FEATURES = (
    (None, 7),
    (None, 30),
    (None, 90),
    (None, 270),
    (SEARCH, 90),
    (APPLICATION_START, 14),
    (APPLICATION_START, 90),
    (APPLICATION_COMPLETE, 14),
    (APPLICATION_COMPLETE, 90),
    (LEASE_SIGNED, 14),
    (LEASE_SIGNED, 90),
)


def empty_feature_vector() -> Column:
    """Return the all-zero feature vector used for renters with no events."""
    return array_to_vector(array_repeat(lit(0.0), len(FEATURES)))


def with_features(
    renters: DataFrame, activity: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add a ``features`` vector from the events before ``cutoff``.

    Counts are log-transformed so that outliers such as crawlers do not dominate the fit.
    """

    def build_feature(event_type: str | None, days: int) -> Column:
        condition = within_lookback(col("event_timestamp"), cutoff, days)
        if event_type:
            condition &= col("event_type") == event_type
        return log1p(count_if(condition))

    max_lookback_days = max(days for _, days in FEATURES)
    renter_features = (
        select_events(
            activity, since=days_before(cutoff, max_lookback_days), before=cutoff
        )
        .groupBy("renter_id")
        .agg(
            array_to_vector(array(*(build_feature(*spec) for spec in FEATURES))).alias(
                "features"
            )
        )
    )
    imputed = coalesce("features", empty_feature_vector())
    return renters.join(renter_features, "renter_id", "left").withColumn(
        "features", imputed
    )


def with_conversion_label(
    renters: DataFrame, activity: DataFrame, cutoff: datetime, days: int
) -> DataFrame:
    """Add ``converted``, true if the renter signed a lease in the ``days`` from ``cutoff`` on."""
    leases = select_events(
        activity, LEASE_SIGNED, since=cutoff, before=as_utc(cutoff) + days * DAY
    )
    converted_renters = (
        leases.select("renter_id").distinct().withColumn("converted", lit(True))
    )
    return renters.join(converted_renters, "renter_id", "left").fillna(
        {"converted": False}
    )
