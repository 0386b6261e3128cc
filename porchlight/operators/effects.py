"""Campaign effectiveness metrics: lease conversion lift and time to lease."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    product,
    try_divide,
    unix_micros,
    when,
)

from porchlight.functions.responses import is_accepted
from porchlight.functions.times import DAY, WEEK, as_utc, instant, to_micros
from porchlight.operators.activity import LEASE_SIGNED, select_events
from porchlight.operators.batch_log import explode_recipients
from porchlight.operators.conversions import mark_conversions
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import running_aggregates
from porchlight.scratch import materialize


def message_lift(
    send_batches: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Compute each campaign's lift as the ratio of lease rates for reached and missed renters.

    Failed deliveries serve as a natural control group. The comparison is stratified by day with
    Mantel-Haenszel weights, so daily variation in delivery does not confound the lease rates. Only
    days with both groups and cases whose ``horizon`` has elapsed by ``as_of`` are included.
    """
    cases = (
        explode_recipients(send_batches)
        .groupBy("campaign_id", "run_date", "renter_id")
        .agg(
            F.min("finished_at").alias("tried_at"),
            F.max(is_accepted()).alias("was_reached"),
        )
        .filter(col("tried_at") <= instant(as_utc(as_of) - horizon))
    )
    groups = {"reached": col("was_reached"), "missed": ~col("was_reached")}
    weight = col("reached") / (col("reached") + col("missed")) * col("missed")
    return (
        mark_conversions(cases, activity, "tried_at", horizon)
        .groupBy("campaign_id", "run_date")
        .agg(
            *(count_if(in_group).alias(name) for name, in_group in groups.items()),
            *(
                avg(when(in_group, col("converted").cast("int"))).alias(f"{name}_share")
                for name, in_group in groups.items()
            ),
        )
        .filter((col("reached") > 0) & (col("missed") > 0))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("days"),
            *(F.sum(name).alias(name) for name in groups),
            *(
                (F.sum(weight * col(f"{name}_share")) / F.sum(weight)).alias(
                    f"{name}_rate"
                )
                for name in groups
            ),
        )
        .withColumn("lift", try_divide("reached_rate", "missed_rate"))
    )


def time_to_lease(
    send_batches: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each campaign's Kaplan-Meier lease curve by full days since a renter's first message.

    Renters without a lease are right-censored at ``as_of``.
    """
    delivered = send_batches.filter(
        is_accepted() & (col("finished_at") <= instant(as_of))
    )
    cohort = (
        explode_recipients(delivered)
        .groupBy("campaign_id", "renter_id")
        .agg(unix_micros(F.min("finished_at")).alias("entered"))
    )
    leases = select_events(activity, LEASE_SIGNED, through=as_of).select(
        "renter_id", unix_micros("event_timestamp").alias("signed_at")
    )
    duration_micros = coalesce("signed_at", unix_micros(instant(as_of))) - col(
        "entered"
    )
    daily_counts = (
        _with_next_lease(cohort, leases)
        .withColumn(
            "day_no", call_function("div", duration_micros, lit(to_micros(DAY)))
        )
        .groupBy("campaign_id", "day_no")
        .agg(count("*").alias("leaving"), count("signed_at").alias("signed"))
    )
    window = Window.partitionBy("campaign_id")
    survival = product(1 - col("signed") / col("followed")).over(
        window.orderBy("day_no")
    )
    return daily_counts.withColumn(
        "followed", F.sum("leaving").over(window.orderBy(desc("day_no")))
    ).select(
        "campaign_id",
        "day_no",
        "followed",
        "signed",
        (col("leaving") - col("signed")).alias("still_waiting"),
        (1 - survival).alias("signed_share"),
    )


def _with_next_lease(cohort: DataFrame, leases: DataFrame) -> DataFrame:
    """Add ``signed_at``, the time of the renter's first lease after cohort entry, if any.

    Each renter's first and last lease resolve nearly all cases. Only renters who entered between
    two leases need an as-of join, which backfills the next lease along a combined timeline.
    """
    lease_bounds = leases.groupBy("renter_id").agg(
        F.min("signed_at").alias("first"), F.max("signed_at").alias("last")
    )
    joined = materialize(join_lookup(cohort, lease_bounds, "renter_id", "left"))
    entered = col("entered")
    between_leases = ((col("first") <= entered) & (entered < col("last"))).eqNullSafe(
        True
    )
    next_lease = when(col("first") > entered, col("first")).alias("signed_at")
    resolved = joined.filter(~between_leases).select(
        "campaign_id", "entered", next_lease
    )
    negated_ts = -col("signed_at")
    timeline = (
        joined.filter(between_leases)
        .select("renter_id", "campaign_id", "entered", (-entered).alias("ago"))
        .unionByName(
            leases.select(
                "renter_id", negated_ts.alias("ago"), negated_ts.alias("lease")
            ).distinct(),
            allowMissingColumns=True,
        )
    )
    sort_cols = ["ago", "lease", "campaign_id"]
    backfilled = running_aggregates(
        timeline, ["renter_id"], sort_cols, maxima={"next": "lease"}
    )
    return resolved.union(
        backfilled.filter(isnull("lease")).select(
            "campaign_id", "entered", -col("next")
        )
    )
