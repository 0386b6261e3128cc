"""Conversion attribution: link signed leases to the messages and scores that preceded them.

These operators avoid many-to-many joins on the renter, because one account may have thousands of
scores, messages and leases.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from porchlight.functions.responses import is_accepted
from porchlight.functions.scores import PROBABILITY, score_bucket, score_record
from porchlight.functions.times import WEEK, as_utc, instant, to_micros, time_slot
from porchlight.operators.activity import LEASE_SIGNED, select_events
from porchlight.operators.audience import renter_ids
from porchlight.operators.batch_log import explode_recipients
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import running_aggregates
from porchlight.scratch import materialize


def mark_conversions(
    df: DataFrame, activity: DataFrame, ts_col: str, horizon: timedelta = WEEK
) -> DataFrame:
    """Add ``converted``: whether the renter signed a lease in ``(ts_col, ts_col + horizon]``.

    Time is bucketed into ``horizon``-wide slots, so only the last lease in the row's slot and the
    first in the next slot need to be checked. This takes a single lookup join.
    """
    signed_micros = unix_micros("event_timestamp")
    slots_back = col("slots_back")
    leases = (
        select_events(activity, LEASE_SIGNED)
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy(
            "renter_id",
            (time_slot("event_timestamp", horizon) - slots_back).alias("_slot"),
        )
        .agg(
            F.max(when(slots_back == 0, signed_micros)).alias("_last_here"),
            F.min(when(slots_back == 1, signed_micros)).alias("_first_next"),
        )
    )
    start_micros = unix_micros(ts_col)
    converted = (col("_last_here") > start_micros) | (
        col("_first_next") <= start_micros + to_micros(horizon)
    )
    with_slot = df.withColumn("_slot", time_slot(ts_col, horizon))
    return join_lookup(with_slot, leases, ["renter_id", "_slot"], "left").select(
        *df.columns, coalesce(converted, lit(False)).alias("converted")
    )


def attach_score_as_of(
    df: DataFrame, scores: DataFrame, ts_col: str, max_age: timedelta = WEEK
) -> DataFrame:
    """Add the latest score's probability as of ``ts_col``, or null if older than ``max_age``.

    This as-of join unions scores and rows into one timeline per renter, then forward-fills the
    latest score.
    """
    score_updates = (
        scores.filter(isnotnull("renter_id") & isnotnull("scored_at"))
        .select(
            "renter_id", col("scored_at").alias(ts_col), score_record().alias("_score")
        )
        .distinct()
    )
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        score_updates.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    other_cols = [name for name in df.columns if name not in ("renter_id", ts_col)]
    order_cols = [ts_col, "_is_row", "_score", *other_cols]
    forward_filled = running_aggregates(
        timeline, ["renter_id"], order_cols, maxima={"_newest": "_score"}
    )
    age_micros = unix_micros(ts_col) - unix_micros("_newest.scored_at")
    probability = when(age_micros <= to_micros(max_age), col(f"_newest.{PROBABILITY}"))
    return forward_filled.filter("_is_row").select(
        *df.columns, probability.alias(PROBABILITY)
    )


def outcomes_by_bucket(
    send_batches: DataFrame,
    scores: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Compute lease conversion rates by campaign and the renter's score bucket at contact time.

    A contact is a renter's first accepted message per campaign and day. Contacts whose
    ``horizon`` has not elapsed by ``as_of`` are excluded.
    """
    cutoff_ts = instant(as_utc(as_of) - horizon)
    contacts = (
        explode_recipients(
            send_batches.filter(is_accepted() & (col("finished_at") <= cutoff_ts))
        )
        .groupBy("renter_id", "campaign_id", "run_date")
        .agg(F.min("finished_at").alias("sent_at"))
    )
    scored_contacts = attach_score_as_of(
        contacts, scores.filter(col("scored_at") <= cutoff_ts), "sent_at"
    )
    return (
        mark_conversions(scored_contacts, activity, "sent_at", horizon)
        .groupBy("campaign_id", score_bucket(col(PROBABILITY)).alias("score_bucket"))
        .agg(
            count("*").alias("contacts"),
            count_if(isnull(PROBABILITY)).alias("unscored"),
            count_if("converted").alias("conversions"),
        )
        .withColumn("conversion_rate", col("conversions") / col("contacts"))
    )


def attribute_leases(
    activity: DataFrame, send_batches: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Attribute each lease to the last accepted batch in the preceding ``horizon`` (last touch).

    Touches are a running sum per renter: each message adds 1 when it is sent and subtracts 1 when
    its horizon ends. Leases sort first on timestamp ties, so a message sent exactly ``horizon``
    before signing is included and one sent at the moment of signing is excluded.
    """
    leases = materialize(
        select_events(activity, LEASE_SIGNED)
        .select("renter_id", unix_micros("event_timestamp").alias("at"))
        .distinct()
    )
    accepted_recipients = explode_recipients(send_batches.filter(is_accepted()))
    sent_micros = unix_micros("finished_at")
    boundary_events = array(
        struct(sent_micros.alias("at"), lit(1).alias("change")),
        struct((sent_micros + to_micros(horizon)).alias("at"), lit(-1).alias("change")),
    )
    message = struct("finished_at", "batch_id", "campaign_id")
    touch_deltas = (
        join_lookup(accepted_recipients, renter_ids(leases), "renter_id", "left_semi")
        .select("renter_id", "batch_id", "campaign_id", "finished_at")
        .distinct()
        .select("*", inline(boundary_events))
        .select(
            "renter_id",
            "at",
            "batch_id",
            "change",
            when(col("change") > 0, message).alias("message"),
        )
    )
    timeline = running_aggregates(
        leases.unionByName(touch_deltas, allowMissingColumns=True),
        ["renter_id"],
        ["at", "batch_id"],
        sums={"touches": "change"},
        maxima={"latest": "message"},
    )
    last_touch = when(col("touches") > 0, col("latest"))
    return timeline.filter(isnull("batch_id")).select(
        "renter_id",
        timestamp_micros("at").alias("signed_at"),
        "touches",
        last_touch["campaign_id"].alias("campaign_id"),
        last_touch["batch_id"].alias("batch_id"),
        last_touch["finished_at"].alias("sent_at"),
    )
