"""Audience selection: lapsed, contactable renters who are still searching.

Activity and suppressions are reduced to one row per renter before they are joined to profiles,
so a high-volume account adds only one shuffled row per task.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
)

from porchlight.functions.eligibility import (
    has_consent,
    has_contact,
    has_status,
    inactive_for,
    min_event_count,
    outside_dnd,
)
from porchlight.functions.times import (
    to_utc_date,
    days_before,
    days_since,
    instant,
    utc_date,
)
from porchlight.operators.activity import SEARCH, count_events, select_events
from porchlight.operators.joins import join_lookup
from porchlight.schemas import AUDIENCE


@dataclass(frozen=True)
class AudienceRules:
    """Eligibility thresholds for a campaign.

    With ``bounded``, searches after the run time are ignored, so that a late rerun selects the
    same renters as an on-time run.
    """

    status: str = "churned"
    inactive_days: int = 30
    lookback_days: int = 90
    min_searches: int = 3
    bounded: bool = False

    def __post_init__(self):
        if self.min_searches < 1:
            raise ValueError("min_searches must be at least 1.")


DEFAULT_RULES = AudienceRules()


def static_profile_conditions(rules: AudienceRules) -> dict[str, Column]:
    """Return the profile conditions that do not depend on the run time, keyed by name."""
    return {
        "churned": has_status(col("subscription_status"), rules.status),
        "phone": has_contact(col("phone")),
        "consent": has_consent(col("sms_consent")),
    }


def time_based_profile_conditions(
    run_ts: Column, rules: AudienceRules
) -> dict[str, Column]:
    """Return the profile conditions that depend on the run time, keyed by name."""
    return {
        "inactive": inactive_for(col("last_login"), run_ts, rules.inactive_days),
        "no_dnd": outside_dnd(col("dnd_until"), run_ts),
    }


def _all_of(conditions: dict[str, Column]) -> Column:
    return reduce(operator.and_, conditions.values())


def filter_candidate_profiles(
    profiles: DataFrame, run_ts: datetime, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that satisfy all profile-only rules."""
    return profiles.filter(
        _all_of(
            static_profile_conditions(rules)
            | time_based_profile_conditions(instant(run_ts), rules)
        )
    )


def count_searches(
    activity: DataFrame, run_ts: datetime, rules: AudienceRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``search_count`` for each renter who searched within the lookback window."""
    searches = select_events(activity, SEARCH)
    return count_events(
        searches, run_ts, SEARCH, rules.lookback_days, bounded=rules.bounded
    )


def renter_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null renter IDs."""
    return df.select("renter_id").filter(isnotnull("renter_id")).distinct()


def exclude_suppressed(df: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Drop rows for renters on the suppression list, regardless of reason or date."""
    return join_lookup(df, renter_ids(suppressions), "renter_id", "left_anti")


def join_activity_counts(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join profiles to per-renter counts, dropping renters that have none."""
    return join_lookup(profiles, counts, "renter_id")


def project_audience(df: DataFrame, run_date: Column, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the six audience columns."""
    return df.select(
        *leading_cols,
        "renter_id",
        "email",
        "phone",
        "last_login",
        "search_count",
        days_since(run_date, "last_login").alias("days_since_login"),
    )


def select_qualified_renters(
    activity: DataFrame,
    suppressions: DataFrame,
    run_ts: datetime,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``search_count`` for each unsuppressed renter who meets the search threshold."""
    counts = count_searches(activity, run_ts, rules)
    active_searchers = counts.filter(
        min_event_count(col("search_count"), rules.min_searches)
    )
    return active_searchers.join(renter_ids(suppressions), "renter_id", "left_anti")


def build_audience_rows(
    profiles: DataFrame,
    renters: DataFrame,
    run_ts: datetime,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Build audience rows from :func:`select_qualified_renters` output, with extra columns last.

    Tables with one row per renter are co-partitioned. Joining them to each other first means
    that the wide profile rows are shuffled only once.
    """
    members = join_activity_counts(
        filter_candidate_profiles(profiles, run_ts, rules), renters
    )
    extra_cols = renters.drop("renter_id", "search_count").columns
    audience = project_audience(members, lit(to_utc_date(run_ts)), *extra_cols)
    return audience.select(*AUDIENCE.names, *extra_cols)


def select_audience(
    profiles: DataFrame,
    activity: DataFrame,
    suppressions: DataFrame,
    run_ts: datetime,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per profile row that passes all seven rules, preserving duplicates."""
    renters = select_qualified_renters(activity, suppressions, run_ts, rules)
    return build_audience_rows(profiles, renters, run_ts, rules)


def select_historical_audiences(
    profiles: DataFrame,
    activity: DataFrame,
    suppressions: DataFrame,
    run_times: Sequence[datetime],
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each run's audience by ``run_date``, ignoring activity after that run's time.

    Activity is scanned and shuffled once with one counter per run, so ``run_times`` should cover
    weeks rather than years.
    """
    lookback_windows = [
        (days_before(run_ts, rules.lookback_days), run_ts) for run_ts in run_times
    ]
    event_ts = col("event_timestamp")
    count_exprs = [
        count_if(event_ts.between(instant(start), instant(end)))
        for start, end in lookback_windows
    ]
    counts = (
        select_events(
            activity, SEARCH, since=min(lookback_windows)[0], through=max(run_times)
        )
        .groupBy("renter_id")
        .agg(array(*count_exprs).alias("counts"))
        .filter(min_event_count(array_max("counts"), rules.min_searches))
        .join(renter_ids(suppressions), "renter_id", "left_anti")
    )
    members = join_activity_counts(
        profiles.filter(_all_of(static_profile_conditions(rules))), counts
    )
    run_ts = get(array(*map(instant, run_times)), "run_no")
    daily_audiences = (
        members.select("*", posexplode("counts").alias("run_no", "search_count"))
        .filter(min_event_count(col("search_count"), rules.min_searches))
        .filter(_all_of(time_based_profile_conditions(run_ts, rules)))
        .withColumn("run_date", utc_date(run_ts))
    )
    return project_audience(daily_audiences, col("run_date"), "run_date")
