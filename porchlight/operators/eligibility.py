"""Audience eligibility diagnostics: exclusion reasons, rule funnel and threshold sensitivity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    split,
    when,
    zeroifnull,
)

from porchlight.frames import create_single_row_df
from porchlight.functions.aggregates import total
from porchlight.functions.eligibility import inactive_for, min_event_count
from porchlight.functions.times import days_before, instant, within_lookback
from porchlight.operators.activity import SEARCH, select_events
from porchlight.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    filter_candidate_profiles,
    count_searches,
    exclude_suppressed,
    renter_ids,
    static_profile_conditions,
    time_based_profile_conditions,
)
from porchlight.operators.joins import join_lookup

RULE_ORDER = (
    "inactive",
    "churned",
    "searches",
    "phone",
    "consent",
    "not_suppressed",
    "no_dnd",
)


def exclusion_reasons(
    profiles: DataFrame,
    activity: DataFrame,
    suppressions: DataFrame,
    run_ts: datetime,
    rules: AudienceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each profile row's failed rules as a comma-separated string in ``RULE_ORDER``."""
    suppressed = renter_ids(suppressions).withColumn("suppressed", lit(True))
    renter_lookup = count_searches(activity, run_ts, rules).join(
        suppressed, "renter_id", "full"
    )
    search_count = zeroifnull("search_count")
    checks = {
        **static_profile_conditions(rules),
        **time_based_profile_conditions(instant(run_ts), rules),
        "searches": min_event_count(search_count, rules.min_searches),
        "not_suppressed": isnull("suppressed"),
    }
    failed = concat_ws(
        ",", *(when(checks[rule], None).otherwise(rule) for rule in RULE_ORDER)
    )
    return (
        join_lookup(profiles, renter_lookup, "renter_id", "left")
        .select(
            "renter_id",
            search_count.alias("search_count"),
            failed.alias("failed_rules"),
        )
        .withColumn("eligible", col("failed_rules") == "")
    )


def eligibility_funnel(reasons: DataFrame) -> DataFrame:
    """Count the profiles each rule excludes, both sequentially and independently.

    ``reasons`` is the output of :func:`exclusion_reasons`.
    """
    # At most 2^7 combinations. The zero-count row ensures every rule appears even for empty input.
    combinations = (
        reasons.groupBy("failed_rules")
        .agg(count("*").alias("profiles"))
        .union(create_single_row_df(reasons.sparkSession).select(lit(""), lit(0)))
    )
    rule_order = lit(list(RULE_ORDER))
    failed_rules = split("failed_rules", ",")
    rule = col("rule")
    index = col("index")
    reaches_step = ~arrays_overlap(failed_rules, F.slice(rule_order, 1, index))
    fails_rule = array_contains(failed_rules, rule)
    return (
        combinations.select("*", posexplode(rule_order).alias("index", "rule"))
        .groupBy((index + 1).alias("step"), rule)
        .agg(
            total("profiles", reaches_step).alias("entering"),
            total("profiles", reaches_step & ~fails_rule).alias("remaining"),
            total("profiles", fails_rule).alias("failing"),
            total("profiles", col("failed_rules") == rule).alias("failing_only"),
        )
    )


def threshold_sweep(
    profiles: DataFrame,
    activity: DataFrame,
    suppressions: DataFrame,
    run_ts: datetime,
    *,
    lookback_days: Sequence[int] = (30, 60, 90, 180),
    min_searches: Sequence[int] = (1, 3, 5, 10),
    inactive_days: Sequence[int] = (14, 30, 60),
) -> DataFrame:
    """Compute the audience size for every threshold combination in one pass over the inputs."""
    event_ts = col("event_timestamp")
    last_login = col("last_login")
    search_counts = [
        count_if(within_lookback(event_ts, run_ts, days)) for days in lookback_days
    ]
    searches = (
        select_events(activity, SEARCH, since=days_before(run_ts, max(lookback_days)))
        .groupBy("renter_id")
        .agg(array(*search_counts).alias("searches"))
    )
    loosest_rules = AudienceRules(
        inactive_days=min(inactive_days), min_searches=min(min_searches)
    )
    inactive_counts = [
        count_if(inactive_for(last_login, instant(run_ts), n)) for n in inactive_days
    ]
    candidates = (
        filter_candidate_profiles(profiles, run_ts, loosest_rules)
        .groupBy("renter_id")
        .agg(array(*inactive_counts).alias("profile_rows"))
    )
    renters = exclude_suppressed(candidates.join(searches, "renter_id"), suppressions)

    # A placeholder row that never qualifies ensures every combination appears in the output.
    placeholder = create_single_row_df(profiles.sparkSession)
    row_count = get("profile_rows", "inactive_no")
    eligible = (get("searches", "lookback_no") >= col("min_searches")) & (row_count > 0)
    return (
        renters.unionByName(placeholder, allowMissingColumns=True)
        .select(
            "*",
            posexplode(lit(list(lookback_days))).alias("lookback_no", "lookback_days"),
        )
        .select(
            "*",
            posexplode(lit(list(inactive_days))).alias("inactive_no", "inactive_days"),
        )
        .withColumn("min_searches", explode(lit(list(min_searches))))
        .groupBy("lookback_days", "min_searches", "inactive_days")
        .agg(
            total(row_count, eligible).alias("audience_size"),
            count_if(eligible).alias("renters"),
        )
    )
