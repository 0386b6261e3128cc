"""Generate synthetic input tables of any size for load tests.

One in ten renters is flagged as ``planted`` and generated to be eligible, so that a campaign has
an audience. The same seed produces the same rows on any cluster.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, sequence, when, zeroifnull

from porchlight import schemas
from porchlight.functions.draws import DeterministicRandom
from porchlight.operators.activity import SEARCH
from porchlight.operators.audience import (
    DEFAULT_RULES,
    AudienceRules,
    count_searches,
    renter_ids,
)
from porchlight.operators.ordering import number_rows

DEFAULT_SEED = 42
PLANTED_ONE_IN = 10

# Traffic sources for synthetic visits; null means the source is unknown.
VISIT_SOURCES = ("web_search", "social", "newsletter", "typed_in", None)


def generate_profiles(
    spark: SparkSession, num_profiles: int, now: datetime, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``num_profiles`` profiles. Those flagged as ``planted`` pass every profile rule."""
    rng = DeterministicRandom(seed, "id")
    is_planted = col("id") < num_profiles // PLANTED_ONE_IN
    renter_id = concat(lit("renter_"), col("id"))
    phone = concat(lit("+1"), rng.integer("phone", 10**9, 10**10 - 1))
    lapsed_login = rng.days_ago("login", now, DEFAULT_RULES.inactive_days + 1, 365)
    last_login = when(is_planted, lapsed_login).otherwise(
        rng.days_ago("login", now, 1, 365)
    )
    any_status = rng.choice("status", schemas.SUBSCRIPTION_STATUSES)
    has_dnd = ~is_planted & rng.chance("has_dnd", 0.5)
    return spark.range(num_profiles).select(
        renter_id.alias("renter_id"),
        concat(renter_id, lit("@example.com")).alias("email"),
        when(is_planted | rng.chance("has_phone", 0.9), phone).alias("phone"),
        last_login.alias("last_login"),
        when(is_planted, DEFAULT_RULES.status)
        .otherwise(any_status)
        .alias("subscription_status"),
        (is_planted | rng.chance("sms_consent", 0.5)).alias("sms_consent"),
        rng.chance("email_consent", 0.5).alias("email_consent"),
        when(has_dnd, rng.days_ago("dnd", now, -30, 30)).alias("dnd_until"),
        rng.days_ago("created", now, 100, 1000).alias("created_at"),
        is_planted.alias("planted"),
    )


def mark_planted_cohort(profiles: DataFrame) -> DataFrame:
    """Return any profile table's distinct renter IDs, flagging the lowest 10% as ``planted``."""
    ranked, count = number_rows(renter_ids(profiles), ["renter_id"])
    return ranked.select(
        "renter_id", (col("row_no") < count // PLANTED_ONE_IN).alias("planted")
    )


def generate_suppressions(
    renters: DataFrame, now: datetime, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Suppress each non-planted renter with probability ``rate``, dated within the last year."""
    rng = DeterministicRandom(seed, "renter_id")
    return renters.filter(~col("planted") & rng.chance("suppressed", rate)).select(
        "renter_id",
        rng.choice("reason", schemas.SUPPRESSION_REASONS).alias("suppression_reason"),
        rng.days_ago("suppressed_at", now, 1, 365).alias("suppressed_at"),
    )


def generate_activity(
    renters: DataFrame, now: datetime, max_events: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate 1 to ``max_events`` events per renter over the last year, numbered by ``event_no``.

    For ``planted`` renters, 30% of non-search events are converted to searches.
    """
    rng = DeterministicRandom(seed, "renter_id", "event_no")
    force_search = col("planted") & rng.chance("extra_search", 0.3)
    event_type = when(force_search, SEARCH).otherwise(
        rng.choice("type", schemas.EVENT_TYPES)
    )
    count = DeterministicRandom(seed, "renter_id").integer("events", 1, max_events)
    return _generate_events(
        renters, count, event_type, rng.days_ago("time", now, 1, 365), rng
    )


def generate_qualifying_searches(
    activity: DataFrame,
    renters: DataFrame,
    now: datetime,
    rules: AudienceRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the extra searches each ``planted`` renter needs to reach ``rules.min_searches``."""
    searches_needed = rules.min_searches - zeroifnull("search_count")
    below_threshold = (
        renters.filter("planted")
        .join(count_searches(activity, now, rules), "renter_id", "left")
        .filter(searches_needed > 0)
    )
    rng = DeterministicRandom(seed, lit("top_up"), "renter_id", "event_no")
    ts = rng.days_ago("time", now, 1, rules.lookback_days - 1)
    return _generate_events(below_threshold, searches_needed, lit(SEARCH), ts, rng)


def _generate_events(
    renters: DataFrame,
    count: Column,
    event_type: Column,
    ts: Column,
    rng: DeterministicRandom,
) -> DataFrame:
    event_numbers = sequence(lit(1), count.cast("int"))
    return renters.withColumn("event_no", explode(event_numbers)).select(
        "renter_id",
        "event_no",
        event_type.alias("event_type"),
        ts.alias("event_timestamp"),
        concat(lit("prop_"), rng.integer("property", 1, 1000)).alias("property_id"),
        rng.choice("channel", schemas.CHANNELS).alias("channel"),
        rng.choice("source", VISIT_SOURCES).alias("utm_source"),
    )
