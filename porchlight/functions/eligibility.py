"""Predicates that determine who is eligible to be messaged.

With a literal run timestamp, each constant-folds to a comparison that supports predicate pushdown.
Null operands never match, except in :func:`outside_dnd`.
"""

from pyspark.sql import Column

from porchlight.functions.times import timestamp_minus


def inactive_for(last_login: Column, run_ts: Column, days: int = 30) -> Column:
    """Return whether the last login was strictly more than ``days`` days before the run."""
    return last_login < timestamp_minus(run_ts, days)


def has_status(status: Column, value: str = "churned") -> Column:
    """Return whether the subscription status equals ``value``, including case and whitespace."""
    return status == value


def min_event_count(count: Column, min_count: int = 3) -> Column:
    """Return whether there were at least ``min_count`` events."""
    return count >= min_count


def has_contact(phone: Column) -> Column:
    """Return whether the untrimmed phone number is non-empty. Validation is left to the provider."""
    return phone != ""


def has_consent(flag: Column) -> Column:
    """Return whether consent was given, treating null as no consent."""
    return flag.isNotNull() & flag


def outside_dnd(dnd_until: Column, run_ts: Column) -> Column:
    """Return whether the do-not-disturb period is unset or ended strictly before the run."""
    return dnd_until.isNull() | (dnd_until < run_ts)
