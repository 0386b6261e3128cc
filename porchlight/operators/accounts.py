"""Identity resolution: link one person's accounts by shared phone numbers and email addresses."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from porchlight.operators.audience import renter_ids
from porchlight.operators.components import connected_components
from porchlight.operators.joins import join_lookup
from porchlight.scratch import materialize

_MIN_PHONE_DIGITS = 7


def account_contacts(profiles: DataFrame) -> DataFrame:
    """Return each account's distinct normalised contacts: phone digits and lowercase emails."""
    digits = regexp_replace("phone", "[^0-9]", "")
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    contacts = array(
        when(length(digits) >= _MIN_PHONE_DIGITS, digits),
        when(email.contains("@"), email),
    )
    return (
        profiles.select("renter_id", explode(contacts).alias("contact"))
        .dropna()
        .distinct()
    )


def account_links(profiles: DataFrame, max_accounts_per_contact: int = 10) -> DataFrame:
    """Build ``(node, neighbour)`` edges from each account to the lowest id with the same contact.

    Contacts shared by more than ``max_accounts_per_contact`` accounts are ignored as placeholders.
    """
    contacts = materialize(account_contacts(profiles))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(count("*").alias("holders"), F.min("renter_id").alias("neighbour"))
        .filter(col("holders").between(2, max_accounts_per_contact))
    )
    edges = join_lookup(contacts, shared_contacts, "contact")
    return edges.select(col("renter_id").alias("node"), "neighbour")


def linked_account_groups(
    profiles: DataFrame, suppressions: DataFrame, max_accounts_per_contact: int = 10
) -> DataFrame:
    """Return each account's group, keyed by its lowest id, and whether any member has opted out."""
    components = connected_components(account_links(profiles, max_accounts_per_contact))
    opted_out = renter_ids(suppressions).withColumn("opted_out", lit(True))
    accounts = materialize(
        renter_ids(profiles)
        .join(opted_out, "renter_id", "left")
        .join(components.withColumnRenamed("node", "renter_id"), "renter_id", "left")
        .select(
            "renter_id",
            coalesce("root", "renter_id").alias("group_id"),
            isnotnull("opted_out").alias("suppressed"),
        )
    )
    groups = accounts.groupBy("group_id").agg(
        count("*").alias("group_size"), F.max("suppressed").alias("group_suppressed")
    )
    return join_lookup(accounts, groups, "group_id").select(
        "renter_id", "group_id", "group_size", "suppressed", "group_suppressed"
    )
