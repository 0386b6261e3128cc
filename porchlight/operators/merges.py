"""Merge newly exported records into the stored profiles and suppressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from porchlight import schemas
from porchlight.functions.aggregates import min_struct
from porchlight.operators.joins import join_lookup


def merge_suppressions(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return each renter's earliest opt-out with an ``origin``: ``STORED``, ``NEW`` or ``BOTH``."""
    column_names = schemas.SUPPRESSIONS.names
    combined = stored.select(*column_names, lit(False).alias("is_new")).union(
        exported.select(*column_names, lit(True))
    )
    earliest = min_struct("suppressed_at", "suppression_reason")
    origin = (
        when(F.min("is_new"), "NEW").when(F.max("is_new"), "BOTH").otherwise("STORED")
    )
    return (
        combined.filter(isnotnull("renter_id"))
        .groupBy("renter_id")
        .agg(
            earliest["suppression_reason"].alias("suppression_reason"),
            earliest["suppressed_at"].alias("suppressed_at"),
            origin.alias("origin"),
        )
    )


def profile_changes(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return each renter's latest exported profile with an ``action``: ``UPDATED`` or ``INSERTED``.

    Records are ordered by file name, then line number. An exported profile is dropped as stale if
    the stored profile comes later in that order.
    """
    source_position = struct("file_name", "line_no")
    latest_profile = max_by(struct(*stored.columns), source_position)
    stored_positions = stored.groupBy("renter_id").agg(
        F.max(source_position).alias("stored_line"), lit("UPDATED").alias("action")
    )
    return (
        exported.filter(isnotnull("renter_id"))
        .groupBy("renter_id")
        .agg(latest_profile.alias("profile"), F.max(source_position).alias("line"))
        .join(stored_positions, "renter_id", "left")
        .filter(isnull("stored_line") | (col("line") >= col("stored_line")))
        .select("profile.*", coalesce("action", lit("INSERTED")).alias("action"))
    )


def apply_profile_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` by ``renter_id``, replacing all stored rows for each changed renter."""
    unchanged = join_lookup(
        stored, changes.select("renter_id"), "renter_id", "left_anti"
    )
    return unchanged.unionByName(changes.drop("action"))
