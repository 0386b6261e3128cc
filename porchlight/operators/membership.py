"""Audience membership changes between consecutive snapshots.

Days without a snapshot do not count as gaps. Rows are deduplicated first, so a renter has at most
one entry per day in any array or window, and the broadcast calendars have one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lag,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from porchlight.functions.aggregates import total
from porchlight.operators.validation import daily_totals


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its ``day_no``, row count, previous date and ``is_last``."""
    day_no = col("day_no")
    return (
        daily_totals(snapshots)
        .agg(sort_array(collect_list(struct("run_date", "daily_total"))).alias("days"))
        .select("days", posexplode("days").alias("day_no", "day"))
        .select(
            "day.*",
            day_no,
            get("days", day_no - 1)["run_date"].alias("previous_date"),
            (day_no == size("days") - 1).alias("is_last"),
        )
    )


def daily_changes(snapshots: DataFrame) -> DataFrame:
    """Count the retained, new, returning and departed members for each snapshot date."""
    transitions = (
        snapshots.groupBy("renter_id")
        .agg(sort_array(collect_set("run_date")).alias("days"))
        .select("days", posexplode("days").alias("index", "run_date"))
        .groupBy("run_date", get("days", col("index") - 1).alias("last_seen"))
        .agg(count("*").alias("renters"))
    )
    last_seen = col("last_seen")
    previous_date = col("previous_date")
    counts = (
        transitions.join(broadcast(_build_snapshot_calendar(snapshots)), "run_date")
        .groupBy("run_date", "previous_date", "daily_total")
        .agg(
            total("renters").alias("members"),
            total("renters", last_seen == previous_date).alias("stayed"),
            total("renters", last_seen.isNull()).alias("first_time"),
            total("renters", last_seen < previous_date).alias("came_back"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return counts.withColumn(
        "before", lag("members").over(Window.orderBy("run_date"))
    ).select(
        "run_date",
        "previous_date",
        "members",
        (col("daily_total") - col("members")).alias("extra_rows"),
        "stayed",
        "first_time",
        "came_back",
        (zeroifnull("before") - col("stayed")).alias("departed"),
    )


def membership_spells(snapshots: DataFrame) -> DataFrame:
    """Return one row per renter and streak of consecutive snapshot dates."""
    # Gaps and islands: day_no minus the renter's row number is constant within a streak.
    renter_window = Window.partitionBy("renter_id").orderBy("run_date")
    return (
        snapshots.groupBy("renter_id", "run_date")
        .agg(F.max("search_count").alias("search_count"))
        .join(broadcast(_build_snapshot_calendar(snapshots)), "run_date")
        .withColumn("spell", col("day_no") - row_number().over(renter_window))
        .groupBy("renter_id", "spell")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            count("*").alias("snapshot_days"),
            F.max("search_count").alias("peak_search_count"),
            F.max("is_last").alias("is_current"),
        )
        .drop("spell")
    )
