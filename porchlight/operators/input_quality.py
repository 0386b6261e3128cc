"""Pre-run data quality checks and column profiling for the source tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from porchlight import schemas
from porchlight.functions.aggregates import total
from porchlight.functions.scores import PROBABILITY, is_probability
from porchlight.functions.times import instant
from porchlight.operators.audience import renter_ids

TIME_COLUMNS = {
    "renter_profiles": "last_login",
    "renter_activity": "event_timestamp",
    "suppression_list": "suppressed_at",
    "renter_send_scores": "scored_at",
}


def _validity_checks() -> dict[str, Column]:
    is_known_event = col("event_type").isin(*schemas.EVENT_TYPES)
    return {
        "renter_profiles": col("subscription_status").isin(
            *schemas.SUBSCRIPTION_STATUSES
        ),
        "renter_activity": is_known_event & col("channel").isin(*schemas.CHANNELS),
        "suppression_list": col("suppression_reason").isin(
            *schemas.SUPPRESSION_REASONS
        ),
        "renter_send_scores": is_probability(col(PROBABILITY)),
    }


def input_quality(sources: Mapping[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Return one row of data quality metrics for each table in ``TIME_COLUMNS``."""
    known_ids = renter_ids(sources["renter_profiles"]).withColumn("known", lit(True))
    reports = (
        _table_quality(table_name, sources[table_name], is_valid, known_ids, run_ts)
        for table_name, is_valid in _validity_checks().items()
    )
    return reduce(DataFrame.unionByName, reports)


def _table_quality(
    table_name: str,
    df: DataFrame,
    is_valid: Column,
    known_ids: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    timestamp = col(TIME_COLUMNS[table_name])
    defect_checks = {
        "null_times": timestamp.isNull(),
        "future_times": timestamp > instant(run_ts),
        "bad_values": ~coalesce(is_valid, lit(False)),
    }
    renter_counts = (
        df.groupBy(*schemas.TABLES[table_name].names)
        .agg(count("*").alias("copies"))
        .groupBy("renter_id")
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("distinct_rows"),
            *(
                total("copies", check).alias(defect)
                for defect, check in defect_checks.items()
            ),
        )
    )
    has_id = isnotnull("renter_id")
    return renter_counts.join(known_ids, "renter_id", "left").agg(
        lit(table_name).alias("table_name"),
        total("rows").alias("row_count"),
        (total("rows") - total("distinct_rows")).alias("repeated_rows"),
        count("renter_id").alias("renters"),
        total("rows", ~has_id).alias("null_ids"),
        total("rows", has_id & isnull("known")).alias("unknown_ids"),
        *(total(defect).alias(defect) for defect in defect_checks),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position and exact row, null, distinct and character counts."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            row_count.alias("row_count"),
            (row_count - count(field.name)).alias("null_count"),
            count_distinct(field.name).alias("distinct_count"),
            (
                total(length(field.name))
                if isinstance(field.dataType, StringType)
                else lit(None).cast("long")
            ).alias("char_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
