"""Anomaly detection metrics that compare audience size with its historical baseline."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, format_string, try_divide, when

OK = "OK"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is zero or null."""
    return try_divide(numerator, denominator)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the signed z-score of ``value``, or null if the standard deviation is zero."""
    return safe_ratio(value - mean, stddev)


def anomaly_status(
    ratio: Column, z: Column, max_ratio: float = 2, max_z: float = 3
) -> Column:
    """Return the status for the first threshold strictly exceeded. Null metrics are ignored."""
    return (
        when(ratio > max_ratio, "ANOMALY_RATIO")
        .when(F.abs(z) > max_z, "ANOMALY_ZSCORE")
        .otherwise(OK)
    )


def format_report(status: Column, size: Column, **metrics: Column) -> Column:
    """Format the reason a day was blocked. Metrics use two decimals and are omitted if null."""
    formatted_metrics = [
        when(value.isNotNull(), format_string(f"{name}=%.2f", value))
        for name, value in metrics.items()
    ]
    return concat_ws(
        ", ", format_string("%s: total_today=%d", status, size), *formatted_metrics
    )
