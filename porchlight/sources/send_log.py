"""Parse the legacy sender's free-text log.

An entry is a line containing a printed list of recipients. A failed entry may be followed by an
error line.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    when,
)

from porchlight.functions.responses import (
    ACCEPTED,
    FAILED,
    RATE_LIMITED,
    SENT,
    TOO_MANY_REQUESTS,
)

# The log line prefix for each outcome.
ENTRY_PREFIXES = {
    SENT: "Batch sent: [",
    RATE_LIMITED: "Batch rate-limited: [",
    FAILED: "Batch failed: [",
}
_RENTER_ID_PATTERN = r"\{'renter_id': '([^']*+)'"
_ERROR_LINE_PATTERN = r"\A Error ([0-9]{3}):"


def parse_send_log(
    send_log: DataFrame, prefixes: Mapping[str, str] = ENTRY_PREFIXES
) -> DataFrame:
    """Parse the non-empty log lines, extracting ``outcome`` and ``renter_ids`` from entries.

    Other lines keep their raw text, and those matching the error pattern also get an ``error_code``.
    """
    line = col("line")
    outcome = coalesce(
        *(when(line.startswith(p), name) for name, p in prefixes.items())
    )
    is_entry = isnotnull("outcome")
    return (
        send_log.filter(line != "")
        .withColumn("outcome", when(line.endswith("]"), outcome))
        .select(
            "file_name",
            "line_no",
            "outcome",
            when(is_entry, regexp_extract_all(line, lit(_RENTER_ID_PATTERN), 1)).alias(
                "renter_ids"
            ),
            regexp_extract(line, _ERROR_LINE_PATTERN, 1)
            .try_cast("int")
            .alias("error_code"),
            when(~is_entry, line).alias("line"),
        )
    )


def extract_recipients(parsed_df: DataFrame) -> DataFrame:
    """Explode entries into one row per recipient, with the entry's outcome and status code."""
    errors_df = parsed_df.filter(isnotnull("error_code")).select(
        "file_name", (col("line_no") - 1).alias("line_no"), "error_code"
    )
    outcome = col("outcome")
    status_code = (
        when(outcome == SENT, ACCEPTED)
        .when(outcome == RATE_LIMITED, TOO_MANY_REQUESTS)
        .otherwise(col("error_code"))
    )
    return (
        parsed_df.filter(outcome.isNotNull())
        .drop("error_code")
        .join(errors_df, ["file_name", "line_no"], "left")
        .select("*", posexplode("renter_ids").alias("index", "renter_id"))
        .select(
            "file_name",
            "line_no",
            (col("index") + 1).alias("position"),
            "renter_id",
            outcome,
            status_code.alias("status_code"),
        )
    )


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return lines that are neither an entry nor an error line directly after a failed entry."""
    expected_errors_df = parsed_df.filter(col("outcome") == FAILED).select(
        "file_name",
        (col("line_no") + 1).alias("line_no"),
        lit(True).alias("is_error_line"),
    )
    verdict = when(col("is_error_line"), "STRAY_ERROR").otherwise("NOT_AN_ENTRY")
    return (
        parsed_df.filter(isnull("outcome"))
        .withColumn("is_error_line", isnotnull("error_code"))
        .join(expected_errors_df, expected_errors_df.columns, "left_anti")
        .select("file_name", "line_no", "line", verdict.alias("verdict"))
    )
