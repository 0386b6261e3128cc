"""Resolve WARC "not modified" revisit records to their source responses.

When a server returns 304, a crawler stores a revisit record without a payload. The payload comes
from the latest earlier full response for the same URL, provided that the validators match. That
response's headers are updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    ifnull,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    substring_index,
    when,
    xxhash64,
)

from porchlight.llm.documents import settle
from porchlight.llm.warc import CRLF, canonical_url, field, parse_records
from porchlight.operators.ordering import running_aggregates

# Headers that a 304 may update. None of them describes the stored payload's framing or encoding.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_CAPTURE_COLUMNS = (
    "record_id",
    "url",
    "canonical_url",
    "captured_at",
    "payload_digest",
    "http_head",
)


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row for each not-modified revisit in the binary ``record`` column.

    The source is the latest untruncated 200 response with the same canonical URL captured strictly
    before the revisit, with ties broken by the greatest record id. ``outcome`` is ``RESOLVED``,
    ``VALIDATOR_MISMATCH``, ``NO_EARLIER_RESPONSE``, or ``MALFORMED`` for a revisit without a valid
    URL or date. Only resolved rows have a ``payload`` and ``headers``: the source's header lines,
    with those in ``permitted_headers`` overridden by the revisit's.

    Null and unparseable records are ignored. Duplicate responses count once, while duplicate
    revisits are preserved. A URL may have any number of captures.
    """
    parsed = parse_records(records).withColumn("canonical_url", canonical_url("url"))
    has_join_keys = isnotnull("canonical_url") & isnotnull("captured_at")
    is_full_response = (
        (col("record_type") == "response") & (col("status") == 200) & ~col("truncated")
    )
    is_revisit = (col("record_type") == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("status") == 304)
    )
    # Materialise before filtering, or Spark would re-parse each record for every predicate.
    captures = settle(parsed.withColumn("source_key", monotonically_increasing_id()))
    responses = captures.filter(is_full_response & has_join_keys)
    sources = responses.select(
        "source_key", struct(*_CAPTURE_COLUMNS, "payload").alias("source")
    )
    revisits = captures.filter(is_revisit).select(*_CAPTURE_COLUMNS, "refers_to")
    matched = settle(_as_of_join(revisits, responses))

    outcome = (
        when(~has_join_keys, "MALFORMED")
        .when(isnull("source"), "NO_EARLIER_RESPONSE")
        .when(_validators_match(), "RESOLVED")
        .otherwise("VALIDATOR_MISMATCH")
    )
    is_resolved = col("outcome") == "RESOLVED"
    return (
        matched.join(sources, "source_key", "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            col("source.record_id").alias("source_record_id"),
            col("source.captured_at").alias("source_captured_at"),
            when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
            when(is_resolved, col("source.payload")).alias("payload"),
        )
    )


def _as_of_join(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the latest earlier response's ``source_key`` to each revisit without shuffling payloads."""
    tie_break = xxhash64("http_head", "payload_digest").alias("tie_break")
    timeline = revisits.select(
        ifnull("canonical_url", lit("")).alias("resource"),
        "captured_at",
        lit(False).alias("is_response"),
        "record_id",
        struct("*").alias("revisit"),
    ).unionByName(
        responses.select(
            col("canonical_url").alias("resource"),
            "captured_at",
            lit(True).alias("is_response"),
            "record_id",
            struct("captured_at", "record_id", tie_break, "source_key").alias(
                "response"
            ),
        ),
        allowMissingColumns=True,
    )
    order_cols = ["captured_at", "is_response", "record_id"]
    return (
        running_aggregates(
            timeline, ["resource"], order_cols, maxima={"latest": "response"}
        )
        .filter(~col("is_response"))
        .select("revisit.*", "latest.source_key")
    )


def _validators_match() -> Column:
    """Check the revisit's ETag against its source, falling back to Last-Modified if it has none.

    The referenced record id and payload digest must also match when present on both sides.
    """
    etag, source_etag = (
        field(head_col, "ETag") for head_col in ("http_head", "source.http_head")
    )
    date, source_date = (
        field(head_col, "Last-Modified")
        for head_col in ("http_head", "source.http_head")
    )
    # A weak revisit ETag matches a strong source ETag with the same value, but not vice versa.
    same_version = (
        when(
            etag.isNotNull(),
            (etag == source_etag) | (etag == concat(lit("W/"), source_etag)),
        )
        .when(date.isNotNull(), date == source_date)
        .otherwise(True)
    )
    source_mismatch = (col("refers_to") != col("source.record_id")) | (
        col("payload_digest") != col("source.payload_digest")
    )
    return same_version & ~ifnull(source_mismatch, lit(False))


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    def extract_headers(head_col: str) -> Column:
        return regexp_extract_all(
            ifnull(head_col, lit("")), lit(r"\n([^\r\n:]+:[^\r\n]*)")
        )

    def is_updated(line: Column) -> Column:
        name = lower(substring_index(line, ":", 1))
        in_revisit = lower(ifnull("http_head", lit(""))).contains(
            concat(lit(CRLF), name, lit(":"))
        )
        return name.isin([name.lower() for name in permitted_headers]) & in_revisit

    return concat(
        F.filter(extract_headers("source.http_head"), lambda line: ~is_updated(line)),
        F.filter(extract_headers("http_head"), is_updated),
    )
