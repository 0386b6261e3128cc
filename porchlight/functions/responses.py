"""Parse and classify responses from the messaging provider."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

# HTTP status codes. Only 200 confirms a send; a 202 leaves the batch outcome unknown.
ACCEPTED = 200
TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500

# Outcomes recorded in the ledger.
SENT = "SENT"
RATE_LIMITED = "RATE_LIMITED"
FAILED = "FAILED"
CIRCUIT_OPEN = "CIRCUIT_OPEN"
SUPPRESSED = "SUPPRESSED"

# Counts reported by the provider in the response body.
RESPONSE_COUNT_FIELDS = ("total_sent", "total_failed", "total_skipped")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_accepted(status_code: str = "status_code") -> Column:
    """Return whether the provider accepted the batch. Never null."""
    return col(status_code).eqNullSafe(ACCEPTED)


def is_rate_limited(status_code: str = "status_code") -> Column:
    """Return whether the provider rate-limited the request. Never null."""
    return col(status_code).eqNullSafe(TOO_MANY_REQUESTS)


def is_down(status_code: str = "status_code") -> Column:
    """Return whether the provider failed to respond or returned a server error. Never null."""
    return isnull(status_code) | (col(status_code) >= FIRST_SERVER_ERROR)


def batch_outcome(status_code: str = "status_code") -> Column:
    """Map a batch's final status code to ``SENT``, ``RATE_LIMITED`` or ``FAILED``."""
    return (
        when(is_accepted(status_code), SENT)
        .when(is_rate_limited(status_code), RATE_LIMITED)
        .otherwise(FAILED)
    )


def parse_body(
    body: Column, field_names: Sequence[str] = RESPONSE_COUNT_FIELDS
) -> Column:
    """Parse ``field_names`` for :func:`response_field`. The body must be one valid JSON object.

    Store the result in its own column so the body is parsed only once for all fields.
    """
    # Spark's JSON parsers stop after the first value, so wrap the body in an array with a sentinel.
    # The sentinel is a hash of the body, so trailing content in the body cannot spoof it.
    sentinel = xxhash64(body)
    wrapped_body = concat(
        lit("["), body, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in (*field_names, "_seal"))

    def unwrap_body(values: Column) -> Column:
        is_valid = (size(values) == 2) & (
            get(values, 1)["_seal"].try_cast("long") == sentinel
        )
        return when(is_valid, get(values, 0))

    parsed = from_json(
        wrapped_body, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), unwrap_body)[0]


def response_field(
    parsed_body: Column, name: str = "total_skipped", default: int | None = 0
) -> Column:
    """Return the top-level integer field ``name`` of a parsed body, falling back to ``default``.

    ``"3"`` and ``3.5`` are not treated as integers. For duplicate keys, the last value is used.
    """
    is_integer = schema_of_variant(parsed_body[name]) == "BIGINT"
    return when(is_integer, parsed_body[name].try_cast("long")).otherwise(default)


def parse_accepted_response() -> Column:
    """Parse the response body of an accepted batch. Counts in other responses are ignored."""
    return parse_body(when(is_accepted(), col("body")))


def summary_json(*columns: str) -> Column:
    """Serialize ``columns`` as one JSON object, including nulls."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
