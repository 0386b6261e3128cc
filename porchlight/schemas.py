"""Explicit schemas for the input tables. Types are never inferred and all columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the named nullable columns."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in types.items()]
    )


# Allowed values for the enum columns.
SUBSCRIPTION_STATUSES = ("active", "churned", "never_subscribed")
EVENT_TYPES = (
    "page_view",
    "search",
    "application_start",
    "application_complete",
    "lease_signed",
)
CHANNELS = ("web", "ios", "android")
SUPPRESSION_REASONS = ("unsubscribed", "bounced", "complained", "dnc_registry")

PROFILES = columns(
    renter_id=STRING,
    email=STRING,
    phone=STRING,
    last_login=TIMESTAMP,
    subscription_status=STRING,
    sms_consent=BOOLEAN,
    email_consent=BOOLEAN,
    dnd_until=TIMESTAMP,
    created_at=TIMESTAMP,
)

ACTIVITY = columns(
    renter_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    property_id=STRING,
    channel=STRING,
    utm_source=STRING,
)

SUPPRESSIONS = columns(
    renter_id=STRING, suppression_reason=STRING, suppressed_at=TIMESTAMP
)

SCORES = columns(
    renter_id=STRING,
    predicted_conversion_probability=DOUBLE,
    model_version=STRING,
    scored_at=TIMESTAMP,
)

AUDIENCE = columns(
    renter_id=STRING,
    email=STRING,
    phone=STRING,
    last_login=TIMESTAMP,
    search_count=BIGINT,
    days_since_login=BIGINT,
)

SCORED_AUDIENCE = columns(
    AUDIENCE,
    predicted_conversion_probability=DOUBLE,
    model_version=STRING,
    score_bucket=STRING,
)

SNAPSHOTS = columns(AUDIENCE, run_date=DATE)

SEND_BATCHES = columns(
    batch_id=BIGINT,
    campaign_id=STRING,
    run_id=STRING,
    run_date=DATE,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
    recipients=ArrayType(STRING),
)

PROVIDER_CALLS = columns(
    batch_id=BIGINT,
    call_no=INT,
    called_at=TIMESTAMP,
    latency_ms=INT,
    status_code=INT,
    error=STRING,
)

PROVIDER_REPLIES = columns(slot=BIGINT, call_no=INT, status_code=INT, body=STRING)

TASK_RUNS = columns(
    campaign_id=STRING,
    run_id=STRING,
    task=STRING,
    try_number=INT,
    scheduled_at=TIMESTAMP,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    state=STRING,
)

METRIC_POINTS = columns(
    metric=STRING, ts=TIMESTAMP, value=DOUBLE, tags=ArrayType(STRING)
)

SEND_LOG = columns(file_name=STRING, line_no=BIGINT, line=STRING)

EXPORT_LINES = columns(file_name=STRING, line_no=BIGINT, feed=STRING, line=STRING)

TABLES = {
    "renter_profiles": PROFILES,
    "renter_activity": ACTIVITY,
    "suppression_list": SUPPRESSIONS,
    "renter_send_scores": SCORES,
    "audience_stage": SNAPSHOTS,
    "send_batches": SEND_BATCHES,
    "provider_calls": PROVIDER_CALLS,
    "provider_replies": PROVIDER_REPLIES,
    "task_runs": TASK_RUNS,
    "metric_points": METRIC_POINTS,
    "send_log": SEND_LOG,
    "export_lines": EXPORT_LINES,
}
