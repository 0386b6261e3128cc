"""Parse CSV exports. Lines are validated independently, so a bad line does not affect others."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnull, when

from porchlight import schemas
from porchlight.functions.records import (
    is_valid_record,
    parse_record_fields,
    cast_field,
)

LOADED = "LOADED"

FEEDS = {
    "profiles": schemas.PROFILES,
    "activity": schemas.ACTIVITY,
    "suppressions": schemas.SUPPRESSIONS,
}


def parse_exports(export_lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's lines into typed columns and a ``verdict``, skipping headers.

    The verdict is ``BAD_SHAPE`` if the line is not a single record with the expected field count,
    ``BAD_VALUE`` if a field cannot be parsed as its declared type, and ``LOADED`` otherwise. The
    typed columns are null for rejected lines.
    """
    schema = FEEDS[feed]
    line, fields = col("line"), col("fields")
    raw_cols = {field.name: get(fields, index) for index, field in enumerate(schema)}
    typed_cols = [
        cast_field(raw_cols[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    cast_failures = (raw.isNotNull() & isnull(name) for name, raw in raw_cols.items())
    verdict = (
        when(fields.isNull(), "BAD_SHAPE")
        .when(reduce(operator.or_, cast_failures), "BAD_VALUE")
        .otherwise(LOADED)
    )
    is_loaded = col("verdict") == LOADED
    return (
        export_lines.filter((col("feed") == feed) & (col("line_no") > 1))
        .withColumn(
            "fields",
            when(is_valid_record(line, len(schema)), parse_record_fields(line)),
        )
        .select("*", *typed_cols)
        .withColumn("verdict", verdict)
        .select(
            "file_name",
            "line_no",
            "line",
            "verdict",
            *(when(is_loaded, col(name)).alias(name) for name in schema.names),
        )
    )
