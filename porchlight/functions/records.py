"""Strict parsing of individual CSV records.

Spark's CSV reader tolerates unclosed and stray quotes and accepts many timestamp and boolean
formats. A malformed consent record must be quarantined rather than coerced, so lines are
validated against RFC 4180 instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StringType, TimestampType

from porchlight.functions.times import parse_time

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Return whether the line is one well-formed record with exactly ``num_fields`` fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def parse_record_fields(line: Column) -> Column:
    """Split a well-formed record into unquoted fields. Empty fields, quoted or not, become null."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field's text to ``data_type``, returning null if its format is invalid."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return parse_time(text)
        case BooleanType():
            return when(text == "True", True).when(text == "False", False)
    raise TypeError(f"Exports hold no {data_type.simpleString()} columns.")
