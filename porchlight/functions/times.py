"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)

TIME_FORMATS = {"iso": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "day_key": "yyyyMMdd"}
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_utc_date(moment: datetime) -> date:
    """Return the UTC date of ``moment``."""
    return as_utc(moment).date()


def days_before(moment: datetime, days: int) -> datetime:
    """Subtract ``days`` 24-hour periods from ``moment`` and return the result in UTC."""
    return as_utc(moment) - days * DAY


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return lit(as_utc(moment))


def timestamp_minus(
    ts: Column, days: Column | int = 0, hours: Column | int = 0
) -> Column:
    """Subtract a fixed duration from ``ts``, treating a day as 24 hours."""
    return timestamp_micros(
        unix_micros(ts) - days * to_micros(DAY) - hours * to_micros(HOUR)
    )


def date_minus(base_date: Column, days: Column | int) -> Column:
    """Subtract ``days`` calendar days from ``base_date``."""
    return date_sub(base_date, days)


def time_slot(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of length ``interval`` that contains ``ts``."""
    return call_function("div", _floor_micros(ts, interval), lit(to_micros(interval)))


def slot_start(ts: Column | str, interval: timedelta) -> Column:
    """Return the start of the :func:`time_slot` that contains ``ts``."""
    return timestamp_micros(_floor_micros(ts, interval))


def _floor_micros(ts: Column | str, interval: timedelta) -> Column:
    epoch_micros = unix_micros(ts)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(interval)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_slot(ts, DAY).cast("int"))


def days_since(run_date: Column, ts: Column | str) -> Column:
    """Return the number of calendar days from the UTC date of ``ts`` to ``run_date``."""
    return datediff(run_date, utc_date(ts)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def within_lookback(ts: Column, run_ts: datetime, days: int) -> Column:
    """Return whether ``ts`` is at most ``days`` days before the run. There is no upper bound."""
    return ts >= instant(days_before(run_ts, days))


def format_timestamp(ts: Column, format_name: str = "iso") -> Column:
    """Format ``ts`` as a UTC string using one of ``TIME_FORMATS``, preserving nulls."""
    # Unlike date_format, the CSV formatter takes the time zone as an argument.
    options = {"timeZone": "UTC", "timestampFormat": TIME_FORMATS[format_name]}
    return when(ts.isNotNull(), to_csv(struct(ts), options))


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` as UTC. Other formats and invalid times become null."""
    return when(
        text.rlike(_ISO_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
