"""Helpers for timestamps, durations and calendar buckets, all in UTC."""

from datetime import UTC, date, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Naive datetimes are treated as UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def days_before(timestamp: datetime, days: int) -> date:
    """Return the UTC date of `timestamp` minus `days`."""
    return as_utc(timestamp).date() - timedelta(days=days)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    return to_micros(as_utc(timestamp) - _EPOCH)


def micros_between(start: str, end: str) -> str:
    """Return the exact elapsed microseconds, negative if `end` precedes `start`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def whole_units_between(start: str, end: str, unit: timedelta) -> str:
    """Return the elapsed time in whole units, truncated toward zero."""
    return f"({micros_between(start, end)} div {to_micros(unit)})"


def hours_between(start: str, end: str) -> str:
    """Return whole elapsed hours: 10:59 to 11:01 is 0, although it crosses an hour boundary."""
    return whole_units_between(start, end, timedelta(hours=1))


def time_slot(timestamp: str, width: timedelta) -> str:
    """Return the time bucket index of `timestamp`. Buckets span `width`, even before the epoch."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {to_micros(width)})) div {to_micros(width)})"


def week_start(day: str) -> str:
    """Return the Sunday on or before `day`."""
    return f"date_sub({day}, dayofweek({day}) - 1)"


def month_start(timestamp: str) -> str:
    """Return the first day of the month containing `timestamp`."""
    return f"trunc(to_date({timestamp}), 'month')"
