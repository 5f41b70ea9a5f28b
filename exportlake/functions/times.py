"""Timestamp and UTC date helpers. All expressions are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# The only timestamp format used in the source tables: 2025-02-28T09:05:00.000Z.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def report_day(day: date | str | None = None) -> date:
    """Return `day` as the report date, defaulting to today in UTC."""
    if day is None:
        return datetime.now(UTC).date()
    return date.fromisoformat(day) if isinstance(day, str) else day


def parse_timestamp(text: Column) -> Column:
    """Parse `text` as a timestamp; null unless it is valid and matches `ISO_TIMESTAMP_PATTERN`."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Return the UTC date of `parse_timestamp(text)`."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.substr(1, 10).try_cast("date"))


def floor_timestamp(instant: Column, interval: timedelta) -> Column:
    """Round `instant` down to the start of its UTC hour, day or other `interval`."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def add_duration(instant: Column, duration: timedelta) -> Column:
    """Add `duration` to `instant` as elapsed time, unaffected by daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def utc_day(instant: Column) -> Column:
    return _to_utc_timestamp_ntz(instant).cast("date")


def format_instant(instant: Column) -> Column:
    """Format `instant` to match `ISO_TIMESTAMP_PATTERN`, truncated to milliseconds."""
    utc_text = _to_utc_timestamp_ntz(instant).cast("string")
    millis = rpad(utc_text.substr(21, 3), 3, "0")
    return concat(
        utc_text.substr(1, 10),
        lit("T"),
        utc_text.substr(12, 8),
        lit("."),
        millis,
        lit("Z"),
    )


def format_day(day: Column) -> Column:
    """Format midnight UTC on `day` to match `ISO_TIMESTAMP_PATTERN`."""
    return concat(day.cast("string"), lit("T00:00:00.000Z"))


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
