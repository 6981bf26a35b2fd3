"""Time arithmetic in integer UTC microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tailwater.functions.columns import floor_to

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Timestamp formats in published output: 2024-01-30T17:05:09, and 240130_170509 for archives.
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
FILE_TIMESTAMP_FORMAT = "yyMMdd_HHmmss"

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: datetime | str) -> datetime:
    """Convert ``moment`` to a timezone-aware UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def to_micros(moment: datetime | str) -> int:
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def format_iso_seconds(moment: datetime) -> str:
    """Format ``moment`` for timestamp files: ISO 8601 in UTC, to the second, without an offset."""
    return utc(moment).replace(tzinfo=None).isoformat(timespec="seconds")


def instant(moment: datetime | str) -> str:
    """Return ``moment`` as a constant SQL timestamp expression."""
    return f"timestamp_micros({to_micros(moment)})"


def add_micros(ts: str, micros: int) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {micros})"


def elapsed_micros(start_ts: str, stop_ts: str) -> str:
    """Return the number of microseconds between two timestamps."""
    return f"(unix_micros({stop_ts}) - unix_micros({start_ts}))"


def epoch_day(micros: str) -> str:
    """Return the number of whole UTC days since the Unix epoch."""
    return f"int({floor_to(micros, DAY)} div {DAY})"


def utc_day(micros: str) -> str:
    return f"date_from_unix_date({epoch_day(micros)})"


def utc_month(micros: str) -> str:
    """Return the first day of the UTC month."""
    return f"trunc({utc_day(micros)}, 'month')"


def format_utc(ts: str, ts_format: str) -> str:
    """Format a timestamp in UTC. Avoids ``date_format``, which always uses the session time zone."""
    return f"to_csv(struct({ts}), map('timestampFormat', \"{ts_format}\", 'timeZone', 'UTC'))"


def parse_utc(text: str, regex: str, ts_format: str) -> str:
    """Parse a string as a UTC timestamp; null unless it matches ``regex`` and is a valid date."""
    parsed = f"try_to_timestamp(concat({text}, ' +00'), \"{ts_format} X\")"
    return rf"IF({text} RLIKE r'\A{regex}\z', {parsed}, NULL)"


def overlapping_slots(start: str, stop: str, width: int | str) -> str:
    """Return the start of each ``width``-long slot overlapping the non-empty interval [start, stop)."""
    return f"sequence({floor_to(start, width)}, {stop} - 1, bigint({width}))"
