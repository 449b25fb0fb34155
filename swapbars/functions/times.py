"""Interval, timestamp and time bucket helpers, all independent of the session and system time zones."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

MINUTE = 60
HOUR = 3600
DAY = 86_400

Interval = int | str
Instant = datetime | str

# Common aliases for bar interval units, keyed by the unit's length in seconds.
_UNIT_ALIASES = {
    1: ("s", "sec", "second", "seconds"),
    MINUTE: ("t", "min", "minute", "minutes"),
    HOUR: ("h", "hour", "hours"),
    DAY: ("d", "day", "days"),
}
_UNIT_SECONDS = {
    alias: seconds for seconds, aliases in _UNIT_ALIASES.items() for alias in aliases
}
_INTERVAL_PART_PATTERN = re.compile(r"\s*(\d*)\s*([a-z]+)\s*")
_UTC_OFFSET_PATTERN = re.compile(r"(?:UTC)?([+-])(\d{1,2})(?::(\d{2}))?")


def interval_seconds(interval: Interval) -> int:
    """Convert a bar interval to seconds. Accepts seconds or a string such as ``5min``, ``1H``, ``1D`` or ``1h30min``."""
    seconds = interval
    if isinstance(interval, str):
        parts = _INTERVAL_PART_PATTERN.findall(interval.lower())
        if _INTERVAL_PART_PATTERN.sub("", interval.lower()) or any(
            unit not in _UNIT_SECONDS for _, unit in parts
        ):
            raise ValueError(
                f"{interval!r} is not a fixed length in seconds, minutes, hours or days"
            )
        seconds = sum(int(count or 1) * _UNIT_SECONDS[unit] for count, unit in parts)
    if seconds <= 0:
        raise ValueError(f"an interval must be positive, not {interval!r}")
    return seconds


def to_epoch_seconds(instant: Instant, time_zone: str = "UTC") -> int:
    """Seconds since 1970. ``time_zone`` (``Asia/Shanghai``, ``UTC+8``) applies if the instant has none."""
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=_parse_time_zone(time_zone))
    return int(dt.timestamp())


def _parse_time_zone(name: str) -> tzinfo:
    offset_match = _UTC_OFFSET_PATTERN.fullmatch(name)
    if offset_match is None:
        return ZoneInfo(name)
    sign, hours, minutes = offset_match.groups()
    offset = timedelta(hours=int(hours), minutes=int(minutes or 0))
    return timezone(-offset if sign == "-" else offset)


def bucket_start(ts: str, seconds: int | str, origin: str = "0") -> str:
    """Floor ``ts`` to the start of its time bucket, with buckets aligned to ``origin`` (epoch seconds)."""
    return f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}) - ({origin}), {seconds}))"


def add_seconds(ts: str, seconds: int | str) -> str:
    """Add a number of seconds to ``ts``."""
    return f"timestamp_seconds(unix_seconds({ts}) + ({seconds}))"


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the number of whole seconds from ``start_ts`` to ``end_ts``."""
    return f"(unix_seconds({end_ts}) - unix_seconds({start_ts}))"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / {DAY})))"


def parse_utc(text: str) -> str:
    """Parse a UTC timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, returning null for any other input."""
    pattern = r"r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'"
    return (
        f"if({text} RLIKE {pattern}, try_cast(concat({text}, 'Z') AS TIMESTAMP), NULL)"
    )
