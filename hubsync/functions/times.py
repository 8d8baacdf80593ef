"""Helpers for hub timestamps (``yyyy-MM-ddTHH:mm:ss.f`` in UTC) and monthly periods (``YYYYMM``)."""

from __future__ import annotations

from datetime import UTC, datetime

from hubsync.functions.text import is_full_match

_ISO_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}\.[0-9]{1,6}"
_MONTH_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def current_iso_timestamp() -> str:
    """Return the current UTC time as an ISO string: a plain value, not a SQL expression."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


def as_timestamp(text: str) -> str:
    """Parse an ISO timestamp string with 1 to 6 fractional digits; null if invalid."""
    return f"IF({is_full_match(text, _ISO_TIMESTAMP_PATTERN)}, try_cast(concat({text}, 'Z') AS TIMESTAMP), NULL)"


def parse_utc_date(text: str) -> str:
    """Extract the UTC date from an ISO timestamp string; null if invalid."""
    return f"IF({is_full_match(text, _ISO_TIMESTAMP_PATTERN)}, try_cast(substring({text}, 1, 10) AS DATE), NULL)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as a UTC ISO string with millisecond precision."""
    # date_format would use the session time zone and skip its daylight-saving gaps.
    utc = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    millis = f"lpad(CAST(pmod(unix_millis({timestamp}), 1000) AS STRING), 3, '0')"
    return f"concat(replace(CAST({utc} AS STRING), ' ', 'T'), '.', {millis})"


def bump_timestamp_string(text: str) -> str:
    """Return a string that sorts just after the given timestamp string, even a malformed one."""
    next_millisecond = format_iso_timestamp(
        f"{as_timestamp(text)} + INTERVAL 1 MILLISECOND"
    )
    return f"greatest({next_millisecond}, concat({text}, '0'))"


def is_month(period: str) -> str:
    """Check whether a period is monthly rather than weekly, quarterly or malformed."""
    return is_full_match(period, _MONTH_PATTERN)


def month_number(period: str) -> str:
    """Convert a period to months since year 0, so that consecutive months differ by one."""
    return f"(try_cast(left({period}, 4) AS INT) * 12 + try_cast(right({period}, 2) AS INT) - 1)"


def format_month(month: str) -> str:
    """Format a month number as ``YYYYMM``; the inverse of ``month_number``."""
    return f"lpad(CAST(({month}) DIV 12 * 100 + ({month}) % 12 + 1 AS STRING), 6, '0')"
