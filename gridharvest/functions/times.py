"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def interval_since_epoch(timestamp: str) -> str:
    """Return the interval from the Unix epoch to the timestamp."""
    return f"({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate the timestamp to the start of its hour."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
