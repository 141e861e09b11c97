"""Date and time column expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time in sensor exports: day-month-year hour:minute, where day, month
# and hour may be written without a leading zero (8-9-2025 7:05).
LOCAL_MINUTE_PATTERN = "d-M-yyyy H:mm"


# Date, or date and time with an optional fraction and offset.
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def instant(value: datetime) -> Column:
    """A run time as an instant, whatever the machine's time zone; without a zone it means UTC."""
    value = value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def iso_instant(col: str | Column) -> Column:
    """ISO-8601 text to an instant.

    A given offset (``Z`` or ``+hh:mm``) is honoured; text without an offset is
    read in the session zone, which the jobs pin to UTC.  Text that is not
    ISO-8601 gives NULL, so callers can quarantine it.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text))


def local_minute(col: str | Column) -> Column:
    """``d-M-yyyy H:mm`` text to a timestamp without any zone shift."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp(c, LOCAL_MINUTE_PATTERN)


def local_minute_date(col: str | Column) -> Column:
    """Calendar date of a ``d-M-yyyy H:mm`` reading time."""
    return F.to_date(local_minute(col))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions truncated."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def is_night(ts: str | Column) -> Column:
    """True for instants at hour 22-23 or 0-5 (UTC)."""
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    return h.between(22, 23) | h.between(0, 5)
