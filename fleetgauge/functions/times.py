"""Helpers for ``TIMESTAMP_NTZ`` values. Results are independent of the session time zone.

The functions take column names or SQL expressions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
PERIOD_MINUTES = 5

_TIMESTAMP_PATTERN = r"r'^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_time(text: str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]``; null for other formats and invalid timestamps."""
    return F.expr(_parse_time_sql(text))


def format_time_of_day(text: str) -> Column:
    """Extract ``HH:MM:SS`` from a timestamp string, or return an empty string if it is invalid."""
    return F.expr(f"IF({_parse_time_sql(text)} IS NULL, '', substring({text}, 12, 8))")


def seconds(num_seconds: int) -> str:
    """Return a SQL interval literal for timestamp arithmetic and duration comparisons."""
    return f"INTERVAL {num_seconds} SECONDS"


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.expr(_micros_between_sql(start, end))


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return F.expr(f"{_micros_between_sql(start, end)} / {MICROS_PER_SECOND}")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def slot_start(timestamp: str, interval_s: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_s`` seconds."""
    return F.expr(_bucket_start_sql(timestamp, interval_s))


def ceil_to_interval(timestamp: str, interval_s: int) -> Column:
    """Round ``timestamp`` up to a multiple of ``interval_s`` seconds."""
    offset_micros = f"pmod({_micros_between_sql(timestamp, _EPOCH)}, {interval_s * MICROS_PER_SECOND})"
    return F.expr(f"({timestamp}) + {_MICROSECOND} * {offset_micros}")


def period(timestamp: str, minutes: int = PERIOD_MINUTES) -> Column:
    """Return the partition value for a timestamp's bucket within the hour, like ``202603170035``.

    Values sort chronologically. They are computed arithmetically, which is far cheaper than
    formatting a timestamp.
    """
    hour = f"((year({timestamp}) * 100L + month({timestamp})) * 100 + day({timestamp})) * 100 + hour({timestamp})"
    return F.expr(
        f"lpad(({hour}) * 100 + minute({timestamp}) div {minutes} * {minutes}, 12, '0')"
    )


def from_micros(micros: str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * ({micros})")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return from_micros(f"unix_micros({timestamp})")


def time_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string. Raise ValueError if it is invalid."""
    return F.lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")


def _parse_time_sql(text: str) -> str:
    return f"IF({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


def _micros_between_sql(start: str, end: str) -> str:
    return f"((({end}) - ({start})) div {_MICROSECOND})"


def _bucket_start_sql(timestamp: str, interval_s: int) -> str:
    offset_micros = f"pmod({_micros_between_sql(_EPOCH, timestamp)}, {interval_s * MICROS_PER_SECOND})"
    return f"(({timestamp}) - {_MICROSECOND} * {offset_micros})"
