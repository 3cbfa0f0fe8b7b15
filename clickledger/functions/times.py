"""Expressions for hit times (epoch seconds, any BIGINT) and dates. All are independent of the session time zone."""

from clickledger.functions.text import extract_and_cast, parse_bigint

HOUR = 3600
DAY = 24 * HOUR

_DATETIME_PATTERN = r"(?!0000)([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}) (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"


def hit_time(column: str) -> str:
    """Parse epoch seconds from a string column; null if not a valid integer."""
    return parse_bigint(column)


def day(column: str) -> str:
    """Parse the date from a ``year-month-day hour:minute:second`` string (leading zeros optional); null if invalid."""
    return extract_and_cast(column, _DATETIME_PATTERN, "DATE")


def week(date: str) -> str:
    """Truncate a date to the start of its week (Monday)."""
    return f"trunc({date}, 'week')"


def epoch_seconds(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch seconds, rounding down."""
    seconds_of_day = (
        f"hour({timestamp}) * {HOUR} + minute({timestamp}) * 60 + second({timestamp})"
    )
    return f"(unix_date(CAST({timestamp} AS DATE)) * {DAY}L + {seconds_of_day})"


def elapsed_seconds(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, clamped to the BIGINT range; null if either is null."""
    return f"coalesce(try_subtract({end}, {start}), CAST(sign(double({end}) - {start}) AS INT) * {2**63 - 1})"


def period(time: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return f"({time} DIV {period_seconds} - IF({time} % {period_seconds} < 0, 1, 0))"
