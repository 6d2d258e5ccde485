"""SQL expressions for wall-clock arithmetic, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert a wall-clock time to an instant
first, which shifts it on daylight saving transition days. These expressions avoid those functions.
"""

from datetime import date

# Spreadsheets cannot show earlier dates, and the source uses them to mean "not set".
EARLIEST_DAY = date(1900, 1, 1)


def midnight(day: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal for the start of a day."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


EARLIEST_TIME = midnight(EARLIEST_DAY)


def in_range(time: str, start: date, end: date) -> str:
    """Check whether a timestamp is in ``[start, end)``. Supports predicate pushdown."""
    return f"({time} >= {midnight(start)} AND {time} < {midnight(end)})"


def is_plausible(time: str) -> str:
    """Check whether a timestamp is on or after 1900-01-01."""
    return f"({time} >= {EARLIEST_TIME})"


def plausible(time: str) -> str:
    """Replace placeholder timestamps (before 1900) with null."""
    return f"IF({is_plausible(time)}, {time}, NULL)"


def plausible_date(day: str) -> str:
    """Replace placeholder dates (before 1900) with null."""
    return f"IF({day} >= DATE '{EARLIEST_DAY}', {day}, NULL)"


def day_of(time: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"CAST({time} AS DATE)"


def month_of(time: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc({day_of(time)}, 'MONTH')"


def days_between(start: str, end: str) -> str:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return f"datediff({day_of(end)}, {day_of(start)})"


def seconds_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def hours_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return f"({seconds_between(start, end)} / 3600)"


def seconds_since_1900(time: str) -> str:
    """Return whole seconds since 1900-01-01, for a timestamp on or after that date."""
    return f"CAST({time} - {EARLIEST_TIME} AS BIGINT)"


def whole_seconds(time: str) -> str:
    """Truncate a timestamp on or after 1900-01-01 to whole seconds."""
    return f"({EARLIEST_TIME} + CAST({seconds_since_1900(time)} AS INTERVAL SECOND))"


def utc_wall_clock(instant: str) -> str:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def time_as_text(time: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return f"substring_index(CAST({time} AS STRING), '.', 1)"
