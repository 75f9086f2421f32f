"""Column expressions for event times and clock-aligned windows.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Operators group and compare them as
whole epoch seconds, so results never depend on the session time zone or daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    unix_micros,
    unix_timestamp,
    when,
)

WINDOW_SECONDS = 5
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_FLOW_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def event_time(flow_time: Column) -> Column:
    """Parse a strict ``dd/MM/yyyy HH:mm:ss`` string as a timestamp, returning null if invalid.

    Reordering the fields year-first allows a cast, which is cheaper than pattern-based parsing.
    """
    day, month, year, time_of_day = (
        substring(flow_time, pos, length)
        for pos, length in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    iso_text = concat(year, lit("-"), month, lit("-"), day, time_of_day)
    return when(flow_time.rlike(_FLOW_TIME_PATTERN), iso_text).try_cast("timestamp_ntz")


def event_second(flow_time: Column) -> Column:
    """Like :func:`event_time`, but return epoch seconds."""
    return unix_timestamp(event_time(flow_time))


def event_date(flow_time: Column) -> Column:
    """Like :func:`event_time`, but return a date."""
    return seconds_to_date(event_second(flow_time))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds. Counting from year 1 makes the cast round down."""
    return (timestamp - expr(_YEAR_ONE)).cast("long") - _SECONDS_FROM_YEAR_ONE_TO_1970


def seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * epoch_seconds


def seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(expr(_EPOCH), timestamp)


def micros_to_timestamp(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * epoch_micros


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant, such as ``current_timestamp()``, to a ``timestamp_ntz`` in UTC."""
    return micros_to_timestamp(unix_micros(instant))


def period_start(epoch_seconds: Column, period_seconds: Column | int) -> Column:
    """Round ``epoch_seconds`` down to the start of its clock-aligned period."""
    return epoch_seconds - pmod(epoch_seconds, lit(period_seconds))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6
