"""Parse and format dates and timestamps.

All timestamps are timezone-naive and share one clock. ``date_format`` and ``date_trunc`` use the session
time zone and shift values in a daylight-saving gap, so this module never applies them to timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    make_dt_interval,
    overlay,
    rpad,
    substring,
    when,
)

_DATE_PATTERN = r"(?s)^\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"
_TIMESTAMP_PATTERN = (
    r"^\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?)?)?\s*\z"
)


def read_day(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date, ignoring any time part. Return null if invalid."""
    # The cast also accepts signed and longer years. Typical values skip the slow regex that rejects those.
    has_four_digit_year = (text >= "1") & (substring(text, 5, 1) == "-")
    return when(has_four_digit_year | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_time(text: Column) -> Column:
    """Parse a date with optional ``HH:mm:ss`` and up to six fractional digits. Return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_bar_time(time: Column) -> Column:
    """Format a timestamp with second precision, e.g. ``2024-08-01 00:00:00``."""
    return substring(time.cast("string"), 1, 19)


def format_fetch_time(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with microseconds, e.g. ``2024-08-01T09:05:00.250000``."""
    iso_seconds = overlay(format_bar_time(time), lit("T"), 11)
    return concat(
        iso_seconds, lit("."), rpad(substring(time.cast("string"), 21, 6), 6, "0")
    )


def floor_to_hours(time: Column, hours: int = 1) -> Column:
    """Round a timestamp down to the start of its ``hours``-hour window, aligned to midnight."""
    hour = F.hour(time)
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour - hour % hours
    )
