"""Date helpers. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    datediff,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_substr,
    sequence,
    weekday,
    when,
)

from quotemill.functions.values import as_column

ISO_DATE_PREFIX_PATTERN = r"\A\d{4}-\d{2}-\d{2}"


def to_day(value: Column | str) -> Column:
    """Cast a date, timestamp or string to a date, or null if the cast fails."""
    return as_column(value).try_cast("date")


def parse_iso_day(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, or return null if it is missing or invalid."""
    return to_day(regexp_substr(text, lit(ISO_DATE_PREFIX_PATTERN)))


def format_iso_date(day: Column | str) -> Column:
    """Format the date as ``YYYY-MM-DD``."""
    return date_format(day, "yyyy-MM-dd")


def weekday_name(day: Column | str) -> Column:
    """Return the full English name of the weekday, such as ``Monday``."""
    return date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def lookback_start(run_date: Column | str, lookback_days: int) -> Column:
    """Return the first date of the lookback window for a daily load on ``run_date``."""
    return date_sub(run_date, lookback_days)


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the dates strictly between two dates, or null if there are none."""
    return when(
        datediff(end_date, start_date) > 1,
        sequence(date_add(start_date, 1), date_sub(end_date, 1)),
    )


def floor_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = to_day(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
