"""Date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, tz: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, tz))


def local_time(timestamp: Column | str, tz: str) -> Column:
    """Format a timestamp as 'HH:MM' in the given time zone."""
    second_of_day = pmod(
        unix_seconds(from_utc_timestamp(timestamp, tz)), lit(SECONDS_PER_DAY)
    )
    hour = floor(second_of_day / 3600)
    minute = floor(second_of_day / 60) % 60
    return concat(
        lpad(hour.cast("string"), 2, "0"), lit(":"), lpad(minute.cast("string"), 2, "0")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name of a date."""
    return date_format(date_col, "EEEE")
