"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // _MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    day_micros = F.lit(timedelta(days=1) // _MICROSECOND)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day_micros), day_micros).cast(
            "int"
        )
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date)
