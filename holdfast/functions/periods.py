"""Calendar period expressions for dates and ``timestamp_ntz`` columns.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts the hours
around daylight saving transitions. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    minute,
    second,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
)


def day_of(moment: Column | str) -> Column:
    """Return the date of a timestamp."""
    return to_date(moment)


def week_of(moment: Column | str) -> Column:
    """Return the Monday that starts the week."""
    return trunc(day_of(moment), "week")


def truncate_to_month(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(moment), "month")


def truncate_to_quarter(moment: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(day_of(moment), "quarter")


def day_bucket(day: Column, bucket_days: int) -> Column:
    """Return a date's bucket index, using buckets of ``bucket_days`` days from the Unix epoch."""
    return floor(unix_date(day) / bucket_days)


def truncate_to_day(moment: Column | str) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return day_of(moment).cast("timestamp_ntz")


def epoch_hours(moment: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(day_of(moment)).cast("bigint") * 24 + hour(moment)


def epoch_seconds(moment: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (epoch_hours(moment) * 60 + minute(moment)) * 60 + second(moment)


def epoch_to_timestamp(unit: str, offset: Column | str) -> Column:
    """Convert an ``HOUR`` or ``SECOND`` offset from the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_add(unit, offset, lit("1970-01-01").cast("timestamp_ntz"))
