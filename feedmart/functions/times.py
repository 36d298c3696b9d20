"""Date and time expressions for ``timestamp_ntz`` columns in UTC.

Several Spark time functions first convert a ``timestamp_ntz`` to the session time zone, which
shifts values that fall in a DST gap. These helpers avoid that by using dates and intervals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    get,
    lit,
    make_dt_interval,
    month,
    trunc,
    weekday,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(time: Column, pad: bool = True) -> Column:
    """Return the English weekday, by default space-padded to nine characters as in SQL reports."""
    names = lit([name.ljust(9) if pad else name for name in WEEKDAYS])
    return get(names, weekday(time.cast("date")))


def week_start(time: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def month_start(time: Column) -> Column:
    """Return the date of the first day of the month."""
    return trunc(time.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes for comparison with timestamp differences."""
    return make_dt_interval(mins=lit(count))


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds with microsecond precision."""
    return interval.cast("decimal(18,6)").cast("double")
