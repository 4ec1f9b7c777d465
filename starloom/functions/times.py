"""Arithmetic on dates and ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    datediff,
    dayofmonth,
    lit,
    month,
    sequence,
    transform,
    trunc,
    when,
    year,
)


def day_of(moment: Column) -> Column:
    """Return the date of a timestamp."""
    return moment.cast("date")


def week_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(day_of(moment), "week")


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def start_of_day(day: Column | date) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return lit(day).cast("timestamp_ntz")


def year_difference(start: Column, end: Column) -> Column:
    """Return the difference in calendar years between two dates, ignoring month and day."""
    return year(end) - year(start)


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, or null if ``start`` is after ``end``."""
    before_anniversary = month(end) * 100 + dayofmonth(end) < month(
        start
    ) * 100 + dayofmonth(start)
    return when(
        start <= end, year_difference(start, end) - before_anniversary.cast("int")
    )


def date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    offsets = sequence(lit(0), datediff(end, start), lit(step))
    return transform(offsets, lambda offset: date_add(start, offset))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains a timestamp."""
    origin = lit("0001-01-01").cast("timestamp_ntz")
    return call_function("div", moment - origin, lit(width))
