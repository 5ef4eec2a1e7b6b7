"""Date and time expressions for vendor timestamps and broker exports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def date_from_vendor_ts(c: Column | str) -> Column:
    """The bar's own calendar date: the first ten characters of the vendor text.

    The text carries the exchange's local midnight and offset; converting it to
    the session zone would move the bar to the previous day, so the date is taken
    from the text itself.  Unreadable text gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def day_first_date(c: Column | str) -> Column:
    """Parse ``d-m-yyyy`` (zero padding optional, four-digit year); a day that does not exist gives NULL.

    Built from ``split`` and ``make_date`` with the month's length checked first,
    which avoids formatter exceptions on invalid text.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, "-")
    day, month, year = (F.get(parts, i).try_cast("int") for i in range(3))
    valid = (c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}\z") & (month >= 1) & (month <= 12) & (day >= 1) & (year >= 1))
    valid = valid & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    return F.when(valid, F.make_date(year, month, day))


def canonical_time(c: Column | str) -> Column:
    """``H:mm`` or ``H:mm:ss`` written as ``HH:mm:ss``; unreadable or out-of-range gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, ":")
    hour, minute = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    second = F.when(F.size(parts) == 3, F.get(parts, 2).try_cast("int")).otherwise(F.lit(0))
    ok = c.rlike(r"^\d{1,2}:\d{2}(:\d{2})?\z") & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok, F.format_string("%02d:%02d:%02d", hour, minute, second))


def long_date(c: Column | str) -> Column:
    """A date as English long text, such as ``January 05, 2024``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "MMMM dd, yyyy")
