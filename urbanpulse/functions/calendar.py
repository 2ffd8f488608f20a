"""ISO-8601 week arithmetic and the first-Monday week convention.

All functions work on dates; timestamps are turned into dates in the
session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(d: Column | str) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def iso_year(d: Column | str) -> Column:
    """ISO week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(_col(d))).cast("int")


def monday_of(d: Column | str) -> Column:
    """The Monday that starts the ISO week holding the date."""
    return F.trunc(F.to_date(_col(d)), "week")


def iso_week_monday(year: Column | str, week: Column | str) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year`` (week 1 holds 4 January)."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(jan4, "week"), (7 * (_col(week) - 1)).cast("int"))


def first_monday_week_start(year: Column | str, week: Column | str) -> Column:
    """Week start when week 1 begins on the first Monday of the calendar year."""
    dec31 = F.make_date(_col(year) - 1, F.lit(12), F.lit(31))
    return F.date_add(F.next_day(dec31, "Mon"), (7 * (_col(week) - 1)).cast("int"))
