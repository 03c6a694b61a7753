"""Strict date reading for cleaned date text.

Cleaning strips the slashes from ``dd/MM/yyyy``, so the register's dates reach
the reports as ``ddMMyyyy``.  A value is a date only when it is exactly eight
ASCII digits forming a valid calendar date; anything else is NULL.  The check
is plain arithmetic, so it never raises under ANSI mode and stays inside
whole-stage code generation (no formatter object per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def parse_dmy(c: Column | str) -> Column:
    """Read ``ddMMyyyy`` text as a date; malformed or impossible dates give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    day = F.substring(c, 1, 2).try_cast("int")
    month = F.substring(c, 3, 2).try_cast("int")
    year = F.substring(c, 5, 4).try_cast("int")
    valid = (c.rlike("^[0-9]{8}\\z")
             & month.between(1, 12)
             & (year >= 1)
             & (day >= 1)
             & (day <= _days_in_month(year, month)))
    return F.when(valid, F.make_date(year, month, day))


def year_of(c: Column | str) -> Column:
    """Calendar year of a date as an int; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c)


def monday_of(c: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("week", c).cast("date")


def parse_date(c: Column | str, fmt: str = "ddMMyyyy") -> Column:
    """Read text as a date with a Spark datetime pattern; bad values give NULL.

    ``ddMMyyyy`` takes the strict arithmetic path of ``parse_dmy``; other
    patterns use ``try_to_date``.
    """
    if fmt == "ddMMyyyy":
        return parse_dmy(c)
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, F.lit(fmt))
