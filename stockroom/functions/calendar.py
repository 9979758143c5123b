"""Calendar attributes of a date, following the warehouse's conventions.

Weeks run Sunday to Saturday: the week number of a date is the ISO week of
the following day. The calendar year is always the date's own year, even
where its week belongs to the neighbouring year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.parsing import col


def date_key(d: str | Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_of_year(d: str | Column) -> Column:
    """Week number with weeks starting on Sunday."""
    return F.weekofyear(F.date_add(col(d), 1)).cast("int")


def year_month(d: str | Column) -> Column:
    """Text yyyy-MM of a date."""
    return F.date_format(col(d), "yyyy-MM")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """The date dimension's attributes of a date, in the dimension's order."""
    d = col(d)
    return {
        "DateKey": date_key(d),
        "FullDate": d,
        "DateName": F.date_format(d, "yyyy/MM/dd"),
        "DayOfWeek": F.dayofweek(d).cast("int"),
        "DayNameOfWeek": F.date_format(d, "EEEE"),
        "DayOfYear": F.dayofyear(d).cast("int"),
        "WeekOfYear": week_of_year(d),
        "MonthName": F.date_format(d, "MMMM"),
        "MonthOfYear": F.month(d).cast("int"),
        "CalendarQuarter": F.quarter(d).cast("int"),
        "CalendarYear": F.year(d).cast("int"),
    }
