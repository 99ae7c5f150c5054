"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/two-digit-year text, zero padding optional ('6/7/20' or '06/07/20').
# Spark reads a two-digit year as 2000-2099.
DAY_MONTH_YEAR = "d/M/yy"


def parse_day_month_year(text: Column) -> Column:
    """Date from day/month/two-digit-year text; NULL when it does not parse."""
    return F.try_to_date(text, DAY_MONTH_YEAR)


def iso_date_text(date: Column) -> Column:
    """Date as ``YYYY-MM-DD`` text."""
    return F.date_format(date, "yyyy-MM-dd")


def sunday_week(date: Column) -> Column:
    """Week of the year, 0 to 53, with weeks starting on Sunday.

    Days before the first Sunday of the year fall in week 0. This differs from
    ISO ``weekofyear`` on most days.
    """
    return F.floor((F.dayofyear(date) + 7 - F.dayofweek(date)) / 7).cast("int")


def month_name(date: Column) -> Column:
    """Full English month name, such as ``September``."""
    return F.date_format(date, "MMMM")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def parse_timestamp(text: Column) -> Column:
    """Timestamp without time zone from ``YYYY-MM-DD HH:MM:SS`` text; NULL for anything else."""
    shaped = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` (timestamps without time zone), fractions kept."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / 60
