"""Calendar attributes with the source system's conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def month_name(col) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_c(col), "MMMM")


def day_name(col) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_c(col), "EEEE")


def week_sunday(col) -> Column:
    """Week of the year 0-53; weeks start on Sunday, days before the first Sunday are week 0."""
    d = _c(col)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def month_index(col) -> Column:
    """Months since year 0, so calendar months compare as integers."""
    d = _c(col)
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)
