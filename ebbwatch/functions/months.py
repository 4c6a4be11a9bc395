"""Calendar-month arithmetic."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing calendar-month differences, ignoring days."""
    return F.year(date) * 12 + F.month(date)


def calendar_features(date: Column | str = "date") -> dict[str, Column]:
    """Return the seasonality features: quarter (1 to 4) and month (1 to 12)."""
    return {"quarter": F.quarter(date), "month": F.month(date)}


def shift_month(date: dt.date, months: int) -> dt.date:
    """Add ``months`` to ``date`` and return the first day of the resulting month."""
    year, month = divmod(date.year * 12 + date.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)
