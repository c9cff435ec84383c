"""Calendar-month arithmetic for report periods.

Reports cover whole calendar months, given as half-open ranges
``[start, end)`` of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(value: str | dt.date) -> dt.date:
    """First day of a month given as 'YYYY-MM', 'YYYY-MM-DD' or a date."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return value.replace(day=1)
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) < 2:
        raise ValueError(f"not a month: {value!r}")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def add_months(day: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_bounds(value: str | dt.date) -> tuple[dt.date, dt.date]:
    """``(start, end)`` of a calendar month, end exclusive."""
    start = month_start(value)
    return start, add_months(start, 1)


def report_month(as_of: str | dt.date) -> dt.date:
    """The month a run on ``as_of`` reports on: the calendar month before."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return add_months(day, -1)


def earlier_month(as_of: str | dt.date) -> dt.date:
    """The month before the report month of a run on ``as_of``."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return add_months(day, -2)


def offset_range(as_of: str | dt.date, start_days: int, end_days: int) -> tuple[dt.date, dt.date]:
    """``[start, end)`` from day offsets: the first days of the months containing
    ``as_of - start_days`` and ``as_of - end_days``. Empty when end is not after start."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return (
        month_start(day - dt.timedelta(days=start_days)),
        month_start(day - dt.timedelta(days=end_days)),
    )


def period_label(day: dt.date) -> str:
    """'yyyyMM' text of a month, as used in report file names."""
    return f"{day.year:04d}{day.month:02d}"


# Column versions -----------------------------------------------------------


def month_floor_after_offset(as_of: Column, days: int) -> Column:
    """First day of the month that contains ``as_of - days``."""
    return F.trunc(F.date_sub(as_of, days), "month")


def calendar_months_back(as_of: Column, months: int) -> Column:
    """First day of the month ``months`` calendar months before the month of ``as_of``."""
    return F.add_months(F.trunc(as_of, "month"), -months)


def day_spine(start: Column, end: Column) -> Column:
    """Array of the days in ``[start, end)``; empty when ``end`` is not after ``start``.

    ``sequence`` counts backwards for reversed bounds, so it is guarded.
    """
    return F.when(
        start < end, F.sequence(start, F.date_sub(end, 1), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def period_label_col(day: Column, suffix: str = "") -> Column:
    """'yyyyMM' text of a date column followed by ``suffix``."""
    return F.concat(F.date_format(day, "yyyyMM"), F.lit(suffix))
