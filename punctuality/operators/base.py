"""Base departures: the shared input of every punctuality report.

A base departure is a fact row whose service day is a ``dim_date`` day in
the requested range, whose stop pattern is in service (``DeadheadInd = 0``)
and whose variance was measured. Repeated and revised rows all count.

For a bounded range the day keys are looked up first (at most one per day)
and pushed into the fact scan as an ``IN`` list, so Parquet row groups
without those days are skipped; an open range joins ``dim_date`` instead.
A fact partitioned by ``ServiceMonth`` is also pruned to the range's months.
The in-service patterns are joined as a left semi join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_flags
from punctuality.functions.periods import month_bounds
from punctuality.operators.joins import join_dimension
from punctuality.sources.star import Star

# Ranges of up to this many days push their day keys into the scan.
MAX_PUSHED_DAYS = 400

DAY_COLUMNS = ("CalendarDate", "DayName", "ServiceType")

# A fact stored by the batch load is partitioned by this column; a range on it
# lets Spark skip whole months of files.
SERVICE_MONTH = "ServiceMonth"


def days_in(star: Star, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """``dim_date`` rows with ``start <= CalendarDate < end``; open bounds allowed."""
    days = star.dates
    if start is not None:
        days = days.where(F.col("CalendarDate") >= F.lit(start))
    if end is not None:
        days = days.where(F.col("CalendarDate") < F.lit(end))
    return days


def day_keys(star: Star, start: dt.date, end: dt.date) -> list[int]:
    """The DateKeys of the days in ``[start, end)``; one per day, so the list is bounded.

    A star looks up each range once. A star loaded later reads the calendar anew.
    """
    memo = ("day keys", start, end)
    if memo not in star.looked_up:
        star.looked_up[memo] = sorted(r.DateKey for r in days_in(star, start, end).select("DateKey").collect())
    return star.looked_up[memo]


def facts_in_days(
    star: Star, start: dt.date | None = None, end: dt.date | None = None, with_days: bool = True
) -> DataFrame:
    """Fact rows whose DateKey is a ``dim_date`` day in ``[start, end)``.

    With ``with_days`` the day's CalendarDate, DayName, ServiceType and its
    month (``period``) are attached.
    """
    fact = star.fact
    bounded = start is not None and end is not None and (end - start).days <= MAX_PUSHED_DAYS
    if bounded:
        fact = fact.where(F.col("DateKey").isin(day_keys(star, start, end)))
    if start is not None and end is not None and SERVICE_MONTH in fact.columns:
        fact = fact.where(
            (F.col(SERVICE_MONTH) >= F.lit(start.replace(day=1))) & (F.col(SERVICE_MONTH) < F.lit(end))
        )
    days = days_in(star, start, end)
    if with_days:
        days = days.select("DateKey", *DAY_COLUMNS).withColumn(
            "period", F.trunc("CalendarDate", "month")
        )
        return join_dimension(fact, days, "DateKey", "inner")
    if bounded:
        return fact
    return join_dimension(fact, days.select("DateKey"), "DateKey", "left_semi")


def in_service(star: Star, rows: DataFrame) -> DataFrame:
    """Rows whose PatternKey names a pattern with ``DeadheadInd = 0``."""
    patterns = star.patterns.where(F.col("DeadheadInd") == 0).select("PatternKey")
    return join_dimension(rows, patterns, "PatternKey", "left_semi")


def base_departures(
    star: Star,
    start: dt.date | None = None,
    end: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
    with_days: bool = True,
) -> DataFrame:
    """Classified base departures of ``[start, end)``, one row per fact row.

    Adds the boolean flags ``is_early``, ``is_on_time`` and ``is_late``.
    """
    rows = facts_in_days(star, start, end, with_days=with_days)
    rows = rows.where(F.col(VARIANCE).isNotNull())
    rows = in_service(star, rows)
    return rows.withColumns(class_flags(rules))


def period_bounds(period: str | dt.date | tuple[dt.date, dt.date]) -> tuple[dt.date, dt.date]:
    """``[start, end)`` of a period given as a calendar month or as an explicit day range."""
    if isinstance(period, tuple):
        return period
    return month_bounds(period)


def month_departures(
    star: Star,
    month: str | dt.date | tuple[dt.date, dt.date],
    rules: Rules = DEFAULT_RULES,
    with_days: bool = True,
) -> DataFrame:
    """Base departures of one calendar month, or of an explicit ``(start, end)`` day range."""
    start, end = period_bounds(month)
    return base_departures(star, start, end, rules, with_days=with_days)


def classified_departures(
    star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Base departures of a month with their day, route, operator and class flags."""
    rows = month_departures(star, month, rules)
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    users = star.users.select("UserKey", "UserReportLabel", "LogonID")
    rows = join_dimension(rows, routes, "RouteKey", "left")
    rows = join_dimension(rows, users, "UserKey", "left")
    return rows.select(
        "DepartureId",
        "CalendarDate",
        "RouteFareboxID",
        "UserReportLabel",
        "LogonID",
        VARIANCE,
        "is_early",
        "is_on_time",
        "is_late",
    )
