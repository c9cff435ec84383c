"""Data coverage: which service days have fact rows, and how many.

These checks look at raw fact rows, before the service and measurement
filters, because they ask whether the warehouse received a day at all.
The fact is reduced to one row per DateKey by a partial aggregate before it
meets the calendar, so the work per day is independent of its volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.periods import add_months, month_start
from punctuality.operators.base import MAX_PUSHED_DAYS, day_keys, days_in
from punctuality.operators.joins import join_dimension
from punctuality.sources.star import Star


def rows_per_day_key(
    star: Star, start: dt.date | None = None, end: dt.date | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Raw fact rows per DateKey, keys of days in ``[start, end)`` pushed into the scan.

    With ``counts``, the range's :func:`~punctuality.operators.month_counts.month_counts`, those are summed.
    """
    if counts is not None:
        return counts.groupBy("DateKey").agg(F.sum("fact_rows").alias("n"))
    fact = star.fact.select("DateKey").where(F.col("DateKey").isNotNull())
    if start is not None and end is not None and (end - start).days <= MAX_PUSHED_DAYS:
        fact = fact.where(F.col("DateKey").isin(day_keys(star, start, end)))
    return fact.groupBy("DateKey").agg(F.count(F.lit(1)).alias("n"))


def daily_volume(
    star: Star, start: str | dt.date = "2023-07-01", end: str | dt.date = "2024-01-01"
) -> DataFrame:
    """Raw fact rows per calendar day of ``[start, end)``, 0 for days without rows."""
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    days = days_in(star, start, end).select("DateKey", "CalendarDate")
    counts = rows_per_day_key(star, start, end)
    return (
        join_dimension(counts, days, "DateKey", "right")
        .select("CalendarDate", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy("CalendarDate")
    )


def date_coverage(
    star: Star, first: str | dt.date = "2023-07", last: str | dt.date = "2023-12", counts: DataFrame | None = None
) -> DataFrame:
    """Per month: calendar days, days with fact rows, the missing days and completeness.

    A month with no data at all is not complete.
    """
    start = month_start(first)
    end = add_months(month_start(last), 1)
    days = days_in(star, start, end).select("DateKey", "CalendarDate")
    seen = rows_per_day_key(star, start, end, counts).select("DateKey", F.lit(True).alias("seen"))
    flagged = join_dimension(seen, days, "DateKey", "right")
    per_month = flagged.groupBy(F.trunc("CalendarDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("seen").isNotNull()).alias("days_with_data"),
        F.sort_array(
            F.collect_list(F.when(F.col("seen").isNull(), F.col("CalendarDate")))
        ).alias("missing_days"),
    )
    return per_month.withColumn(
        "complete", (F.col("days_with_data") == F.col("days")) & (F.col("days_with_data") > 0)
    ).orderBy("month")


def distinct_service_dates(star: Star) -> DataFrame:
    """The sorted calendar days that have at least one fact row."""
    keys = star.fact.select("DateKey").where(F.col("DateKey").isNotNull()).distinct()
    days = star.dates.select("DateKey", "CalendarDate")
    return (
        join_dimension(keys, days, "DateKey", "inner")
        .select("CalendarDate")
        .distinct()
        .orderBy("CalendarDate")
    )
