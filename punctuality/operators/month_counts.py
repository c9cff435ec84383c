"""One small table that all reports of a period can share.

It counts a period's fact rows by day, pattern, route and operator key. Every
count-based report is a sum over it, so a run of several reports reads the fact once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_flags
from punctuality.operators.base import facts_in_days, in_service, month_departures, period_bounds
from punctuality.operators.counts import counts_by, regroup
from punctuality.sources.star import Star

KEYS = ("DateKey", "PatternKey", "RouteKey", "UserKey")


def month_counts(star: Star, period: str | dt.date | tuple[dt.date, dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per key: all ``fact_rows``, and the class counts of the measured ones, in service or not."""
    rows = facts_in_days(star, *period_bounds(period), with_days=False).withColumns(class_flags(rules))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(VARIANCE).alias("departures"),
        F.count_if("is_on_time").alias("on_time"),
        F.count_if("is_early").alias("early"),
        F.count_if("is_late").alias("late"),
    )


def class_counts(
    star: Star,
    period: str | dt.date | tuple[dt.date, dt.date],
    rules: Rules,
    key: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Class counts of a period's base departures per ``key``, from :func:`month_counts` if given, else from the fact."""
    if counts is None:
        return counts_by(month_departures(star, period, rules, with_days=False), [key])
    return regroup(in_service(star, counts.where("departures > 0")), [key])
