"""The single steps of the reports, each usable on its own over whole tables:
scans, filters, projections, joins, sorts, unions and period helpers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE
from punctuality.functions.periods import (
    add_months,
    day_spine,
    month_bounds,
    month_start,
    period_label_col,
)
from punctuality.operators.base import base_departures, facts_in_days, in_service, month_departures
from punctuality.operators.counts import COUNTS, counts_by, with_otp
from punctuality.operators.identity import by_operator
from punctuality.operators.joins import join_dimension
from punctuality.plans import monthly
from punctuality.plans.coverage import date_coverage
from punctuality.plans.history import all_departures
from punctuality.sources import schemas as S
from punctuality.sources.schemas import GEOMETRY_COLUMNS
from punctuality.sources.star import Star

Month = str | dt.date


def star_overview(star: Star) -> DataFrame:
    """One row per column of the five tables: the table's rows, and those in which the column has a value."""
    tables = {S.FACT: star.fact, S.DATES: star.dates, S.PATTERNS: star.patterns, S.USERS: star.users, S.ROUTES: star.routes}
    found = []
    for name, table in tables.items():
        filled = [F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("filled")) for c in table.columns]
        counted = table.agg(F.count(F.lit(1)).alias("table_rows"), F.array(*filled).alias("columns"))
        found.append(counted.select(F.lit(name).alias("table_name"), "table_rows", F.explode("columns").alias("c")))
    return reduce(DataFrame.unionByName, found).select("table_name", "c.column_name", "table_rows", "c.filled")


def without_geometry(df: DataFrame) -> DataFrame:
    """Every column except the raw positions and the timepoint location."""
    return df.drop(*GEOMETRY_COLUMNS)


def in_service_facts(star: Star) -> DataFrame:
    """Fact rows of in-service patterns; a null or unknown pattern is removed too."""
    return in_service(star, star.fact).select(*star.fact.columns)


def measured_facts(star: Star) -> DataFrame:
    """Fact rows with a measured variance."""
    return star.fact.where(F.col(VARIANCE).isNotNull())


def days_of_month(star: Star, month: Month = "2023-11") -> DataFrame:
    """Calendar rows of a month, as a half-open range of days."""
    start, end = month_bounds(month)
    return star.dates.where((F.col("CalendarDate") >= F.lit(start)) & (F.col("CalendarDate") < F.lit(end)))


def facts_of_months(star: Star, month: Month = "2023-11", months_back: int = 0) -> DataFrame:
    """Fact rows dated in ``month`` or the ``months_back`` months before it."""
    start = add_months(month_start(month), -months_back)
    end = add_months(month_start(month), 1)
    return facts_in_days(star, start, end, with_days=False)


def facts_with_pattern(star: Star, month: Month = "2023-11") -> DataFrame:
    """Fact rows of a month with their pattern's name and deadhead flag; unknown patterns keep nulls."""
    patterns = star.patterns.select("PatternKey", "PatternName", "DeadheadInd")
    rows = without_geometry(facts_of_months(star, month))
    return join_dimension(rows, patterns, "PatternKey", "left").select(*rows.columns, "PatternName", "DeadheadInd")


def classified_known(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Base departures of a month whose operator and route keys both name a dimension row."""
    rows = month_departures(star, month, rules)
    rows = join_dimension(rows, star.users.select("UserKey", "UserReportLabel", "LogonID"), "UserKey", "inner")
    rows = join_dimension(rows, star.routes.select("RouteKey", "RouteFareboxID"), "RouteKey", "inner")
    return rows.select(
        "DepartureId", "CalendarDate", "RouteFareboxID", "UserReportLabel", "LogonID", VARIANCE,
        "is_early", "is_on_time", "is_late",
    )


def classify_all(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every base departure of every day with its class flags."""
    return all_departures(star, rules).select(
        "DepartureId", "CalendarDate", VARIANCE, "is_early", "is_on_time", "is_late"
    )


def club_groups(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Operator groups passing the club thresholds, with typed counts and the unrounded rate."""
    return monthly.operator_otp(star, month, rules).where(monthly.meets_club(rules))


def club_as_shown(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The club with its display column names."""
    return monthly.club(star, month, rules).toDF(*monthly.CLUB_LABELS)


def operators_sorted(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The operator report ordered by label, then badge, nulls last."""
    return monthly.operator_otp(star, month, rules).orderBy(
        F.asc_nulls_last("UserReportLabel"), F.asc_nulls_last("LogonID")
    )


def routes_sorted(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The route report ordered by route number, the null route last."""
    return monthly.route_otp(star, month, rules).orderBy(F.asc_nulls_last("RouteFareboxID"))


def total_row(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Only the TOTAL row of the route report."""
    return monthly.route_export(star, month, rules).where(F.col("Route") == "TOTAL")


def all_dates_present(star: Star, month: Month = "2023-11") -> DataFrame:
    """One row: whether every calendar day of the month has fact rows."""
    return date_coverage(star, month, month).select("month", "complete")


def calendar_spine(star: Star, first: Month = "2023-07", last: Month = "2023-12") -> DataFrame:
    """Every day of each calendar month of ``dim_date`` between two months, built as a sequence."""
    start, end = month_start(first), add_months(month_start(last), 1)
    months = (
        star.dates.where((F.col("CalendarDate") >= F.lit(start)) & (F.col("CalendarDate") < F.lit(end)))
        .select(F.trunc("CalendarDate", "month").alias("month"))
        .distinct()
    )
    return months.select("month", F.explode(day_spine(F.col("month"), F.add_months("month", 1))).alias("CalendarDate"))


def period_labels(star: Star, suffix: str = "_Ninety_Percent_Club.csv", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each month with base departures, the month-stamped file name of its report."""
    months = all_departures(star, rules).select("period").distinct()
    return months.select("period", period_label_col(F.col("period"), suffix).alias("file_name"))


def operator_report_by_period(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The operator report for a month and the month before, with the period as a key."""
    start = add_months(month_start(month), -1)
    end = add_months(month_start(month), 1)
    rows = base_departures(star, start, end, rules, with_days=True)
    grouped = by_operator(star, counts_by(rows, ["period", "UserKey"]), ["period"], rules.unmatched)
    return with_otp(grouped).select("period", "UserReportLabel", "LogonID", *COUNTS, "otp")
