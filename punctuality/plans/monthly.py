"""Monthly punctuality reports: operators, routes, the system and the club.

Each report reads the base departures of one calendar month once, counts
classes per surrogate key with a partial aggregate, attaches the small
per-key result to its dimension and re-aggregates by business identity.
Given ``counts``, the month's :func:`~punctuality.operators.month_counts.month_counts`,
a report sums those and doesn't read the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_indicators
from punctuality.functions.formatting import map_columns, percent_text
from punctuality.operators.base import month_departures
from punctuality.operators.counts import COUNTS, ratio, resum_aggs, with_otp, with_rates
from punctuality.operators.identity import by_operator, by_route, keep_known
from punctuality.operators.joins import join_dimension
from punctuality.operators.month_counts import class_counts
from punctuality.sources.schemas import GEOMETRY_COLUMNS
from punctuality.sources.star import Star

# A report period: a calendar month ('2023-11' or a date in it), or an explicit
# half-open day range (start, end) such as the day-offset rules produce.
Month = str | dt.date | tuple[dt.date, dt.date]

CLUB_COLUMNS = (
    "Operator",
    "LogonID",
    "Actual_Departures",
    "On_Time_Departures",
    "Early_Departures",
    "Late_Departures",
    "OTP",
)
CLUB_LABELS = (
    "Operator",
    "LogonID",
    "Actual Departures",
    "On-Time Departures",
    "Early Departures",
    "Late Departures",
    "OTP",
)
ROUTE_EXPORT_COLUMNS = ("Route", "On_Time_Pct", "Early_Pct", "Late_Pct")
ROUTE_LABELS = ("Route", "On-Time %", "Early %", "Late %")
# A label with more operator records than this is joined instead of pushed into the scan.
MAX_PUSHED_KEYS = 1000
SHARES = ("on_time_rate", "early_rate", "late_rate")
ROUTE_LABELS_UPPER = ("ROUTE", "ON-TIME %", "EARLY %", "LATE %")


def operator_otp(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """Counts and unrounded on-time rate for every operator group of a month."""
    grouped = by_operator(star, class_counts(star, month, rules, "UserKey", counts), unmatched=rules.unmatched)
    return with_otp(grouped).select("UserReportLabel", "LogonID", *COUNTS, "otp")


def meets_club(rules: Rules = DEFAULT_RULES) -> F.Column:
    """The club test on per-group counts: enough departures and a high enough rate."""
    rate = ratio("on_time", "departures")
    rate_ok = rate >= F.lit(rules.min_rate) if rules.rate_inclusive else rate > F.lit(rules.min_rate)
    return (F.col("departures") >= F.lit(rules.min_departures)) & rate_ok


def club(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """The ninety percent club: qualifying operator groups, formatted and sorted."""
    report = operator_otp(star, month, rules, counts)
    return (
        report.where(meets_club(rules))
        .select(
            F.col("UserReportLabel").alias("Operator"),
            "LogonID",
            F.col("departures").alias("Actual_Departures"),
            F.col("on_time").alias("On_Time_Departures"),
            F.col("early").alias("Early_Departures"),
            F.col("late").alias("Late_Departures"),
            percent_text(F.col("otp")).alias("OTP"),
        )
        .orderBy(F.asc_nulls_last("Operator"), F.asc_nulls_last("LogonID"))
    )


def route_counts(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    return by_route(star, class_counts(star, month, rules, "RouteKey", counts), unmatched=rules.unmatched)


def route_otp(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """Counts and unrounded class shares per route number of a month, without a total."""
    return with_rates(route_counts(star, month, rules, counts)).select(
        "RouteFareboxID", *COUNTS, "on_time_rate", "early_rate", "late_rate"
    )


def system_otp(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """One row of system counts and shares, pooled over every base departure.

    With 'drop', departures whose route key names no route are left out.
    An empty month gives zero counts and null shares.
    """
    per_key = class_counts(star, month, rules, "RouteKey", counts)
    if rules.unmatched == "drop":
        per_key = keep_known(star, per_key, "RouteKey")
    total = per_key.agg(*resum_aggs())
    return with_rates(total).select(*COUNTS, "on_time_rate", "early_rate", "late_rate")


def routes_with_total(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """Per-route counts plus one pooled total row (``is_total``), typed and unformatted.

    The total sums the route rows, so it always exists, with zero counts when
    the month has no base departures.
    """
    routes = route_counts(star, month, rules, counts)
    total = routes.agg(*resum_aggs()).select(
        F.lit(None).cast("int").alias("RouteFareboxID"), F.lit(True).alias("is_total"), *COUNTS
    )
    rows = routes.select("RouteFareboxID", F.lit(False).alias("is_total"), *COUNTS)
    return with_rates(rows.unionByName(total))


def route_export(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """The route report as shown: route number as text, shares as percent text, TOTAL last."""
    table = map_columns(routes_with_total(star, month, rules, counts), SHARES, percent_text)
    return table.orderBy("is_total", F.asc_nulls_last("RouteFareboxID")).select(
        F.when(F.col("is_total"), F.lit("TOTAL"))
        .otherwise(F.col("RouteFareboxID").cast("string"))
        .alias("Route"),
        *[F.col(share).alias(name) for share, name in zip(SHARES, ROUTE_EXPORT_COLUMNS[1:])],
    )


def busiest_label(star: Star, month: Month, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: the non-null label with the most base departures, ties to the smaller label."""
    rows = month_departures(star, month, rules, with_days=False)
    per_user = rows.groupBy("UserKey").agg(F.count(F.lit(1)).alias("n"))
    users = star.users.select("UserKey", "UserReportLabel").where(
        F.col("UserReportLabel").isNotNull()
    )
    per_label = (
        join_dimension(per_user, users, "UserKey", "inner")
        .groupBy("UserReportLabel")
        .agg(F.sum("n").alias("n"))
    )
    return per_label.orderBy(F.desc("n"), F.asc("UserReportLabel")).limit(1).select(
        "UserReportLabel"
    )


def operator_detail(
    star: Star,
    month: Month = "2023-11",
    label: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Every classified base departure of the operators printed as ``label``.

    The label is matched exactly; without one, the busiest label of the month
    is taken. Its operator keys are looked up first and go into the fact scan,
    which skips row groups without them where files are sorted by operator.
    """
    users = star.users.select("UserKey", "LogonID", "UserReportLabel")
    if label is None:
        found = busiest_label(star, month, rules).first()
        label = found and found.UserReportLabel
    chosen = users.where(F.col("UserReportLabel") == F.lit(label))
    keys = [row.UserKey for row in chosen.select("UserKey").limit(MAX_PUSHED_KEYS + 1).collect()]
    if len(keys) <= MAX_PUSHED_KEYS:
        star = star.with_fact(star.fact.where(F.col("UserKey").isin(keys)))
    rows = month_departures(star, month, rules)
    rows = rows.join(chosen, "UserKey", "inner")
    patterns = star.patterns.select("PatternKey", "PatternName", "DeadheadInd")
    rows = join_dimension(rows, patterns, "PatternKey", "inner")
    fact_columns = [c for c in star.fact.columns if c not in GEOMETRY_COLUMNS]
    return rows.select(
        *fact_columns,
        "PatternName",
        "DeadheadInd",
        "LogonID",
        "UserReportLabel",
        "CalendarDate",
        *[expr.alias(name) for name, expr in class_indicators(rules).items()],
    )


def operator_detail_all(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classified base departures of a month for every operator, with 0/1 class flags."""
    rows = month_departures(star, month, rules)
    users = star.users.select("UserKey", "UserReportLabel", "LogonID")
    rows = join_dimension(rows, users, "UserKey", "left")
    return rows.select(
        "DepartureId",
        "CalendarDate",
        "UserReportLabel",
        "LogonID",
        VARIANCE,
        *[expr.alias(name) for name, expr in class_indicators(rules).items()],
    )

