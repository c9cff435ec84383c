"""Service quality beyond the monthly rates: who nearly made the club, where
trips lose time between timepoints, and where buses bunch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.operators.counts import counts_by, ratio, with_rates
from punctuality.operators.identity import by_route
from punctuality.operators.joins import join_dimension
from punctuality.plans.monthly import operator_otp
from punctuality.plans.trips import latest_points_in_month
from punctuality.sources.star import Star

V = "DepartTimeVarianceSecs"
Month = str | dt.date


def club_near_misses(
    star: Star,
    month: Month = "2023-11",
    rules: Rules = DEFAULT_RULES,
    rate_margin: float = 0.02,
    volume_margin: float = 0.1,
) -> DataFrame:
    """Operator groups that missed the club narrowly.

    'rate_short': enough departures, on-time rate below the club rate by less
    than ``rate_margin``. 'volume_short': the club rate, departures short of
    the minimum by less than ``volume_margin`` of it. Shows how far each is.
    """
    groups = operator_otp(star, month, rules)
    floor = rules.min_departures
    enough = F.col("departures") >= floor
    rate_ok = F.col("otp") >= rules.min_rate if rules.rate_inclusive else F.col("otp") > rules.min_rate
    kind = (
        F.when(enough & ~rate_ok & (F.col("otp") >= rules.min_rate - rate_margin), F.lit("rate_short"))
        .when(~enough & rate_ok & (F.col("departures") >= F.lit(floor * (1 - volume_margin))), F.lit("volume_short"))
    )
    return (
        groups.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "UserReportLabel",
            "LogonID",
            "kind",
            "departures",
            "on_time",
            "otp",
            F.greatest(F.lit(0), F.lit(floor) - F.col("departures")).cast("long").alias("departures_short"),
            F.greatest(F.lit(0.0), F.lit(rules.min_rate) - F.col("otp")).alias("rate_short"),
        )
    )


def segment_running_time(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, slow_secs: int = 60
) -> DataFrame:
    """Delay gained between consecutive timepoints, per route number, segment and hour.

    A segment joins two kept timepoints of one trip (latest versions, in
    service, measured) whose positions follow each other. The scheduled
    running time is the difference of scheduled departures; the delay gained
    is the difference of variances; ``slow_share`` is the share of runs that
    gained at least ``slow_secs`` seconds.
    """
    kept = latest_points_in_month(star, month, rules).select(
        "TripKey", "TimepointOrder", "RouteKey", "ScheduledDepartTime", V
    )
    along = Window.partitionBy("TripKey").orderBy("TimepointOrder")
    runs = kept.select(
        "TripKey",
        "RouteKey",
        F.lag("TimepointOrder").over(along).alias("from_order"),
        F.col("TimepointOrder").alias("to_order"),
        F.hour(F.lag("ScheduledDepartTime").over(along)).alias("hour"),
        F.timestamp_diff("SECOND", F.lag("ScheduledDepartTime").over(along), F.col("ScheduledDepartTime")).alias("scheduled_secs"),
        (F.col(V) - F.lag(V).over(along)).alias("gain_secs"),
    ).where(F.col("from_order") == F.col("to_order") - 1)
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    runs = join_dimension(runs, routes, "RouteKey", "left")
    return runs.groupBy("RouteFareboxID", "from_order", "to_order", "hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("scheduled_secs").alias("mean_scheduled_secs"),
        F.avg("gain_secs").alias("mean_gain_secs"),
        ratio(F.count_if(F.col("gain_secs") >= slow_secs), F.count(F.lit(1))).alias("slow_share"),
    )


def headway_regularity(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, bunched_fraction: float = 0.25
) -> DataFrame:
    """How evenly buses of a route arrive at each timepoint, per route number and direction.

    Consecutive trips of one route and direction passing one timepoint
    location on one service day form a pair. Their scheduled gap comes from
    the schedule and their actual gap from scheduled time plus variance. A
    pair is bunched when the actual gap is below ``bunched_fraction`` of the
    scheduled one. Windows run per route, direction, location and day.
    """
    kept = latest_points_in_month(star, month, rules).where(F.col("TimepointGeom").isNotNull())
    patterns = star.patterns.select("PatternKey", "Direction")
    kept = join_dimension(kept, patterns, "PatternKey", "inner")
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    kept = join_dimension(kept, routes, "RouteKey", "left")
    actual = F.timestamp_add("SECOND", F.col(V), F.col("ScheduledDepartTime"))
    stop_day = Window.partitionBy("RouteFareboxID", "Direction", "TimepointGeom", "DateKey").orderBy(
        "ScheduledDepartTime", "TripKey"
    )
    pairs = kept.select(
        "RouteFareboxID",
        "Direction",
        F.timestamp_diff("SECOND", F.lag("ScheduledDepartTime").over(stop_day), F.col("ScheduledDepartTime")).alias("scheduled_gap"),
        F.timestamp_diff("SECOND", F.lag(actual).over(stop_day), actual).alias("actual_gap"),
    ).where(F.col("scheduled_gap") > 0)
    return pairs.groupBy("RouteFareboxID", "Direction").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("scheduled_gap").alias("mean_scheduled_gap_secs"),
        F.avg(F.abs(F.col("actual_gap") - F.col("scheduled_gap"))).alias("mean_gap_error_secs"),
        ratio(
            F.count_if(F.col("actual_gap") < F.lit(bunched_fraction) * F.col("scheduled_gap")), F.count(F.lit(1))
        ).alias("bunched_share"),
    )


def terminal_departure_otp(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Punctuality of trip starts: the first timepoint of each trip, per route number.

    Uses each (trip, timepoint)'s latest version; a trip whose first
    timepoint is unmeasured or out of service is not counted.
    """
    starts = latest_points_in_month(star, month, rules).where(F.col("TimepointOrder") == 1)
    per_route = by_route(star, counts_by(starts, ["RouteKey"]), [], rules.unmatched)
    return with_rates(per_route).select(
        "RouteFareboxID",
        F.col("departures").alias("starts"),
        "on_time",
        "early",
        "late",
        "on_time_rate",
        "late_rate",
    )
