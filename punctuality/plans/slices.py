"""One month's punctuality cut by other dimensions: hour, day type, direction,
position along the trip, location, operator by route, thresholds.

As everywhere, rows are counted per surrogate key or small derived key
first; dimension attributes join the aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.periods import month_bounds
from punctuality.operators.base import base_departures, facts_in_days, month_departures
from punctuality.operators.counts import counts_by, ratio, regroup, resum_aggs, with_otp, with_rates
from punctuality.operators.identity import OPERATOR, by_operator, by_route
from punctuality.operators.joins import join_dimension
from punctuality.operators.quantiles import rank_quantiles
from punctuality.plans.monthly import operator_otp
from punctuality.sources.star import Star

Month = str | dt.date
V = "DepartTimeVarianceSecs"

# Club thresholds tried by the threshold grid: volumes and rates.
GRID_MIN_DEPARTURES = (300, 450, 675, 900)
GRID_MIN_RATES = (0.85, 0.875, 0.895, 0.9, 0.95)


def club_threshold_grid(
    star: Star,
    month: Month = "2023-11",
    rules: Rules = DEFAULT_RULES,
    volumes=GRID_MIN_DEPARTURES,
    rates=GRID_MIN_RATES,
) -> DataFrame:
    """Club size under every pair of volume and rate thresholds, inclusive and strict.

    One pass over the operator groups counts every grid point with its own
    conditional count; the single result row is then unpivoted.
    """
    groups = operator_otp(star, month, rules)
    rate = ratio("on_time", "departures")
    points, aggs = [], []
    for v in volumes:
        for r in rates:
            for inclusive in (True, False):
                name = f"g{len(points)}"
                test = rate >= F.lit(r) if inclusive else rate > F.lit(r)
                aggs.append(F.count_if((F.col("departures") >= v) & test).alias(name))
                points.append((name, v, r, inclusive))
    counts = groups.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(v).cast("int").alias("min_departures"),
                    F.lit(r).cast("double").alias("min_rate"),
                    F.lit(inc).alias("inclusive"),
                    F.col(name).cast("long").alias("members"),
                )
                for name, v, r, inc in points
            ]
        )
    )
    return counts.select(stacked.alias("p")).select("p.*")


def operator_otp_by_logon(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts per person: records sharing a badge (blanks trimmed) merge."""
    per_key = counts_by(month_departures(star, month, rules, with_days=False), ["UserKey"])
    users = star.users.select(
        "UserKey",
        "UserReportLabel",
        F.regexp_replace("LogonID", r"^\s+|\s+$", "").alias("logon"),
    )
    joined = join_dimension(per_key, users, "UserKey", "left")
    return with_otp(
        joined.groupBy("logon").agg(
            F.sort_array(F.collect_set("UserReportLabel")).alias("labels"), *resum_aggs()
        )
    )


def operator_route_matrix(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Departures and on-time rate of each operator group on each route number."""
    per_key = counts_by(month_departures(star, month, rules, with_days=False), ["UserKey", "RouteKey"])
    per_route = by_route(star, per_key, ["UserKey"], rules.unmatched)
    per_pair = by_operator(star, per_route, ["RouteFareboxID"], rules.unmatched)
    return with_otp(per_pair).select(*OPERATOR, "RouteFareboxID", "departures", "on_time", "otp")


def otp_route_service_type_cube(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On-time rate by route number and service type with every subtotal.

    ``route_all`` and ``type_all`` mark rolled-up columns, so a subtotal is
    never confused with the null route.
    """
    per_key = counts_by(month_departures(star, month, rules), ["RouteKey", "ServiceType"])
    cells = by_route(star, per_key, ["ServiceType"], rules.unmatched)
    cube = cells.cube("RouteFareboxID", "ServiceType").agg(
        F.grouping("RouteFareboxID").cast("boolean").alias("route_all"),
        F.grouping("ServiceType").cast("boolean").alias("type_all"),
        *resum_aggs(["departures", "on_time"]),
    )
    return cube.withColumn("on_time_rate", ratio("on_time", "departures")).select(
        "RouteFareboxID", "ServiceType", "route_all", "type_all", "departures", "on_time", "on_time_rate"
    )


def otp_by_hour(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """System class counts and shares by hour of the scheduled departure."""
    rows = month_departures(star, month, rules, with_days=False).withColumn(
        "hour", F.hour("ScheduledDepartTime")
    )
    return with_rates(counts_by(rows, ["hour"])).orderBy("hour")


def otp_weekday_hour_grid(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Departures and late share by service-day weekday and hour, over all history."""
    rows = base_departures(star, None, None, rules, with_days=True).withColumn(
        "hour", F.hour("ScheduledDepartTime")
    )
    cells = counts_by(rows, ["DayName", "hour"])
    return cells.select("DayName", "hour", "departures", ratio("late", "departures").alias("late_rate"))


def otp_by_timepoint_order(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Class shares and mean variance by position of the timepoint along its trip."""
    rows = month_departures(star, month, rules, with_days=False)
    per_order = rows.groupBy("TimepointOrder").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg(V).alias("mean_variance"),
        F.count_if("is_on_time").alias("on_time"),
        F.count_if("is_early").alias("early"),
        F.count_if("is_late").alias("late"),
    )
    return with_rates(per_order).select(
        "TimepointOrder", "departures", "mean_variance", "on_time_rate", "early_rate", "late_rate"
    )


def route_direction_otp(star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On-time rate per route number and travel direction of the stop pattern."""
    per_key = counts_by(month_departures(star, month, rules, with_days=False), ["RouteKey", "PatternKey"])
    patterns = star.patterns.select("PatternKey", "Direction")
    with_dir = join_dimension(per_key, patterns, "PatternKey", "inner")
    per_pair = regroup(with_dir, ["RouteKey", "Direction"])
    cells = by_route(star, per_pair, ["Direction"], rules.unmatched)
    return with_rates(cells, {"on_time_rate": "on_time"}).select(
        "RouteFareboxID", "Direction", "departures", "on_time", "on_time_rate"
    )


def rolling_7day_system_otp(
    star: Star,
    start: str | dt.date = "2023-07-01",
    end: str | dt.date = "2024-01-01",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Daily on-time rate and the rate pooled over that day and the six before it.

    The window runs over one row per calendar day, so its single ordered
    partition holds as many rows as the range has days. The six days before
    ``start`` are counted too, so the first week pools real data.
    """
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lead_in = start - dt.timedelta(days=6)
    rows = base_departures(star, lead_in, end, rules, with_days=False)
    per_key = rows.groupBy("DateKey").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if("is_on_time").alias("on_time")
    )
    days = star.dates.where(
        (F.col("CalendarDate") >= F.lit(lead_in)) & (F.col("CalendarDate") < F.lit(end))
    ).select("DateKey", "CalendarDate")
    daily = join_dimension(per_key, days, "DateKey", "right").select(
        "CalendarDate",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("on_time", F.lit(0)).cast("long").alias("on_time"),
    )
    week = Window.orderBy(F.unix_date("CalendarDate")).rangeBetween(-6, 0)
    return (
        daily.withColumns(
            {
                "daily_rate": ratio("on_time", "departures"),
                "rate_7d": ratio(F.sum("on_time").over(week), F.sum("departures").over(week)),
            }
        )
        .where(F.col("CalendarDate") >= F.lit(start))
        .orderBy("CalendarDate")
    )


def variance_histogram_by_route(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, low: int = -10, high: int = 30
) -> DataFrame:
    """Departures per route number and one-minute variance bin; the end bins are open."""
    rows = month_departures(star, month, rules, with_days=False)
    binned = rows.withColumn(
        "bin_minute", F.greatest(F.lit(low), F.least(F.lit(high), F.floor(F.col(V) / 60))).cast("int")
    )
    per_key = binned.groupBy("RouteKey", "bin_minute").agg(F.count(F.lit(1)).alias("n"))
    return by_route(star, per_key, ["bin_minute"], rules.unmatched, ["n"]).select(
        "RouteFareboxID", "bin_minute", "n"
    )


def exact_variance_quantiles_by_route(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Exact median, 90th and 99th percentile of variance per route number."""
    rows = month_departures(star, month, rules, with_days=False)
    per_value = rows.groupBy("RouteKey", V).agg(F.count(F.lit(1)).alias("n"))
    per_route_value = by_route(star, per_value, [V], rules.unmatched, ["n"])
    return rank_quantiles(per_route_value, ["RouteFareboxID"], V, "n", {"p50": 50, "p90": 90, "p99": 99})


def timepoint_hotspots(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, top: int = 20
) -> DataFrame:
    """The timepoint locations with the most late departures; ties to the smaller location text."""
    rows = month_departures(star, month, rules, with_days=False).where(F.col("TimepointGeom").isNotNull())
    per_place = rows.groupBy("TimepointGeom").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if("is_late").alias("late")
    )
    ranked = per_place.orderBy(F.desc("late"), F.asc("TimepointGeom")).limit(top)
    order = Window.orderBy(F.desc("late"), F.asc("TimepointGeom"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("pos"),
        "TimepointGeom",
        "departures",
        "late",
        ratio("late", "departures").alias("late_rate"),
    )


def deadhead_share_by_route(star: Star, month: Month = "2023-11") -> DataFrame:
    """Recorded rows per route number split into deadhead, unknown and in service."""
    start, end = month_bounds(month)
    rows = facts_in_days(star, start, end, with_days=False)
    per_key = rows.groupBy("RouteKey", "PatternKey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(V).isNull()).alias("null_v"),
    )
    patterns = star.patterns.select("PatternKey", "DeadheadInd")
    joined = join_dimension(per_key, patterns, "PatternKey", "left")
    deadhead = F.col("DeadheadInd") == 1
    unknown = F.col("DeadheadInd").isNull()
    service = ~deadhead & ~unknown
    split = joined.select(
        "RouteKey",
        "rows",
        F.when(deadhead, F.col("rows")).otherwise(0).alias("deadhead"),
        F.when(unknown, F.col("rows")).otherwise(0).alias("unknown"),
        F.when(service, F.col("rows")).otherwise(0).alias("in_service"),
        F.when(service, F.col("null_v")).otherwise(0).alias("unmeasured"),
    )
    cols = ["rows", "deadhead", "unknown", "in_service", "unmeasured"]
    return by_route(star, split, [], "keep", cols).select("RouteFareboxID", *cols)


def extreme_variance_outliers(
    star: Star, month: Month = "2023-11", rules: Rules = DEFAULT_RULES, limit_secs: int = 3600
) -> DataFrame:
    """Base departures that ran an hour or more early or late."""
    rows = month_departures(star, month, rules, with_days=False).where(F.abs(F.col(V)) >= limit_secs)
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    rows = join_dimension(rows, routes, "RouteKey", "left")
    return rows.select("DepartureId", "TripKey", "RouteFareboxID", V, "ScheduledDepartTime")
