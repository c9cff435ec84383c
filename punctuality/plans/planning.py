"""What schedule planners ask: why the on-time rate moved, what a service change
did, which times to shift and which layovers are too short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE
from punctuality.functions.periods import add_months, month_bounds
from punctuality.operators.base import base_departures
from punctuality.operators.counts import counts_by, ratio
from punctuality.operators.identity import by_route
from punctuality.operators.joins import join_dimension
from punctuality.operators.versions import latest_versions
from punctuality.plans.audits import trimmed_badge
from punctuality.sources.star import Star


def _sum_where(condition: F.Column, count: str) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0)).cast("long")


def otp_change_decomposition(
    star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each route's part in the change of the system on-time rate against the month before.

    ``rate_effect`` is the part through the route's own rate and ``mix_effect``
    the part through its share of departures; over all routes they add up to
    the change. A route without departures in one month counts there with its
    rate of the other. No rows if either month has no departures.
    """
    start, end = month_bounds(month)
    rows = base_departures(star, add_months(start, -1), end, rules)
    per_month = by_route(star, counts_by(rows, ["period", "RouteKey"]), ["period"])
    now = F.col("period") == F.lit(start)
    routes = per_month.groupBy("RouteFareboxID").agg(
        _sum_where(~now, "departures").alias("departures_prev"),
        _sum_where(now, "departures").alias("departures"),
        _sum_where(~now, "on_time").alias("on_time_prev"),
        _sum_where(now, "on_time").alias("on_time"),
    )
    # One row for each route number, so one window over all of them stays small.
    system = Window.partitionBy(F.lit(0))
    counts = ["departures_prev", "departures", "on_time_prev", "on_time"]
    routes = routes.withColumns({f"all_{c}": F.sum(c).over(system) for c in counts})
    routes = routes.where((F.col("all_departures_prev") > 0) & (F.col("all_departures") > 0))
    otp_prev, otp = ratio("on_time_prev", "departures_prev"), ratio("on_time", "departures")
    was, is_now = F.coalesce(otp_prev, otp), F.coalesce(otp, otp_prev)
    share_prev, share = ratio("departures_prev", "all_departures_prev"), ratio("departures", "all_departures")
    system_rates = ratio("all_on_time_prev", "all_departures_prev") + ratio("all_on_time", "all_departures")
    return routes.select(
        "RouteFareboxID",
        "departures_prev",
        "departures",
        otp_prev.alias("otp_prev"),
        otp.alias("otp"),
        ((share + share_prev) * (is_now - was) / 2).alias("rate_effect"),
        ((share - share_prev) * (is_now + was - system_rates) / 2).alias("mix_effect"),
    )


def service_change_impact(star: Star, days: int = 56, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """On-time rate of each changed route before and after its latest change, net of the unchanged routes.

    A route has changed if its records begin on several days. ``others_change``
    is how the pooled rate of all unchanged routes moved over the same ``days``
    days before and after.
    """
    numbered = star.routes.where(F.col("RouteFareboxID").isNotNull()).groupBy("RouteFareboxID")
    starts = numbered.agg(F.countDistinct("EffectiveFrom").alias("starts"), F.max("EffectiveFrom").alias("change_date"))
    changed = starts.where("starts > 1").select("RouteFareboxID", "change_date")
    # Only the days around changes are read.
    first, last = changed.agg(F.min("change_date"), F.max("change_date")).first()
    width = dt.timedelta(days=days)
    rows = base_departures(star, first and first - width, last and last + width, rules)
    daily = by_route(star, counts_by(rows, ["CalendarDate", "RouteKey"]), ["CalendarDate"], "drop")
    daily = join_dimension(daily.where(F.col("RouteFareboxID").isNotNull()), changed, "RouteFareboxID", "left")
    # Unchanged routes are pooled under a null number.
    number = F.when(F.col("change_date").isNotNull(), F.col("RouteFareboxID")).alias("number")
    daily = daily.groupBy("CalendarDate", number).agg(F.sum("departures").alias("departures"), F.sum("on_time").alias("on_time"))

    around = F.sequence(F.date_sub("change_date", days), F.date_add("change_date", days - 1))
    windows = changed.select("change_date").distinct().withColumn("CalendarDate", F.explode(around))
    columns = ["change_date", "number", (F.col("CalendarDate") >= F.col("change_date")).alias("after"), "departures", "on_time"]
    counted = join_dimension(daily, windows, "CalendarDate", "inner").select(*columns)
    # A changed route without departures still has its row.
    none = changed.select("change_date", F.col("RouteFareboxID").alias("number"), F.lit(True), F.lit(0), F.lit(0))
    sides = counted.union(none).groupBy("change_date", "number").agg(
        _sum_where(~F.col("after"), "departures").alias("departures_before"),
        _sum_where(F.col("after"), "departures").alias("departures_after"),
        ratio(_sum_where(~F.col("after"), "on_time"), _sum_where(~F.col("after"), "departures")).alias("otp_before"),
        ratio(_sum_where(F.col("after"), "on_time"), _sum_where(F.col("after"), "departures")).alias("otp_after"),
    )
    moved = F.col("otp_after") - F.col("otp_before")
    others = F.max(F.when(F.col("number").isNull(), moved)).over(Window.partitionBy("change_date"))
    sides = sides.withColumn("others_change", others).withColumnRenamed("number", "RouteFareboxID")
    return sides.join(changed, ["RouteFareboxID", "change_date"], "left_semi").select(
        "RouteFareboxID",
        "change_date",
        "departures_before",
        "departures_after",
        "otp_before",
        "otp_after",
        "others_change",
        (moved - F.col("others_change")).alias("net_change"),
    )


def schedule_retiming_advice(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The shift in whole minutes that would have put most departures on time, per pattern, timepoint and hour.

    Every departure counts once, at its latest version. Of equally good shifts
    the smallest one is taken, and of two equally small ones the earlier. A
    departure votes for each shift that puts it on time, so the best one is
    found by counting, whatever its size.
    """
    columns = ["DepartureId", "DateKey", "PatternKey", "TimepointOrder", "ScheduledDepartTime", VARIANCE, "LoadedAt"]
    latest = latest_versions(star.fact.select(*columns), ["DepartureId"])
    rows = base_departures(star.with_fact(latest), None, None, rules, with_days=False)
    cell = ["PatternKey", "TimepointOrder", "hour"]
    # On time at shift s: early_secs < v - 60 s < late_secs.
    least = F.floor((F.col(VARIANCE) - rules.late_secs) / 60).cast("int") + 1
    most = F.ceil((F.col(VARIANCE) - rules.early_secs) / 60).cast("int") - 1
    alike = rows.groupBy(
        "PatternKey", "TimepointOrder", F.hour("ScheduledDepartTime").alias("hour"), least.alias("least"), most.alias("most")
    ).agg(F.count(F.lit(1)).alias("n"))
    votes = alike.withColumn("shift", F.explode(F.sequence("least", "most")))
    per_shift = votes.groupBy(*cell, "shift").agg(
        F.sum("n").alias("hits"), F.sum(F.when(F.col("shift") == F.col("least"), F.col("n")).otherwise(0)).alias("own")
    )
    best = F.max(F.struct("hits", (-F.abs("shift")).alias("near"), (-F.col("shift")).alias("earlier")))
    return (
        per_shift.groupBy(*cell)
        .agg(F.sum("own").alias("departures"), _sum_where(F.col("shift") == 0, "hits").alias("on_time"), best.alias("best"))
        .select(*cell, "departures", "on_time", (-F.col("best.earlier")).alias("shift_minutes"), F.col("best.hits").alias("on_time_shifted"))
    )


def delay_carryover_between_trips(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How late operators start the trip after one that ended late, per route number of the first trip.

    Trips of one badge and service day follow each other by scheduled start. A
    trip that starts before the one ahead of it ends forms no pair with it.
    """
    columns = ["TripKey", "TimepointOrder", "DateKey", "PatternKey", "RouteKey", "UserKey", "ScheduledDepartTime", VARIANCE]
    points = star.fact.select(*columns, F.struct("LoadedAt", "DepartureId").alias("version"))
    latest = latest_versions(points, ["TripKey", "TimepointOrder"], order="version")
    rows = base_departures(star.with_fact(latest), None, None, rules, with_days=False)
    at = F.struct("DateKey", "UserKey", "RouteKey", F.col("ScheduledDepartTime").alias("at"), F.col(VARIANCE).alias("v"))
    trips = rows.groupBy("TripKey").agg(F.min_by(at, "TimepointOrder").alias("start"), F.max_by(at, "TimepointOrder").alias("end"))
    trips = trips.select("TripKey", "start", "end", "start.DateKey", "start.UserKey", "start.RouteKey")
    users = star.users.select("UserKey", trimmed_badge().alias("badge")).where(F.col("badge") != "")
    trips = join_dimension(trips, users, "UserKey", "inner")
    trips = join_dimension(trips, star.routes.select("RouteKey", "RouteFareboxID"), "RouteKey", "left")

    following = F.lead("start").over(Window.partitionBy("badge", "DateKey").orderBy("start.at", "TripKey"))
    pairs = trips.select("RouteFareboxID", "end", following.alias("next")).where(F.col("next.at") >= F.col("end.at"))
    late = F.col("end.v") >= rules.late_secs
    layover = F.timestamp_diff("SECOND", F.col("end.at"), F.col("next.at"))
    return pairs.groupBy("RouteFareboxID").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(late).alias("late_in"),
        F.avg(F.when(late, layover)).alias("mean_layover"),
        F.avg(F.when(late, F.col("next.v"))).alias("mean_next_v"),
    )
