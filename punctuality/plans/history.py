"""Reports over the whole fact history, one row per month and group.

Base departures of every ``dim_date`` day are counted per service month
(``period``, the month's first day) and surrogate key, then attached to
their dimensions. Windows over months run on those aggregated rows, whose
number per group is bounded by the months of history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.periods import month_bounds
from punctuality.operators.base import base_departures, facts_in_days, in_service
from punctuality.operators.counts import COUNTS, counts_by, ratio, resum_aggs, with_otp, with_rates
from punctuality.operators.identity import OPERATOR, by_operator, by_route
from punctuality.operators.joins import join_dimension
from punctuality.plans.monthly import meets_club
from punctuality.sources.star import Star
from punctuality.sources.stored import read_stored

GROUP = list(OPERATOR)


def all_departures(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Base departures of every ``dim_date`` day, with their service month."""
    return base_departures(star, None, None, rules, with_days=True)


def operator_months(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts and on-time rate per month and operator group."""
    per_key = counts_by(all_departures(star, rules), ["period", "UserKey"])
    return with_otp(by_operator(star, per_key, ["period"], rules.unmatched))


def route_months(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts per month and route number."""
    per_key = counts_by(all_departures(star, rules), ["period", "RouteKey"])
    return by_route(star, per_key, ["period"], rules.unmatched)


def route_otp_by_month(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month: counts and shares per route number, plus a pooled total row."""
    routes = route_months(star, rules)
    totals = routes.groupBy("period").agg(*resum_aggs()).select(
        "period", F.lit(None).cast("int").alias("RouteFareboxID"), F.lit(True).alias("is_total"), *COUNTS
    )
    rows = routes.select("period", "RouteFareboxID", F.lit(False).alias("is_total"), *COUNTS)
    return with_rates(rows.unionByName(totals))


def system_otp_by_month(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """System counts and on-time rate per month."""
    per_month = counts_by(all_departures(star, rules).select("period", "is_on_time", "is_early", "is_late"), ["period"])
    return with_rates(per_month, {"on_time_rate": "on_time"}).orderBy("period")


def club_history(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Club status of every operator group in every month with base departures."""
    return operator_months(star, rules).select(
        "period", *GROUP, "departures", "on_time", "otp", meets_club(rules).alias("in_club")
    )


def month_index(col: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1


def club_membership_streaks(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Maximal runs of consecutive calendar months an operator group spent in the club."""
    members = club_history(star, rules).where("in_club").select(*GROUP, "period")
    order = Window.partitionBy(*GROUP).orderBy("period")
    islands = members.withColumn(
        "island", month_index("period") - F.row_number().over(order)
    )
    return islands.groupBy(*GROUP, "island").agg(
        F.min("period").alias("first_month"),
        F.max("period").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).drop("island")


def club_changes(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Groups that joined or left the club against the previous calendar month.

    Only months with base departures are reported; a group absent from a
    month is not in its club, so the first month with data only has joins.
    """
    # Each group's month tells of that month and, as "before", of the next one.
    of, no = F.col("in_club"), F.lit(False)
    here = F.struct("period", of.alias("now"), no.alias("before"), F.lit(True).alias("counted"))
    later = F.struct(F.add_months("period", 1).alias("period"), no.alias("now"), of.alias("before"), no.alias("counted"))
    told = club_history(star, rules).select(*GROUP, F.explode(F.array(here, later)).alias("m")).select(*GROUP, "m.*")
    flags = told.groupBy("period", *GROUP).agg(*[F.bool_or(c).alias(c) for c in ("now", "before", "counted")])
    flags = flags.withColumn("has_data", F.bool_or("counted").over(Window.partitionBy("period")))
    change = F.when(F.col("now"), F.lit("joined")).otherwise(F.lit("left"))
    return flags.where("has_data AND now != before").select("period", *GROUP, change.alias("change"))


def operator_rank_in_month(
    star: Star, rules: Rules = DEFAULT_RULES, min_departures: int | None = None
) -> DataFrame:
    """Rank of eligible operator groups by on-time rate within each month; ties share a rank."""
    floor = rules.min_departures if min_departures is None else min_departures
    eligible = operator_months(star, rules).where(F.col("departures") >= floor)
    order = Window.partitionBy("period").orderBy(F.desc("otp"))
    return eligible.select(
        "period", *GROUP, "departures", "otp", F.rank().over(order).cast("int").alias("rnk")
    )


def worst_routes_top_k(
    star: Star, k: int = 5, min_departures: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per month, the ``k`` numbered routes with the highest late share.

    Routes below ``min_departures`` and the null route are left out; ties go
    to the smaller route number.
    """
    routes = route_months(star, rules).where(
        F.col("RouteFareboxID").isNotNull() & (F.col("departures") >= min_departures)
    )
    routes = routes.withColumn("late_rate", ratio("late", "departures"))
    order = Window.partitionBy("period").orderBy(F.desc("late_rate"), F.asc("RouteFareboxID"))
    return (
        routes.withColumn("pos", F.row_number().over(order).cast("int"))
        .where(F.col("pos") <= k)
        .select("period", "pos", "RouteFareboxID", "departures", "late_rate")
    )


def operator_monthly_trend(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each group's monthly on-time rate beside its rate in the calendar month before."""
    months = operator_months(star, rules).select("period", *GROUP, "departures", "otp")
    order = Window.partitionBy(*GROUP).orderBy("period")
    adjacent = F.lag("period").over(order) == F.add_months("period", -1)
    months = months.withColumn("prev_otp", F.when(adjacent, F.lag("otp").over(order)))
    return months.withColumn("change", F.col("otp") - F.col("prev_otp"))


def depot_otp_by_month(star: Star, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts and on-time rate per month and operator home garage."""
    per_key = counts_by(all_departures(star, rules), ["period", "UserKey"])
    users = star.users.select("UserKey", "DepotName")
    joined = join_dimension(per_key, users, "UserKey", "left")
    per_depot = joined.groupBy("period", "DepotName").agg(*resum_aggs())
    return with_rates(per_depot, {"on_time_rate": "on_time"})


def backfill_months(
    star: Star, months: Iterable[str] | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Operator counts per service month, for all months or only the given ones; a repeated month counts once."""
    if months is None:
        rows = all_departures(star, rules)
    else:
        parts = [base_departures(star, *month_bounds(m), rules) for m in dict.fromkeys(months)]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
    per_key = counts_by(rows, ["period", "UserKey"])
    return with_otp(by_operator(star, per_key, ["period"], rules.unmatched)).select(
        "period", *GROUP, *COUNTS, "otp"
    )


def write_backfill(
    star: Star, out_dir: str, months: Iterable[str] | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write operator counts one folder per month and return the whole table.

    Without ``months`` the table is replaced. Otherwise each month given is
    replaced, also when it has no departures any more, and the others stay.
    """
    if months is None:
        table = backfill_months(star, None, rules)
        writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("period").parquet(out_dir)
    else:
        for first in dict.fromkeys(month_bounds(m)[0] for m in months):
            table = backfill_months(star, [first], rules)
            table.drop("period").write.mode("overwrite").parquet(f"{out_dir}/period={first}")
    schema = f"period date, UserReportLabel string, LogonID string, {', '.join(f'{c} long' for c in COUNTS)}, otp double"
    return read_stored(star.spark, out_dir, schema).select("period", *GROUP, *COUNTS, "otp")


def approx_variance_quantiles_by_route(
    star: Star, rules: Rules = DEFAULT_RULES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of variance per month and route.

    Each task folds its rows into a quantile sketch before the shuffle, so a
    hot route costs one sketch per task; the rank error is at most
    ``n / accuracy``.
    """
    rows = all_departures(star, rules)
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    rows = join_dimension(rows, routes, "RouteKey", "left")
    q = F.percentile_approx("DepartTimeVarianceSecs", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(F.col("period").alias("month"), "RouteFareboxID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "month",
            "RouteFareboxID",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_distinct_operators_by_route(
    star: Star, rules: Rules = DEFAULT_RULES, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct badges per month and route number.

    The rows are first reduced to distinct (month, route key, operator key)
    triples, then estimated with a HyperLogLog++ sketch per group.
    """
    triples = all_departures(star, rules).select("period", "RouteKey", "UserKey").distinct()
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    users = star.users.select("UserKey", "LogonID")
    triples = join_dimension(triples, routes, "RouteKey", "left")
    triples = join_dimension(triples, users, "UserKey", "left")
    return triples.groupBy(F.col("period").alias("month"), "RouteFareboxID").agg(
        F.approx_count_distinct("LogonID", rsd).alias("operators")
    )


def missing_measurement_rate(star: Star) -> DataFrame:
    """Share of in-service departures without a measured variance, per month and route."""
    rows = in_service(star, facts_in_days(star, None, None, with_days=True))
    per_key = rows.groupBy("period", "RouteKey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("DepartTimeVarianceSecs").isNull()).alias("unmeasured"),
    )
    per_route = by_route(star, per_key, ["period"], "keep", ["rows", "unmeasured"])
    return per_route.select(
        F.col("period").alias("month"),
        "RouteFareboxID",
        "rows",
        "unmeasured",
        ratio("unmeasured", "rows").alias("unmeasured_rate"),
    )
