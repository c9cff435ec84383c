"""Data-quality audits of the star: keys, duplicates, load timing and identity.

They read raw fact rows, before any service or measurement filter, and
reduce them with partial aggregates before any dimension is attached.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.periods import add_months, month_bounds
from punctuality.functions.places import DECIMAL, is_point, lon_lat, metres_between
from punctuality.operators.base import base_departures, days_in
from punctuality.operators.counts import ratio, regroup
from punctuality.operators.identity import by_route
from punctuality.operators.joins import join_dimension
from punctuality.operators.versions import latest_versions
from punctuality.plans.coverage import rows_per_day_key
from punctuality.sources.star import Star

V = "DepartTimeVarianceSecs"
KEY_DIMENSIONS = ("DateKey", "PatternKey", "RouteKey", "UserKey")


def report_periods(star: Star) -> DataFrame:
    """For each calendar day as a run date: the report month, the month before,
    and the ranges the two day-offset rules would pick.

    Calendar rule: the report month is the month before the run date's month.
    Offset rule A takes the months containing the run date minus 60, 30 and 0
    days; rule B minus 60, 59 and 31. A range whose end is not after its
    start is empty.
    """
    as_of = F.col("CalendarDate")
    this_month = F.trunc(as_of, "month")

    def floor_back(days: int) -> Column:
        return F.trunc(F.date_sub(as_of, days), "month")

    return star.dates.select(
        as_of.alias("as_of"),
        F.add_months(this_month, -1).alias("report_start"),
        this_month.alias("report_end"),
        F.add_months(this_month, -2).alias("earlier_start"),
        floor_back(60).alias("a_earlier"),
        floor_back(30).alias("a_start"),
        floor_back(0).alias("a_end"),
        floor_back(60).alias("b_earlier"),
        floor_back(59).alias("b_start"),
        floor_back(31).alias("b_end"),
    )


def star_integrity_report(star: Star) -> DataFrame:
    """Per month and key column: rows, null keys and keys naming no dimension row.

    One scan: each fact row is unpivoted into its four keys and counted per
    (day key, key column, key value); the dimension keys are then attached as
    one small tagged table.
    """
    melted = star.fact.select(
        "DateKey",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key")) for k in KEY_DIMENSIONS])
        ).alias("k"),
    )
    per_key = melted.groupBy("DateKey", "k.key_column", "k.key").agg(F.count(F.lit(1)).alias("n"))
    dims = {"DateKey": star.dates, "PatternKey": star.patterns, "RouteKey": star.routes, "UserKey": star.users}
    known = None
    for name, dim in dims.items():
        part = dim.select(F.lit(name).alias("key_column"), F.col(name).alias("key")).distinct()
        known = part if known is None else known.unionByName(part)
    known = known.withColumn("known", F.lit(True))
    tagged = join_dimension(per_key, known, ["key_column", "key"], "left")
    months = star.dates.select("DateKey", F.trunc("CalendarDate", "month").alias("month"))
    tagged = join_dimension(tagged, months, "DateKey", "left")
    return tagged.groupBy("month", "key_column").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(
            F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)
        ).cast("long").alias("unmatched_keys"),
    )


def duplicate_departure_audit(star: Star) -> DataFrame:
    """Departures on more than one fact row: copies versus revised measurements.

    Rows are first reduced per version (DepartureId, LoadedAt), which folds
    copies inside each task, then per departure.
    """
    per_version = star.fact.groupBy("DepartureId", "LoadedAt").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(V).alias("v_min"),
        F.max(V).alias("v_max"),
        F.count_if(F.col(V).isNull()).alias("v_nulls"),
    )
    per_departure = per_version.groupBy("DepartureId").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("LoadedAt").alias("first_loaded"),
        F.max("LoadedAt").alias("last_loaded"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.sum("v_nulls").alias("v_nulls"),
    )
    changed = (F.col("v_min") != F.col("v_max")) | (
        (F.col("v_nulls") > 0) & (F.col("v_nulls") < F.col("rows"))
    )
    return per_departure.where(F.col("rows") > 1).select(
        "DepartureId",
        "rows",
        "versions",
        (F.col("rows") - F.col("versions")).alias("exact_repeats"),
        "first_loaded",
        "last_loaded",
        F.coalesce(changed, F.lit(False)).alias("variance_changed"),
    )


def due_time(period: Column, due_day: int) -> Column:
    """Midnight starting day ``due_day`` of the month after ``period``."""
    return F.date_add(F.add_months(period, 1), due_day - 1).cast("timestamp_ntz")


def late_load_audit(star: Star, due_day: int = 5) -> DataFrame:
    """Per service month: rows, rows loaded after the month's report was due, and the
    longest delay in days between service and load."""
    days = star.dates.select("DateKey", "CalendarDate", F.trunc("CalendarDate", "month").alias("month"))
    rows = join_dimension(star.fact.select("DateKey", "LoadedAt"), days, "DateKey", "inner")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("LoadedAt") >= due_time(F.col("month"), due_day)).alias("late_rows"),
        F.max(F.datediff(F.to_date("LoadedAt"), F.col("CalendarDate"))).cast("int").alias("max_days_after_service"),
    )


def route_otp_restatement(
    star: Star, month: str | dt.date = "2023-11", due_day: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Route on-time rates as known at the report's due time beside the rates now.

    The early columns are null for a route that had no rows by then.
    """
    start, end = month_bounds(month)
    due = dt.datetime.combine(add_months(start, 1) + dt.timedelta(days=due_day - 1), dt.time())
    rows = base_departures(star, start, end, rules, with_days=False)
    early = F.col("LoadedAt") < F.lit(due.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    per_key = rows.groupBy("RouteKey").agg(
        F.count(F.lit(1)).alias("departures_all"),
        F.count_if("is_on_time").alias("on_time_all"),
        F.count_if(early).alias("departures_due"),
        F.count_if(early & F.col("is_on_time")).alias("on_time_due"),
    )
    cols = ["departures_all", "on_time_all", "departures_due", "on_time_due"]
    per_route = by_route(star, per_key, [], rules.unmatched, cols)
    return per_route.select(
        "RouteFareboxID",
        F.nullif("departures_due", F.lit(0)).alias("departures_due"),
        ratio("on_time_due", "departures_due").alias("otp_due"),
        "departures_all",
        ratio("on_time_all", "departures_all").alias("otp_all"),
        (ratio("on_time_all", "departures_all") - ratio("on_time_due", "departures_due")).alias("delta"),
    )


def trimmed_badge(col: str = "LogonID") -> Column:
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def operator_identity_conflicts(star: Star) -> DataFrame:
    """Operator records of ambiguous identity: one badge on several records, or one
    label on several badges. Badges are compared with surrounding blanks removed."""
    users = star.users.select("UserKey", "UserReportLabel", trimmed_badge().alias("badge")).where(
        F.col("badge").isNotNull()
    )
    by_badge = users.groupBy("badge").agg(
        F.countDistinct("UserKey").alias("n"), F.sort_array(F.collect_set("UserKey")).alias("user_keys")
    )
    by_label = users.where(F.col("UserReportLabel").isNotNull()).groupBy("UserReportLabel").agg(
        F.countDistinct("badge").alias("n"), F.sort_array(F.collect_set("UserKey")).alias("user_keys")
    )
    return by_badge.where("n >= 2").select(
        F.lit("badge_many_records").alias("kind"), F.col("badge").alias("value"), "user_keys"
    ).unionByName(
        by_label.where("n >= 2").select(
            F.lit("label_many_badges").alias("kind"), F.col("UserReportLabel").alias("value"), "user_keys"
        )
    )


def operator_double_logon(star: Star) -> DataFrame:
    """Pairs of trips that are credited to one badge at overlapping times.

    A trip spans its first to its last scheduled departure. Spans are filed
    under every clock hour they touch, and a pair is looked for only in the
    hour in which its overlap begins, so trips of other hours never meet.
    """
    per_key = star.fact.groupBy("UserKey", "TripKey").agg(
        F.min("ScheduledDepartTime").alias("first_at"), F.max("ScheduledDepartTime").alias("last_at")
    )
    users = star.users.select("UserKey", trimmed_badge().alias("logon")).where(F.col("logon") != "")
    spans = join_dimension(per_key, users, "UserKey", "inner").groupBy("logon", "TripKey")
    spans = spans.agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).where("first_at < last_at")

    def clock_hour(at: str) -> Column:
        return F.unix_date(F.to_date(at)) * 24 + F.hour(at)

    filed = spans.withColumn("hour", F.explode(F.sequence(clock_hour("first_at"), clock_hour("last_at"))))
    one, other = filed.alias("one"), filed.alias("other")
    begin = F.greatest("one.first_at", "other.first_at")
    end = F.least("one.last_at", "other.last_at")
    return (
        one.join(other, (F.col("one.logon") == F.col("other.logon")) & (F.col("one.hour") == F.col("other.hour")) & (F.col("one.TripKey") < F.col("other.TripKey")))
        .select(
            F.col("one.logon").alias("logon"),
            F.col("one.TripKey").alias("trip_1"),
            F.col("other.TripKey").alias("trip_2"),
            begin.alias("overlap_start"),
            end.alias("overlap_end"),
            F.col("one.hour").alias("hour"),
        )
        .where((F.col("overlap_start") < F.col("overlap_end")) & (F.col("hour") == clock_hour("overlap_start")))
        .drop("hour")
    )


def timepoint_location_check(star: Star) -> DataFrame:
    """How far each timepoint's stated location lies from the mean of the recorded vehicle positions.

    Every departure counts once, at its latest version. Its positions are
    added up before the shuffle, which so moves no coordinate lists. Pieces of
    a list that aren't two decimal numbers are ignored.
    """
    pieces = F.filter(F.split("CoordinateList", ","), lambda p: p.rlike(rf"^\s*{DECIMAL}\s+{DECIMAL}\s*$"))
    pairs = F.transform(pieces, lambda p: F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+"))

    def total(i: int) -> Column:
        return F.aggregate("pairs", F.lit(0.0), lambda sum_, pair: sum_ + pair[i].cast("double"))

    read = star.fact.select("DepartureId", "LoadedAt", "TimepointGeom", pairs.alias("pairs")).select(
        "DepartureId", "LoadedAt", "TimepointGeom", F.size("pairs").alias("n"), total(0).alias("lon"), total(1).alias("lat")
    )
    latest = latest_versions(read, ["DepartureId"]).where((F.col("n") > 0) & is_point("TimepointGeom"))
    means = latest.groupBy("TimepointGeom").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("n").alias("positions"),
        (F.sum("lon") / F.sum("n")).alias("mean_lon"),
        (F.sum("lat") / F.sum("n")).alias("mean_lat"),
    )
    mean = F.col("mean_lon"), F.col("mean_lat")
    return means.withColumn("offset_m", metres_between(lon_lat("TimepointGeom"), mean))


def route_key_versions(star: Star) -> DataFrame:
    """Routes with several route records and each record's fact rows per month."""
    numbers = (
        star.routes.where(F.col("RouteFareboxID").isNotNull())
        .groupBy("RouteFareboxID")
        .agg(F.count(F.lit(1)).alias("records"))
        .where("records >= 2")
    )
    records = star.routes.select("RouteKey", "RouteFareboxID").join(numbers, "RouteFareboxID", "left_semi")
    per_key = star.fact.groupBy("DateKey", "RouteKey").agg(F.count(F.lit(1)).alias("rows"))
    per_key = join_dimension(per_key, records, "RouteKey", "inner")
    months = star.dates.select("DateKey", F.trunc("CalendarDate", "month").alias("month"))
    per_key = join_dimension(per_key, months, "DateKey", "inner")
    return regroup(per_key, ["RouteFareboxID", "RouteKey", "month"], ["rows"])


def pattern_route_mismatch(star: Star) -> DataFrame:
    """Fact rows whose route differs from their pattern's route, per route pair."""
    per_key = star.fact.where(F.col("RouteKey").isNotNull()).groupBy("PatternKey", "RouteKey").agg(
        F.count(F.lit(1)).alias("rows")
    )
    patterns = star.patterns.select("PatternKey", F.col("RouteKey").alias("pattern_route_key"))
    joined = join_dimension(per_key, patterns, "PatternKey", "inner")
    return (
        joined.where(F.col("RouteKey") != F.col("pattern_route_key"))
        .groupBy(F.col("RouteKey").alias("fact_route_key"), "pattern_route_key")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def observed_time_consistency(star: Star) -> DataFrame:
    """Fact rows whose observed departure is a second or more away from the
    scheduled time plus the variance; ``gap_secs`` is truncated toward zero."""
    f = star.fact.where(F.col(V).isNotNull() & F.col("ObservedDepartTime").isNotNull())
    expected = F.timestamp_add("SECOND", F.col(V), F.col("ScheduledDepartTime"))
    gap = F.timestamp_diff("MICROSECOND", expected, F.col("ObservedDepartTime"))
    return (
        f.withColumn("_gap", gap)
        .where(F.abs("_gap") >= 1_000_000)
        .select("DepartureId", "LoadedAt", V, F.expr("_gap div 1000000").cast("long").alias("gap_secs"))
    )


def daily_volume_anomalies(
    star: Star, start: str | dt.date = "2023-07-01", end: str | dt.date = "2024-01-01", factor: float = 0.5
) -> DataFrame:
    """Service days with fewer than ``factor`` times the median rows of days of the
    same month and service type."""
    start, end = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    days = days_in(star, start, end).select(
        "DateKey", "CalendarDate", "ServiceType", F.trunc("CalendarDate", "month").alias("month")
    )
    counts = rows_per_day_key(star, start, end)
    daily = join_dimension(counts, days, "DateKey", "right").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    reference = daily.groupBy("month", "ServiceType").agg(F.median("n").alias("reference"))
    return (
        daily.join(reference, ["month", "ServiceType"])
        .where(F.col("n") < F.lit(factor) * F.col("reference"))
        .select("CalendarDate", "ServiceType", "n", "reference")
    )
