"""Streaming counters of departure classes.

Running totals (per service day and route, month-to-date per operator, per
route and hour) use Spark's own streaming aggregation in update mode, written
as a log of per-batch updates. Which rows count depends on their own columns
alone, never on the order in which files arrive, so no watermark is set. State
holds one row per key; keys grow with the calendar, not with the departures.

Late-running alerts are taken from the counts per route and hour: each one is
emitted once, when its hour has closed.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import VARIANCE, class_flags
from punctuality.operators.counts import class_count_aggs, regroup, with_otp
from punctuality.operators.joins import join_dimension
from punctuality.sources.star import Star
from punctuality.sources.stored import read_stored
from punctuality.streaming.sinks import read_current, start_batches, update_log_writer
from punctuality.streaming.sources import stream_base_departures, with_operator, with_route

COUNT_FIELDS = ("departures", "on_time", "early", "late")
DAY_ROUTE_KEYS = ["CalendarDate", "RouteFareboxID"]
MONTH_GROUP_KEYS = ["month", "UserReportLabel", "LogonID"]
DAY_GROUP_KEYS = ["CalendarDate", "UserReportLabel", "LogonID"]
ROUTE_HOUR_KEYS = ["RouteFareboxID", "window_start"]
ALERT_SCHEMA = "RouteFareboxID int, window_start timestamp_ntz, departures long, late long, late_rate double"


def daily_route_counts(
    star: Star, stream: DataFrame, accept_days: int = 7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per service day and route number: class counts of rows loaded within
    ``accept_days`` days after the service day (before the midnight ending it)."""
    rows = with_route(star, stream_base_departures(star, stream, rules))
    close = F.date_add("CalendarDate", accept_days + 1).cast("timestamp_ntz")
    return rows.where(F.col("LoadedAt") < close).groupBy(*DAY_ROUTE_KEYS).agg(*class_count_aggs())


def read_daily_route_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts per service day and route from the update log."""
    return read_current(spark, table_dir, DAY_ROUTE_KEYS).select(*DAY_ROUTE_KEYS, *COUNT_FIELDS)


def operator_month_counts(star: Star, stream: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month-to-date class counts per operator group, updated as rows arrive."""
    rows = with_operator(star, stream_base_departures(star, stream, rules))
    return rows.withColumnRenamed("period", "month").groupBy(*MONTH_GROUP_KEYS).agg(*class_count_aggs())


def operator_day_counts(star: Star, stream: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Class counts per service day and operator group, of which any part of a month can be added up."""
    rows = with_operator(star, stream_base_departures(star, stream, rules))
    return rows.groupBy(*DAY_GROUP_KEYS).agg(*class_count_aggs())


def read_month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current month-to-date counts per operator group from the update log."""
    return read_current(spark, table_dir, MONTH_GROUP_KEYS).select(*MONTH_GROUP_KEYS, *COUNT_FIELDS)


def read_club_projection(
    spark: SparkSession, table_dir: str, through: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Who is on track for the club, from the month's counts up to the day ``through``.

    The table holds :func:`operator_day_counts`, so it serves any day, earlier or later.
    Departures are carried on evenly to the month's end; the on-time rate is
    taken to hold.
    """
    days = calendar.monthrange(through.year, through.month)[1]
    enough = F.col("projected_departures") >= rules.min_departures
    good = F.col("otp") >= rules.min_rate if rules.rate_inclusive else F.col("otp") > rules.min_rate
    month = F.lit(through.replace(day=1))
    so_far = read_current(spark, table_dir, DAY_GROUP_KEYS).where(F.col("CalendarDate").between(month, F.lit(through)))
    counts = with_otp(regroup(so_far.withColumn("month", month), MONTH_GROUP_KEYS, ["departures", "on_time"]))
    counts = counts.withColumn("projected_departures", F.col("departures") * days / through.day)
    return counts.withColumn("projected_otp", F.col("otp")).withColumn("on_track", enough & good)


def _closing(close_after: str) -> Column:
    return F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {close_after}")


def route_hour_counts(
    star: Star, stream: DataFrame, close_after: str = "2 days", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per route number and scheduled clock hour: class counts of rows loaded before the
    hour's end plus ``close_after``, and ``last_loaded``, the newest load among them.

    The deadhead filter applies but, unlike the reports, no calendar-day filter.
    """
    patterns = star.patterns.where(F.col("DeadheadInd") == 0).select("PatternKey")
    rows = join_dimension(stream.where(F.col(VARIANCE).isNotNull()), patterns, "PatternKey", "left_semi")
    at = F.col("ScheduledDepartTime")
    # Built from its parts, since date_trunc would pass through the session's time zone.
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    rows = with_route(star, rows.withColumns(class_flags(rules)).withColumn("window_start", hour))
    rows = rows.where(F.col("LoadedAt") < _closing(close_after))
    return rows.groupBy(*ROUTE_HOUR_KEYS).agg(*class_count_aggs(), F.max("LoadedAt").alias("last_loaded"))


def late_alerts(counts: DataFrame, min_departures: int = 20, min_late_rate: float = 0.3) -> DataFrame:
    """Route-hours with at least ``min_departures`` departures of which at least
    ``min_late_rate`` ran late."""
    rate = F.col("late") / F.col("departures")
    return counts.where((F.col("departures") >= min_departures) & (rate >= min_late_rate)).select(
        *ROUTE_HOUR_KEYS, "departures", "late", rate.alias("late_rate")
    )


def start_late_alerts(
    star: Star,
    stream: DataFrame,
    root: str,
    close_after: str = "2 days",
    min_departures: int = 20,
    min_late_rate: float = 0.3,
    rules: Rules = DEFAULT_RULES,
    compact_every: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start counting route-hours into ``<root>/table`` and emitting alerts to ``<root>/emitted``.

    An hour has closed once a counted row was loaded ``close_after`` its end or
    later. Its alert is then emitted once, with the counts of that moment. Rows
    that were loaded in time but delivered later still reach the counts, which
    :func:`read_late_alerts` reads.
    """
    update = update_log_writer(f"{root}/table", ROUTE_HOUR_KEYS, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        update(batch, batch_id)
        spark = batch.sparkSession
        counts = read_current(spark, f"{root}/table", ROUTE_HOUR_KEYS)
        clock = counts.agg(F.max("last_loaded")).first()[0]
        closed = late_alerts(counts.where(_closing(close_after) <= F.lit(clock)), min_departures, min_late_rate)
        earlier = read_stored(spark, f"{root}/emitted", f"{ALERT_SCHEMA}, batch_id long")
        earlier = earlier.where(F.col("batch_id") < batch_id).select(*ROUTE_HOUR_KEYS)
        same = [closed[c].eqNullSafe(earlier[c]) for c in ROUTE_HOUR_KEYS]
        fresh = closed.join(earlier, same, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{root}/emitted/batch_id={batch_id}")

    counts = route_hour_counts(star, stream, close_after, rules)
    return start_batches(counts, write, f"{root}/checkpoint", "update", **trigger)


def read_late_alerts(
    spark: SparkSession, root: str, min_departures: int = 20, min_late_rate: float = 0.3
) -> DataFrame:
    """The alerts by all rows delivered so far, hours that have not closed yet included."""
    return late_alerts(read_current(spark, f"{root}/table", ROUTE_HOUR_KEYS), min_departures, min_late_rate)


def read_emitted_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they were emitted, one for each closed hour."""
    return read_stored(spark, f"{root}/emitted", ALERT_SCHEMA)
