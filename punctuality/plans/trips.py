"""Trip-level views: completeness, delay along the trip, and reports that count
each departure at its latest version.

Month-scoped jobs first find the trips (or departures) that have a row in
the month, then pick latest versions among all rows of those trips only.
That keeps the result exact when a revision moved a row to another day,
while the fact rows of other trips are filtered out before the shuffle: where
the month's keys are too many to be broadcast, Spark tests each row against a Bloom
filter of them in the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.functions.classify import class_flags
from punctuality.functions.periods import month_bounds
from punctuality.operators.base import day_keys, in_service
from punctuality.operators.counts import COUNTS, counts_by, resum_aggs, with_rates
from punctuality.operators.identity import by_route
from punctuality.operators.joins import join_dimension
from punctuality.operators.versions import latest_versions
from punctuality.sources.star import Star

V = "DepartTimeVarianceSecs"


def trip_completeness(star: Star) -> DataFrame:
    """Trips whose recorded timepoints fall short of their pattern's timepoint count.

    Trips with rows of several patterns, or a row without a pattern, are left out.
    """
    per_point = star.fact.groupBy("TripKey", "TimepointOrder").agg(
        F.min("PatternKey").alias("p_min"),
        F.max("PatternKey").alias("p_max"),
        F.count_if(F.col("PatternKey").isNull()).alias("p_nulls"),
        F.count_if(F.col(V).isNotNull()).alias("measured_rows"),
    )
    per_trip = per_point.groupBy("TripKey").agg(
        F.min("p_min").alias("p_min"),
        F.max("p_max").alias("p_max"),
        F.sum("p_nulls").alias("p_nulls"),
        F.count(F.lit(1)).alias("recorded"),
        F.count_if(F.col("measured_rows") > 0).alias("measured"),
    )
    single = per_trip.where(
        (F.col("p_nulls") == 0) & (F.col("p_min") == F.col("p_max"))
    ).withColumnRenamed("p_min", "PatternKey")
    patterns = star.patterns.select("PatternKey", "TimepointCount")
    joined = join_dimension(single, patterns, "PatternKey", "inner")
    return joined.where(F.col("recorded") < F.col("TimepointCount")).select(
        "TripKey", "PatternKey", "TimepointCount", "recorded", "measured"
    )


def _rows_of_keys_in_month(star: Star, key: str, start: dt.date, end: dt.date) -> DataFrame:
    """All fact rows of the ``key`` values (trips or departures) that have a row in the month.

    The keys stay a plain filtered scan, repeats included: Spark makes a Bloom filter only of such.
    """
    keys = star.fact.where(F.col("DateKey").isin(day_keys(star, start, end))).select(key)
    return star.fact.join(keys, key, "left_semi")


def latest_points_in_month(
    star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The latest version of each (trip, timepoint), kept when it is a measured
    in-service departure of the month."""
    start, end = month_bounds(month)
    rows = _rows_of_keys_in_month(star, "TripKey", start, end).select(
        "TripKey", "TimepointOrder", "DateKey", "PatternKey", "RouteKey", V, "LoadedAt",
        "ScheduledDepartTime", "TimepointGeom",
    )
    latest = latest_versions(rows, ["TripKey", "TimepointOrder"])
    kept = latest.where(F.col("DateKey").isin(day_keys(star, start, end)) & F.col(V).isNotNull())
    return in_service(star, kept).withColumns(class_flags(rules))


def delay_change_along_trip(star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each kept timepoint, the delay gained since the trip's previous kept timepoint."""
    kept = latest_points_in_month(star, month, rules)
    along = Window.partitionBy("TripKey").orderBy("TimepointOrder")
    prev_v = F.lag(V).over(along)
    return kept.select(
        "TripKey", "TimepointOrder", V, prev_v.alias("prev_v"), (F.col(V) - prev_v).alias("delta")
    )


def trip_end_to_end_delay(star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per trip: variance at its first and last kept timepoints and the delay gained between."""
    kept = latest_points_in_month(star, month, rules)
    per_trip = kept.groupBy("TripKey").agg(
        F.min("TimepointOrder").alias("first_order"),
        F.max("TimepointOrder").alias("last_order"),
        F.min_by(V, "TimepointOrder").alias("first_v"),
        F.max_by(V, "TimepointOrder").alias("last_v"),
        F.min_by("RouteKey", "TimepointOrder").alias("RouteKey"),
        F.count(F.lit(1)).alias("measured_points"),
    )
    routes = star.routes.select("RouteKey", "RouteFareboxID")
    per_trip = join_dimension(per_trip, routes, "RouteKey", "left")
    return per_trip.select(
        "TripKey",
        "RouteFareboxID",
        "first_order",
        "last_order",
        "first_v",
        "last_v",
        (F.col("last_v") - F.col("first_v")).alias("gained"),
        "measured_points",
    )


def latest_version_route_report(
    star: Star, month: str | dt.date = "2023-11", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Route class shares of a month counting each departure once, at its latest version,
    with a pooled total row."""
    start, end = month_bounds(month)
    rows = _rows_of_keys_in_month(star, "DepartureId", start, end).select(
        "DepartureId", "DateKey", "PatternKey", "RouteKey", V, "LoadedAt"
    )
    latest = latest_versions(rows, ["DepartureId"])
    base = latest.where(F.col("DateKey").isin(day_keys(star, start, end)) & F.col(V).isNotNull())
    base = in_service(star, base).withColumns(class_flags(rules))
    routes = by_route(star, counts_by(base, ["RouteKey"]), [], rules.unmatched)
    total = routes.agg(*resum_aggs()).select(
        F.lit(None).cast("int").alias("RouteFareboxID"), F.lit(True).alias("is_total"), *COUNTS
    )
    table = routes.select("RouteFareboxID", F.lit(False).alias("is_total"), *COUNTS).unionByName(total)
    return with_rates(table)
