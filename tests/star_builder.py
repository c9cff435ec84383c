"""Small stars built row by row for hand-checked cases.

Operator names, badges, routes and patterns here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from punctuality.sources import schemas as S
from punctuality.sources.star import Star

NOV_15 = dt.date(2023, 11, 15)


def day_key(day: dt.date) -> int:
    return (day - dt.date(2023, 1, 1)).days + 1


def calendar(start=dt.date(2023, 9, 1), end=dt.date(2024, 1, 1)):
    days = []
    d = start
    while d < end:
        kind = "Weekday" if d.weekday() < 5 else ("Saturday" if d.weekday() == 5 else "Sunday")
        days.append((day_key(d), d, d.strftime("%A"), kind))
        d += dt.timedelta(days=1)
    return days


_ids = itertools.count(1)


def fact(v=0, day=NOV_15, pattern=1, route=1, user=1, trip=1, order=1, loaded=None, dep_id="auto",
         scheduled=None, observed=None, geom="POINT (0 0)", date_key="auto"):
    scheduled = scheduled or dt.datetime.combine(day, dt.time(8, 0))
    loaded = loaded or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2, 0))
    key = day_key(day) if date_key == "auto" else date_key
    return (next(_ids) if dep_id == "auto" else dep_id, key, pattern, route, user, trip, order, scheduled, v, observed,
            None, geom, loaded)


DEFAULT_PATTERNS = [(1, 1, "1 OUT", "Outbound", 0, 5), (2, 1, "PULL OUT", None, 1, 2), (3, 1, "1 ODD", None, None, 5)]
DEFAULT_USERS = [(1, "Doe, J", "1001", "North", 1)]
DEFAULT_ROUTES = [(1, 10, "Ten", "Local", dt.date(2020, 1, 1), None)]


def make_star(spark, facts, patterns=None, users=None, routes=None, dates=None) -> Star:
    frames = {
        S.FACT: spark.createDataFrame(facts, S.FACT_SCHEMA),
        S.DATES: spark.createDataFrame(dates if dates is not None else calendar(), S.DATE_SCHEMA),
        S.PATTERNS: spark.createDataFrame(patterns or DEFAULT_PATTERNS, S.PATTERN_SCHEMA),
        S.USERS: spark.createDataFrame(users or DEFAULT_USERS, S.USER_SCHEMA),
        S.ROUTES: spark.createDataFrame(routes or DEFAULT_ROUTES, S.ROUTE_SCHEMA),
    }
    return Star.from_frames(frames)
