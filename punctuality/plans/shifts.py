"""When a route's punctuality shifted: its history as periods of steady on-time rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from punctuality.config import DEFAULT_RULES, Rules
from punctuality.operators.base import base_departures
from punctuality.operators.counts import counts_by
from punctuality.operators.identity import by_route
from punctuality.sources.star import Star

PERIODS = "RouteFareboxID int, first_day date, last_day date, departures long, on_time long, otp double"


def steady_periods(departures: np.ndarray, on_time: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The cheapest division of consecutive days into periods, as ``[first, end)`` positions.

    A period costs ``penalty`` plus its days' squared distances from the
    period's rate, weighted by departures. Of equally cheap divisions the one with fewer
    periods holds, then the one whose first differing period ends earlier.
    """
    days = len(departures)
    # Distances from the overall rate keep the sums small. Their squares add
    # the same to every division, so only what each period explains is counted.
    above = on_time - departures * (on_time.sum() / departures.sum())
    n, k = (np.concatenate([[0.0], np.cumsum(x)]) for x in (departures, above))
    cost, periods, ends = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days + 1, dtype=int)
    for first in range(days - 1, -1, -1):
        end = np.arange(first + 1, days + 1)
        total = penalty - (k[end] - k[first]) ** 2 / (n[end] - n[first]) + cost[end]
        # Equal up to rounding.
        cheapest = end[total <= total.min() + 1e-9 * max(1.0, abs(total.min()))]
        best = cheapest[np.argmin(periods[cheapest])]
        cost[first], periods[first], ends[first] = total[best - first - 1], periods[best] + 1, best
    found, first = [], 0
    while first < days:
        found.append((first, int(ends[first])))
        first = found[-1][1]
    return found


def route_otp_shifts(star: Star, penalty: float = 5.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each route's history in periods of steady on-time rate, divided where the rate shifted.

    ``penalty`` is what a further period must explain; a higher one gives fewer
    periods. Departures are counted per route and day first, so a task gets
    one row for each day of a route, however many departures it has. A null
    or unknown route forms the null route.
    """
    daily = by_route(star, counts_by(base_departures(star, rules=rules), ["CalendarDate", "RouteKey"]), ["CalendarDate"])

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("CalendarDate", ignore_index=True)
        n, k = days["departures"].to_numpy(), days["on_time"].to_numpy()
        rows = []
        for first, end in steady_periods(n, k, penalty):
            total, good = int(n[first:end].sum()), int(k[first:end].sum())
            rows.append((days["RouteFareboxID"][0], days["CalendarDate"][first], days["CalendarDate"][end - 1], total, good, good / total))
        return pd.DataFrame(rows, columns=["RouteFareboxID", "first_day", "last_day", "departures", "on_time", "otp"])

    wanted = daily.select("RouteFareboxID", "CalendarDate", "departures", "on_time")
    return wanted.groupBy("RouteFareboxID").applyInPandas(divide, PERIODS)
