"""Places, connections, predicted delays and steady periods, on rows made up for the tests and held-out days."""

import datetime as dt
import itertools
import random

import numpy as np

from punctuality import jobs
from punctuality.plans import shifts
from tests.compare import duckdb_over
from tests.star_builder import NOV_15, fact, make_star

ROUTES = [(1, 10, "Ten", "Local", dt.date(2020, 1, 1), None), (2, 20, "Twenty", "Local", dt.date(2020, 1, 1), None)]
PATTERNS = [(1, 1, "10 OUT", "Outbound", 0, 5), (2, 2, "20", None, 0, 5)]


def at(minute):
    return dt.datetime.combine(NOV_15, dt.time(8, 0)) + dt.timedelta(minutes=minute)


def test_predicted_delays_beat_the_delay_now(spark, sf001):
    got = jobs.downstream_delay_prediction(spark, sf001).toPandas()
    con = duckdb_over(sf001)
    con.register("predicted", got)
    rows, both, pairs, unmeasured, error, unchanged = con.execute("""
        WITH kept AS (
          SELECT f.TripKey, f.TimepointOrder AS o, f.DepartTimeVarianceSecs AS v
          FROM (SELECT * FROM timepoint_adherence QUALIFY row_number() OVER (
                  PARTITION BY TripKey, TimepointOrder ORDER BY LoadedAt DESC, DepartureId DESC) = 1) f
          JOIN dim_date d ON f.DateKey = d.DateKey JOIN dim_pattern p ON f.PatternKey = p.PatternKey AND p.DeadheadInd = 0
          WHERE d.CalendarDate BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'),
        wanted AS (SELECT a.TripKey, a.o AS from_order, b.o AS to_order, a.v AS v0, b.v
                   FROM kept a JOIN kept b ON a.TripKey = b.TripKey AND a.o < b.o WHERE a.v IS NOT NULL)
        SELECT (SELECT count(*) FROM predicted), count(predicted_v), count(*), count(*) - count(v),
               avg(least(abs(predicted_v - v), 600)) FILTER (WHERE v IS NOT NULL),
               avg(least(abs(v0 - v), 600)) FILTER (WHERE v IS NOT NULL)
        FROM wanted LEFT JOIN predicted USING (TripKey, from_order, to_order)""").fetchall()[0]
    assert rows == both == pairs > 10_000 and unmeasured > 0
    assert error <= 0.95 * unchanged


def test_periods_are_the_cheapest_of_all_divisions():
    rng = np.random.default_rng(5)
    for case in range(60):
        days = int(rng.integers(1, 10))
        n = rng.integers(1, 60, days) if case % 3 else np.full(days, 40)
        k = (n * rng.choice([0.0, 0.5, 1.0], days)).astype(int)

        def price(cuts):
            total = 0.0
            for a, b in itertools.pairwise([0, *cuts, days]):
                p = k[a:b].sum() / n[a:b].sum()
                total += 5 + (n[a:b] * (k[a:b] / n[a:b] - p) ** 2).sum()
            return total

        every = [c for size in range(days) for c in itertools.combinations(range(1, days), size)]
        best = min(every, key=lambda c: (round(price(c), 7), len(c), c))
        assert shifts.steady_periods(n, k, 5.0) == list(itertools.pairwise([0, *best, days]))


def test_periods_hold_all_departures_of_each_route(spark):
    days = [NOV_15 + dt.timedelta(days=i) for i in range(4)]
    rows = [fact(0 if i < 2 else 400, day=d) for i, d in enumerate(days) for _ in range(20)] + [fact(0, route=None), fact(None)]
    got = {tuple(r) for r in shifts.route_otp_shifts(make_star(spark, rows)).collect()}
    assert got == {(10, days[0], days[1], 40, 40, 1.0), (10, days[2], days[3], 40, 0, 0.0), (None, NOV_15, NOV_15, 1, 1, 1.0)}
    assert shifts.route_otp_shifts(make_star(spark, rows[:0])).count() == 0
