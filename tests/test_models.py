"""Models and estimates checked against brute force, held-out data or exact answers."""

# Operator names and badges in these cases are made up for the tests.

import datetime as dt

import duckdb
import numpy as np
import pytest

from punctuality import jobs
from tests.compare import duckdb_over
from tests.star_builder import fact


def test_forecast_no_worse_than_training_mean(spark, sf001):
    got = jobs.variance_forecast_route_hour(spark, sf001).toPandas()
    con = duckdb_over(sf001)
    cells = con.execute("""
        WITH base AS (
          SELECT f.*, d.CalendarDate, d.ServiceType, r.RouteFareboxID, hour(f.ScheduledDepartTime) AS hour
          FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
          LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
          WHERE f.DepartTimeVarianceSecs IS NOT NULL
            AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0))
        SELECT t.RouteFareboxID, t.ServiceType, t.hour, t.mean_v AS train_mean, a.mean_v AS actual, a.n
        FROM (SELECT RouteFareboxID, ServiceType, hour, avg(DepartTimeVarianceSecs) AS mean_v FROM base
              WHERE CalendarDate >= DATE '2023-07-01' AND CalendarDate < DATE '2023-12-01' GROUP BY ALL) t
        JOIN (SELECT RouteFareboxID, ServiceType, hour, avg(DepartTimeVarianceSecs) AS mean_v, count(*) AS n FROM base
              WHERE CalendarDate >= DATE '2023-12-01' AND CalendarDate < DATE '2024-01-01' GROUP BY ALL) a
        ON t.RouteFareboxID IS NOT DISTINCT FROM a.RouteFareboxID AND t.ServiceType = a.ServiceType AND t.hour = a.hour
    """).df()
    merged = cells.merge(got, on=["RouteFareboxID", "ServiceType", "hour"], how="left")
    assert len(got) == len(cells) and merged["forecast"].notna().all()
    def mae(col):
        return float((merged.n * (merged[col] - merged.actual).abs()).sum() / merged.n.sum())

    assert mae("forecast") <= 1.1 * mae("train_mean")


def test_route_clusters_cover_every_numbered_route_once(spark, sf001):
    got = jobs.route_cluster_profiles(spark, sf001).collect()
    ids = [r.RouteFareboxID for r in got]
    assert len(ids) == len(set(ids)) and None not in ids
    assert {r.cluster for r in got} <= set(range(4))
    assert all(len(r.hourly_on_time_rate) == 24 for r in got)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = jobs.approx_variance_quantiles_by_route(spark, sf001).collect()
    values = duckdb_over(sf001).execute("""
        SELECT date_trunc('month', d.CalendarDate)::DATE AS month, r.RouteFareboxID, f.DepartTimeVarianceSecs AS v
        FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
        LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
        WHERE f.DepartTimeVarianceSecs IS NOT NULL
          AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
    """).fetchall()
    groups = {}
    for month, route, v in values:
        groups.setdefault((month, route), []).append(v)
    groups = {k: np.sort(np.array(v)) for k, v in groups.items()}
    assert len(got) == len(groups)
    for row in got:
        vs = groups[(row.month, row.RouteFareboxID)]
        n = len(vs)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = int(np.ceil(q * n))
            first = np.searchsorted(vs, value, side="left") + 1
            last = np.searchsorted(vs, value, side="right")
            assert first <= last, "the estimate is one of the group's values"
            assert first <= target + 0.01 * n and last >= target - 0.01 * n


def test_approx_distinct_operators_within_five_percent(spark, sf001):
    got = {(r.month, r.RouteFareboxID): r.operators for r in jobs.approx_distinct_operators_by_route(spark, sf001).collect()}
    exact = duckdb_over(sf001).execute("""
        SELECT date_trunc('month', d.CalendarDate)::DATE AS month, r.RouteFareboxID, count(DISTINCT u.LogonID)
        FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
        LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey LEFT JOIN dim_user u ON f.UserKey = u.UserKey
        WHERE f.DepartTimeVarianceSecs IS NOT NULL
          AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
        GROUP BY 1, 2
    """).fetchall()
    assert len(got) == len(exact)
    for month, route, n in exact:
        assert abs(got[(month, route)] - n) <= 0.05 * n
