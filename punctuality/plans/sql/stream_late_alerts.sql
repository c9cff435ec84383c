-- Route-hours with at least 20 counted departures and a late share of 0.3 or more.
WITH base AS (
  SELECT f.*, date_trunc('hour', f.ScheduledDepartTime) AS window_start
  FROM timepoint_adherence f
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
    AND f.LoadedAt < date_trunc('hour', f.ScheduledDepartTime) + INTERVAL 1 HOUR + INTERVAL 2 DAY
),
g AS (
  SELECT r.RouteFareboxID, b.window_start, count(*) AS departures,
         count(*) FILTER (WHERE DepartTimeVarianceSecs >= 300) AS late
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
  GROUP BY 1, 2
)
SELECT RouteFareboxID, window_start, departures, late, late::DOUBLE / departures AS late_rate
FROM g WHERE departures >= 20 AND late::DOUBLE / departures >= 0.3
