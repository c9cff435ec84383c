-- Variance at sorted positions ceil(q * n) for q = 0.5, 0.9, 0.99 per route number, November 2023.
WITH days AS (
  SELECT DateKey, CalendarDate, DayName, ServiceType FROM dim_date
  WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01'
),
base AS (
  SELECT f.*, d.CalendarDate, d.DayName, d.ServiceType,
         f.DepartTimeVarianceSecs <= -60 AS is_early,
         f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
         f.DepartTimeVarianceSecs >= 300 AS is_late
  FROM timepoint_adherence f
  JOIN days d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
ranked AS (
  SELECT r.RouteFareboxID, b.DepartTimeVarianceSecs AS v,
         row_number() OVER (PARTITION BY r.RouteFareboxID ORDER BY b.DepartTimeVarianceSecs) AS pos,
         count(*) OVER (PARTITION BY r.RouteFareboxID) AS n
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
)
SELECT RouteFareboxID, n,
       max(v) FILTER (WHERE pos = (50 * n + 99) // 100) AS p50,
       max(v) FILTER (WHERE pos = (90 * n + 99) // 100) AS p90,
       max(v) FILTER (WHERE pos = (99 * n + 99) // 100) AS p99
FROM ranked GROUP BY RouteFareboxID, n
