-- Typed route rows of November 2023 followed by the pooled total row.
WITH days AS (
  SELECT DateKey, CalendarDate FROM dim_date
  WHERE CalendarDate >= DATE '2023-11-01' AND CalendarDate < DATE '2023-12-01'
),
base AS (
  SELECT f.*, d.CalendarDate,
         f.DepartTimeVarianceSecs <= -60 AS is_early,
         f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
         f.DepartTimeVarianceSecs >= 300 AS is_late
  FROM timepoint_adherence f
  JOIN days d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
cells AS (
  SELECT r.RouteFareboxID, false AS is_total, count(*) AS departures,
         count(*) FILTER (WHERE is_on_time) AS on_time, count(*) FILTER (WHERE is_early) AS early,
         count(*) FILTER (WHERE is_late) AS late
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey GROUP BY 1
  UNION ALL
  SELECT NULL, true, count(*), count(*) FILTER (WHERE is_on_time), count(*) FILTER (WHERE is_early),
         count(*) FILTER (WHERE is_late) FROM base
)
SELECT *, on_time::DOUBLE / nullif(departures, 0) AS on_time_rate,
       early::DOUBLE / nullif(departures, 0) AS early_rate, late::DOUBLE / nullif(departures, 0) AS late_rate
FROM cells
