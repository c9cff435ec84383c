-- Per month, the five numbered routes with at least 100 departures and the highest late share.
WITH base AS (
  SELECT f.*, d.CalendarDate, d.DayName, d.ServiceType,
         date_trunc('month', d.CalendarDate)::DATE AS period,
         f.DepartTimeVarianceSecs <= -60 AS is_early,
         f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
         f.DepartTimeVarianceSecs >= 300 AS is_late
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
cells AS (
  SELECT b.period, r.RouteFareboxID, count(*) AS departures,
         (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY late_rate DESC, RouteFareboxID) AS pos
  FROM cells WHERE RouteFareboxID IS NOT NULL AND departures >= 100
)
SELECT period, CAST(pos AS INTEGER) AS pos, RouteFareboxID, departures, late_rate
FROM ranked WHERE pos <= 5
