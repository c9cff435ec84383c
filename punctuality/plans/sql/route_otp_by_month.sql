-- Per month: counts and shares per route number plus a pooled total row.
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
  SELECT b.period, r.RouteFareboxID, false AS is_total, count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey GROUP BY 1, 2
  UNION ALL
  SELECT period, NULL, true, count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late FROM base GROUP BY 1
)
SELECT period, RouteFareboxID, is_total, departures, on_time, early, late,
       on_time::DOUBLE / departures AS on_time_rate, early::DOUBLE / departures AS early_rate,
       late::DOUBLE / departures AS late_rate
FROM cells
