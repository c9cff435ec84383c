-- Base departures of November 2023 with day, route, operator and class flags.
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
)
SELECT b.DepartureId, b.CalendarDate, r.RouteFareboxID, u.UserReportLabel, u.LogonID,
       b.DepartTimeVarianceSecs, b.is_early, b.is_on_time, b.is_late
FROM base b
LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
LEFT JOIN dim_user u ON b.UserKey = u.UserKey
