-- Route on-time rates of November 2023 as loaded by 2023-12-05 00:00 beside all data now.
WITH base AS (
  SELECT f.*, f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
         f.LoadedAt < TIMESTAMP '2023-12-05 00:00:00' AS early
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
    AND f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
g AS (
  SELECT r.RouteFareboxID, count(*) FILTER (WHERE early) AS departures_due,
         count(*) FILTER (WHERE early AND is_on_time) AS on_time_due,
         count(*) AS departures_all, count(*) FILTER (WHERE is_on_time) AS on_time_all
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey GROUP BY 1
)
SELECT RouteFareboxID, nullif(departures_due, 0) AS departures_due, on_time_due::DOUBLE / nullif(departures_due, 0) AS otp_due,
       departures_all, on_time_all::DOUBLE / departures_all AS otp_all,
       on_time_all::DOUBLE / departures_all - on_time_due::DOUBLE / nullif(departures_due, 0) AS delta
FROM g
