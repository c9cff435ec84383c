-- Class counts per service day and route number of rows loaded before the day's eighth midnight.
WITH base AS (
  SELECT f.*, d.CalendarDate
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
    AND f.LoadedAt < CAST(d.CalendarDate + INTERVAL 8 DAY AS TIMESTAMP)
)
SELECT b.CalendarDate, r.RouteFareboxID, count(*) AS departures,
       count(*) FILTER (WHERE DepartTimeVarianceSecs > -60 AND DepartTimeVarianceSecs < 300) AS on_time,
       count(*) FILTER (WHERE DepartTimeVarianceSecs <= -60) AS early,
       count(*) FILTER (WHERE DepartTimeVarianceSecs >= 300) AS late
FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
GROUP BY 1, 2
