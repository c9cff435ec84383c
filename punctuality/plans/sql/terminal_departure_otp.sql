-- Class counts of trip starts (first timepoint, latest versions) of November 2023 per route number.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TripKey, TimepointOrder ORDER BY LoadedAt DESC) AS rn
    FROM timepoint_adherence) WHERE rn = 1
),
kept AS (
  SELECT l.* FROM latest l JOIN dim_date d ON l.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
    AND l.DepartTimeVarianceSecs IS NOT NULL AND l.TimepointOrder = 1
    AND l.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
)
SELECT r.RouteFareboxID, count(*) AS starts,
       count(*) FILTER (WHERE DepartTimeVarianceSecs > -60 AND DepartTimeVarianceSecs < 300) AS on_time,
       count(*) FILTER (WHERE DepartTimeVarianceSecs <= -60) AS early,
       count(*) FILTER (WHERE DepartTimeVarianceSecs >= 300) AS late,
       (count(*) FILTER (WHERE DepartTimeVarianceSecs > -60 AND DepartTimeVarianceSecs < 300))::DOUBLE / count(*) AS on_time_rate,
       (count(*) FILTER (WHERE DepartTimeVarianceSecs >= 300))::DOUBLE / count(*) AS late_rate
FROM kept k LEFT JOIN dim_route r ON k.RouteKey = r.RouteKey
GROUP BY 1
