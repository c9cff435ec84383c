-- System class counts and shares of November 2023 by hour of scheduled departure.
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
)
SELECT CAST(hour(ScheduledDepartTime) AS INTEGER) AS hour, count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS on_time_rate,
       (count(*) FILTER (WHERE is_early))::DOUBLE / count(*) AS early_rate,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_rate
FROM base GROUP BY 1 ORDER BY 1
