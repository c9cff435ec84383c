-- Counts and on-time rate per month and operator home garage.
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
)
SELECT b.period, u.DepotName, count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS on_time_rate
FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
GROUP BY 1, 2
