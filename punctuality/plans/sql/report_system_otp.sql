-- System counts and shares pooled over all base departures, November 2023.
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
SELECT count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_on_time))::DOUBLE / nullif(count(*), 0) AS on_time_rate,
       (count(*) FILTER (WHERE is_early))::DOUBLE / nullif(count(*), 0) AS early_rate,
       (count(*) FILTER (WHERE is_late))::DOUBLE / nullif(count(*), 0) AS late_rate
FROM base
