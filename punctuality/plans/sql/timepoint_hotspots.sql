-- The 20 timepoint locations with the most late departures in November 2023.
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
),
places AS (
  SELECT TimepointGeom, count(*) AS departures, count(*) FILTER (WHERE is_late) AS late
  FROM base WHERE TimepointGeom IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY late DESC, TimepointGeom) AS INTEGER) AS pos,
       TimepointGeom, departures, late, late::DOUBLE / departures AS late_rate
FROM places ORDER BY late DESC, TimepointGeom LIMIT 20
