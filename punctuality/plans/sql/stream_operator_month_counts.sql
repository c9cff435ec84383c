-- Class counts per service month and operator group over every base departure.
WITH base AS (
  SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS month
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
)
SELECT b.month, u.UserReportLabel, u.LogonID, count(*) AS departures,
       count(*) FILTER (WHERE DepartTimeVarianceSecs > -60 AND DepartTimeVarianceSecs < 300) AS on_time,
       count(*) FILTER (WHERE DepartTimeVarianceSecs <= -60) AS early,
       count(*) FILTER (WHERE DepartTimeVarianceSecs >= 300) AS late
FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
GROUP BY 1, 2, 3
