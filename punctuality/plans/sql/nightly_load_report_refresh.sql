-- Each load day's base departures per service month, and the month's running counts and on-time rate.
WITH added AS (
  SELECT CAST(f.LoadedAt AS DATE) AS load_day, CAST(date_trunc('month', d.CalendarDate) AS DATE) AS month, count(*) AS added,
         count(*) FILTER (WHERE f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300) AS added_on_time
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
  GROUP BY ALL
)
SELECT load_day, month, added, CAST(sum(added) OVER so_far AS BIGINT) AS departures,
       CAST(sum(added_on_time) OVER so_far AS BIGINT) AS on_time,
       sum(added_on_time) OVER so_far / sum(added) OVER so_far AS otp
FROM added
WINDOW so_far AS (PARTITION BY month ORDER BY load_day)
