-- Classified base departures of November 2023 for the busiest operator label.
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
),
label AS (
  SELECT u.UserReportLabel FROM base b JOIN dim_user u ON b.UserKey = u.UserKey
  WHERE u.UserReportLabel IS NOT NULL
  GROUP BY u.UserReportLabel ORDER BY count(*) DESC, u.UserReportLabel LIMIT 1
)
SELECT b.DepartureId, b.DateKey, b.PatternKey, b.RouteKey, b.UserKey, b.TripKey, b.TimepointOrder,
       b.ScheduledDepartTime, b.DepartTimeVarianceSecs, b.ObservedDepartTime, b.LoadedAt,
       p.PatternName, p.DeadheadInd, u.LogonID, u.UserReportLabel, b.CalendarDate,
       CAST(b.is_late AS INTEGER) AS Late, CAST(b.is_early AS INTEGER) AS Early,
       CAST(b.is_on_time AS INTEGER) AS On_Time
FROM base b
JOIN dim_user u ON b.UserKey = u.UserKey
JOIN dim_pattern p ON b.PatternKey = p.PatternKey
WHERE u.UserReportLabel = (SELECT UserReportLabel FROM label)
