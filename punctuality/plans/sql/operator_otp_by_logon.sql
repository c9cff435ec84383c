-- Operator counts of November 2023 per person: badge with surrounding blanks removed.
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
SELECT regexp_replace(u.LogonID, '^\s+|\s+$', '', 'g') AS logon,
       coalesce(list_sort(list(DISTINCT u.UserReportLabel) FILTER (WHERE u.UserReportLabel IS NOT NULL)), []::VARCHAR[]) AS labels,
       count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS otp
FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
GROUP BY 1
