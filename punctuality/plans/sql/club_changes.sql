-- Groups joining or leaving the club against the previous calendar month.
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
),
opm AS (
  SELECT b.period, u.UserReportLabel, u.LogonID, count(*) AS departures,
       count(*) FILTER (WHERE is_on_time) AS on_time,
       count(*) FILTER (WHERE is_early) AS early,
       count(*) FILTER (WHERE is_late) AS late,
         (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS otp
  FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
  GROUP BY 1, 2, 3
),
hist AS (
  SELECT period, UserReportLabel, LogonID, departures, on_time, otp,
         departures >= 675 AND on_time::DOUBLE / departures >= 0.895 AS in_club
  FROM opm
),
members AS (SELECT period, UserReportLabel, LogonID FROM hist WHERE in_club),
months AS (SELECT DISTINCT period FROM hist)
SELECT m.period, m.UserReportLabel, m.LogonID, 'joined' AS change
FROM members m
WHERE NOT EXISTS (
  SELECT 1 FROM members p WHERE p.period = m.period - INTERVAL 1 MONTH
    AND p.UserReportLabel IS NOT DISTINCT FROM m.UserReportLabel
    AND p.LogonID IS NOT DISTINCT FROM m.LogonID)
UNION ALL
SELECT (p.period + INTERVAL 1 MONTH)::DATE, p.UserReportLabel, p.LogonID, 'left'
FROM members p
WHERE (p.period + INTERVAL 1 MONTH)::DATE IN (SELECT period FROM months)
  AND NOT EXISTS (
  SELECT 1 FROM members m WHERE m.period = p.period + INTERVAL 1 MONTH
    AND p.UserReportLabel IS NOT DISTINCT FROM m.UserReportLabel
    AND p.LogonID IS NOT DISTINCT FROM m.LogonID)
