-- Maximal runs of consecutive calendar months in the club per operator group.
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
members AS (
  SELECT UserReportLabel, LogonID, period,
         year(period) * 12 + month(period)
           - row_number() OVER (PARTITION BY UserReportLabel, LogonID ORDER BY period) AS island
  FROM hist WHERE in_club
)
SELECT UserReportLabel, LogonID, min(period) AS first_month, max(period) AS last_month,
       CAST(count(*) AS INTEGER) AS months
FROM members GROUP BY UserReportLabel, LogonID, island
