-- Operator groups of November 2023 just short of the club on rate (within 0.02) or volume (within 10%).
WITH base AS (
  SELECT f.*, f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
    AND f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
g AS (
  SELECT u.UserReportLabel, u.LogonID, count(*) AS departures, count(*) FILTER (WHERE is_on_time) AS on_time,
         (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS otp
  FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey GROUP BY 1, 2
),
k AS (
  SELECT *, CASE WHEN departures >= 675 AND otp < 0.895 AND otp >= 0.895 - 0.02 THEN 'rate_short'
                 WHEN departures < 675 AND otp >= 0.895 AND departures >= 675 * (1 - 0.1) THEN 'volume_short' END AS kind
  FROM g
)
SELECT UserReportLabel, LogonID, kind, departures, on_time, otp,
       greatest(0, 675 - departures) AS departures_short, greatest(0.0, 0.895 - otp) AS rate_short
FROM k WHERE kind IS NOT NULL
