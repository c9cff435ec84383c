-- The club of November 2023 with a strict rate test and unknown operators dropped.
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
grp AS (
  SELECT u.UserReportLabel, u.LogonID, count(*) AS departures,
         count(*) FILTER (WHERE is_on_time) AS on_time,
         count(*) FILTER (WHERE is_early) AS early,
         count(*) FILTER (WHERE is_late) AS late
  FROM base b JOIN dim_user u ON b.UserKey = u.UserKey
  GROUP BY u.UserReportLabel, u.LogonID
  HAVING count(*) >= 675 AND (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) > 0.895
)
SELECT UserReportLabel AS Operator, LogonID,
       departures AS Actual_Departures, on_time AS On_Time_Departures,
       early AS Early_Departures, late AS Late_Departures,
       CAST(CAST(round_even(on_time::DOUBLE / departures / 0.01::DOUBLE, 0) AS BIGINT) AS VARCHAR) || '%' AS OTP
FROM grp
ORDER BY Operator NULLS LAST, LogonID NULLS LAST
