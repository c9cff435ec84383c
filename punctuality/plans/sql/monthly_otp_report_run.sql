-- Files of the run on 2023-12-05: the club and route reports of November 2023 and their row counts.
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
  SELECT u.UserReportLabel, u.LogonID
  FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
  GROUP BY u.UserReportLabel, u.LogonID
  HAVING count(*) >= 675 AND (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) >= 0.895
),
route_rows AS (
  SELECT r.RouteFareboxID FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
  GROUP BY r.RouteFareboxID
)
SELECT '202311_Ninety_Percent_Club.csv' AS file_name, DATE '2023-11-01' AS period,
       (SELECT count(*) FROM grp) AS data_rows
UNION ALL
SELECT '202311_Route_OTP.csv', DATE '2023-11-01', (SELECT count(*) FROM route_rows) + 1
