-- Operator groups from 1 to 15 November 2023, projected to the month's end.
WITH so_far AS (
  SELECT DATE '2023-11-01' AS month, u.UserReportLabel, u.LogonID, count(*) AS departures,
         count(*) FILTER (WHERE f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300) AS on_time
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  LEFT JOIN dim_user u ON f.UserKey = u.UserKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND d.CalendarDate BETWEEN DATE '2023-11-01' AND DATE '2023-11-15'
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
  GROUP BY ALL
)
SELECT *, on_time / departures AS otp, departures * 30 / 15 AS projected_departures, on_time / departures AS projected_otp,
       departures * 30 / 15 >= 675 AND on_time / departures >= 0.895 AS on_track
FROM so_far
