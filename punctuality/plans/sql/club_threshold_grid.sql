-- Club size of November 2023 under a grid of volume and rate thresholds.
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
),
grp AS (
  SELECT count(*) AS departures, (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS rate
  FROM base b LEFT JOIN dim_user u ON b.UserKey = u.UserKey
  GROUP BY u.UserReportLabel, u.LogonID
),
grid AS (
  SELECT v AS min_departures, r AS min_rate, i AS inclusive
  FROM (VALUES (300), (450), (675), (900)) vs(v),
       (VALUES (0.85::DOUBLE), (0.875::DOUBLE), (0.895::DOUBLE), (0.9::DOUBLE), (0.95::DOUBLE)) rs(r),
       (VALUES (true), (false)) inc(i)
)
SELECT CAST(min_departures AS INTEGER) AS min_departures, min_rate, inclusive,
       (SELECT count(*) FROM grp WHERE departures >= min_departures
          AND CASE WHEN inclusive THEN rate >= min_rate ELSE rate > min_rate END) AS members
FROM grid
