-- Route shares of October 2023, the month before the report month of a run on 2023-12-05.
WITH days AS (
  SELECT DateKey, CalendarDate FROM dim_date
  WHERE CalendarDate >= DATE '2023-10-01' AND CalendarDate < DATE '2023-11-01'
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
)
,
routes AS (
  SELECT r.RouteFareboxID, false AS is_total, count(*) AS departures,
         count(*) FILTER (WHERE is_on_time) AS on_time,
         count(*) FILTER (WHERE is_early) AS early,
         count(*) FILTER (WHERE is_late) AS late
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
  GROUP BY r.RouteFareboxID
  UNION ALL
  SELECT NULL, true, count(*), count(*) FILTER (WHERE is_on_time),
         count(*) FILTER (WHERE is_early), count(*) FILTER (WHERE is_late)
  FROM base
)
SELECT CASE WHEN is_total THEN 'TOTAL' ELSE CAST(RouteFareboxID AS VARCHAR) END AS Route,
       CAST(CAST(round_even(on_time::DOUBLE / nullif(departures, 0) / 0.01::DOUBLE, 0) AS BIGINT) AS VARCHAR) || '%' AS On_Time_Pct,
       CAST(CAST(round_even(early::DOUBLE / nullif(departures, 0) / 0.01::DOUBLE, 0) AS BIGINT) AS VARCHAR) || '%' AS Early_Pct,
       CAST(CAST(round_even(late::DOUBLE / nullif(departures, 0) / 0.01::DOUBLE, 0) AS BIGINT) AS VARCHAR) || '%' AS Late_Pct
FROM routes
ORDER BY is_total, RouteFareboxID NULLS LAST
