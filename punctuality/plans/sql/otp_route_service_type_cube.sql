-- On-time rate of November 2023 by route number and service type with all subtotals.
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
SELECT r.RouteFareboxID, b.ServiceType,
       grouping(r.RouteFareboxID) = 1 AS route_all, grouping(b.ServiceType) = 1 AS type_all,
       count(*) AS departures, count(*) FILTER (WHERE is_on_time) AS on_time,
       (count(*) FILTER (WHERE is_on_time))::DOUBLE / count(*) AS on_time_rate
FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
GROUP BY CUBE (r.RouteFareboxID, b.ServiceType)
