-- Route numbers with several route records: fact rows per record and month.
WITH multi AS (
  SELECT RouteFareboxID FROM dim_route WHERE RouteFareboxID IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2
)
SELECT r.RouteFareboxID, r.RouteKey, date_trunc('month', d.CalendarDate)::DATE AS month, count(*) AS rows
FROM timepoint_adherence f
JOIN dim_route r ON f.RouteKey = r.RouteKey
JOIN dim_date d ON f.DateKey = d.DateKey
WHERE r.RouteFareboxID IN (SELECT RouteFareboxID FROM multi)
GROUP BY 1, 2, 3
