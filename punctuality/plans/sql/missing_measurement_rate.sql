-- Share of in-service departures without a measured variance, per month and route number.
WITH rows_ AS (
  SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS month
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
)
SELECT month, r.RouteFareboxID, count(*) AS rows,
       count(*) FILTER (WHERE DepartTimeVarianceSecs IS NULL) AS unmeasured,
       (count(*) FILTER (WHERE DepartTimeVarianceSecs IS NULL))::DOUBLE / count(*) AS unmeasured_rate
FROM rows_ f LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
GROUP BY 1, 2
