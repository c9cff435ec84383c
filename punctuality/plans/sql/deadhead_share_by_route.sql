-- Rows of November 2023 per route number: deadhead, unknown pattern, in service, unmeasured.
WITH rows_ AS (
  SELECT f.*, p.DeadheadInd
  FROM timepoint_adherence f
  JOIN dim_date d ON f.DateKey = d.DateKey
  LEFT JOIN dim_pattern p ON f.PatternKey = p.PatternKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
)
SELECT r.RouteFareboxID, count(*) AS rows,
       count(*) FILTER (WHERE DeadheadInd = 1) AS deadhead,
       count(*) FILTER (WHERE DeadheadInd IS NULL) AS unknown,
       count(*) FILTER (WHERE DeadheadInd IS NOT NULL AND DeadheadInd <> 1) AS in_service,
       count(*) FILTER (WHERE DeadheadInd IS NOT NULL AND DeadheadInd <> 1 AND DepartTimeVarianceSecs IS NULL) AS unmeasured
FROM rows_ f LEFT JOIN dim_route r ON f.RouteKey = r.RouteKey
GROUP BY 1
