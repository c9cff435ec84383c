-- Per trip of November 2023: first and last kept timepoint variance and the delay gained.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TripKey, TimepointOrder ORDER BY LoadedAt DESC) AS rn
    FROM timepoint_adherence) WHERE rn = 1
),
kept AS (
  SELECT l.* FROM latest l JOIN dim_date d ON l.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
    AND l.DepartTimeVarianceSecs IS NOT NULL
    AND l.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
t AS (
  SELECT TripKey, min(TimepointOrder) AS first_order, max(TimepointOrder) AS last_order,
         arg_min_null(DepartTimeVarianceSecs, TimepointOrder) AS first_v,
         arg_max_null(DepartTimeVarianceSecs, TimepointOrder) AS last_v,
         arg_min_null(RouteKey, TimepointOrder) AS RouteKey, count(*) AS measured_points
  FROM kept GROUP BY TripKey
)
SELECT t.TripKey, r.RouteFareboxID, first_order, last_order, first_v, last_v,
       last_v - first_v AS gained, measured_points
FROM t LEFT JOIN dim_route r ON t.RouteKey = r.RouteKey
