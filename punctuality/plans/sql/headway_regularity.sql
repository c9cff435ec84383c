-- Gaps between consecutive trips of a route and direction at a timepoint, November 2023.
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
k AS (
  SELECT kept.*, p.Direction, r.RouteFareboxID,
         kept.ScheduledDepartTime + to_seconds(kept.DepartTimeVarianceSecs) AS actual
  FROM kept JOIN dim_pattern p ON kept.PatternKey = p.PatternKey
  LEFT JOIN dim_route r ON kept.RouteKey = r.RouteKey
  WHERE kept.TimepointGeom IS NOT NULL
),
pairs AS (
  SELECT RouteFareboxID, Direction,
         epoch(ScheduledDepartTime) - epoch(lag(ScheduledDepartTime) OVER w) AS scheduled_gap,
         epoch(actual) - epoch(lag(actual) OVER w) AS actual_gap
  FROM k WINDOW w AS (PARTITION BY RouteFareboxID, Direction, TimepointGeom, DateKey ORDER BY ScheduledDepartTime, TripKey)
)
SELECT RouteFareboxID, Direction, count(*) AS pairs, avg(scheduled_gap) AS mean_scheduled_gap_secs,
       avg(abs(actual_gap - scheduled_gap)) AS mean_gap_error_secs,
       (count(*) FILTER (WHERE actual_gap < 0.25 * scheduled_gap))::DOUBLE / count(*) AS bunched_share
FROM pairs WHERE scheduled_gap > 0
GROUP BY 1, 2
