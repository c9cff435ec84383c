-- Delay gained between consecutive kept timepoints of November 2023 per route number, segment and hour.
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
runs AS (
  SELECT RouteKey,
         lag(TimepointOrder) OVER w AS from_order, TimepointOrder AS to_order,
         CAST(hour(lag(ScheduledDepartTime) OVER w) AS INTEGER) AS hour,
         epoch(ScheduledDepartTime) - epoch(lag(ScheduledDepartTime) OVER w) AS scheduled_secs,
         DepartTimeVarianceSecs - lag(DepartTimeVarianceSecs) OVER w AS gain_secs
  FROM kept WINDOW w AS (PARTITION BY TripKey ORDER BY TimepointOrder)
)
SELECT r2.RouteFareboxID, from_order, to_order, hour, count(*) AS runs,
       avg(scheduled_secs) AS mean_scheduled_secs, avg(gain_secs) AS mean_gain_secs,
       (count(*) FILTER (WHERE gain_secs >= 60))::DOUBLE / count(*) AS slow_share
FROM runs LEFT JOIN dim_route r2 ON runs.RouteKey = r2.RouteKey
WHERE from_order = to_order - 1
GROUP BY 1, 2, 3, 4
