-- Delay that operators carry from a trip that ended late into their next one, per route of the first trip.
WITH latest AS (
  SELECT * FROM timepoint_adherence
  QUALIFY row_number() OVER (PARTITION BY TripKey, TimepointOrder ORDER BY LoadedAt DESC, DepartureId DESC) = 1
),
points AS (
  SELECT *, row_number() OVER (PARTITION BY TripKey ORDER BY TimepointOrder) AS from_start,
         row_number() OVER (PARTITION BY TripKey ORDER BY TimepointOrder DESC) AS from_end
  FROM latest
  WHERE DepartTimeVarianceSecs IS NOT NULL
    AND DateKey IN (SELECT DateKey FROM dim_date)
    AND PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
trips AS (
  SELECT s.TripKey, s.DateKey, regexp_replace(u.LogonID, '^\s+|\s+$', '', 'g') AS badge, r.RouteFareboxID,
         s.ScheduledDepartTime AS start_at, s.DepartTimeVarianceSecs AS start_v,
         e.ScheduledDepartTime AS end_at, e.DepartTimeVarianceSecs AS end_v
  FROM points s
  JOIN points e ON s.TripKey = e.TripKey AND s.from_start = 1 AND e.from_end = 1
  JOIN dim_user u ON s.UserKey = u.UserKey
  LEFT JOIN dim_route r ON s.RouteKey = r.RouteKey
),
pairs AS (
  SELECT RouteFareboxID, end_at, end_v,
         lead(start_at) OVER following AS next_at, lead(start_v) OVER following AS next_v
  FROM trips WHERE badge <> ''
  WINDOW following AS (PARTITION BY badge, DateKey ORDER BY start_at, TripKey)
)
SELECT RouteFareboxID, count(*) AS pairs, count(*) FILTER (WHERE end_v >= 300) AS late_in,
       avg(epoch(next_at) - epoch(end_at)) FILTER (WHERE end_v >= 300) AS mean_layover,
       avg(next_v) FILTER (WHERE end_v >= 300) AS mean_next_v
FROM pairs WHERE next_at >= end_at
GROUP BY RouteFareboxID
