-- Route class shares of November 2023 counting each departure once at its latest version.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY DepartureId ORDER BY LoadedAt DESC) AS rn
    FROM timepoint_adherence) WHERE rn = 1
),
base AS (
  SELECT l.*, l.DepartTimeVarianceSecs <= -60 AS is_early,
         l.DepartTimeVarianceSecs > -60 AND l.DepartTimeVarianceSecs < 300 AS is_on_time,
         l.DepartTimeVarianceSecs >= 300 AS is_late
  FROM latest l JOIN dim_date d ON l.DateKey = d.DateKey
  WHERE d.CalendarDate >= DATE '2023-11-01' AND d.CalendarDate < DATE '2023-12-01'
    AND l.DepartTimeVarianceSecs IS NOT NULL
    AND l.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
cells AS (
  SELECT r.RouteFareboxID, false AS is_total, count(*) AS departures,
         count(*) FILTER (WHERE is_on_time) AS on_time, count(*) FILTER (WHERE is_early) AS early,
         count(*) FILTER (WHERE is_late) AS late
  FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey GROUP BY 1
  UNION ALL
  SELECT NULL, true, count(*), count(*) FILTER (WHERE is_on_time), count(*) FILTER (WHERE is_early),
         count(*) FILTER (WHERE is_late) FROM base
)
SELECT *, on_time::DOUBLE / nullif(departures, 0) AS on_time_rate,
       early::DOUBLE / nullif(departures, 0) AS early_rate, late::DOUBLE / nullif(departures, 0) AS late_rate
FROM cells
