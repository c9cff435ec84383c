-- Delay change since the trip's previous kept timepoint, November 2023, latest versions only.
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
)
SELECT TripKey, TimepointOrder, DepartTimeVarianceSecs,
       lag(DepartTimeVarianceSecs) OVER w AS prev_v,
       DepartTimeVarianceSecs - lag(DepartTimeVarianceSecs) OVER w AS delta
FROM kept WINDOW w AS (PARTITION BY TripKey ORDER BY TimepointOrder)
