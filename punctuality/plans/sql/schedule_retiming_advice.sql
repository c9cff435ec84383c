-- Per pattern, timepoint and hour: the whole-minute shift that puts most departures on time.
WITH latest AS (
  SELECT * FROM timepoint_adherence
  QUALIFY row_number() OVER (PARTITION BY DepartureId ORDER BY LoadedAt DESC) = 1
),
rows_kept AS (
  SELECT PatternKey, TimepointOrder, hour(ScheduledDepartTime)::INT AS hour, DepartTimeVarianceSecs AS v
  FROM latest
  WHERE DepartTimeVarianceSecs IS NOT NULL
    AND DateKey IN (SELECT DateKey FROM dim_date)
    AND PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
),
now AS (
  SELECT PatternKey, TimepointOrder, hour, count(*) AS departures, count(*) FILTER (WHERE v > -60 AND v < 300) AS on_time
  FROM rows_kept GROUP BY ALL
),
tried AS (
  SELECT *, unnest(range(CAST(floor(v / 60.0) AS INT) - 8, CAST(floor(v / 60.0) AS INT) + 9))::INT AS s FROM rows_kept
),
best AS (
  SELECT PatternKey, TimepointOrder, hour, s, count(*) AS hits
  FROM tried WHERE v - 60 * s > -60 AND v - 60 * s < 300
  GROUP BY PatternKey, TimepointOrder, hour, s
  QUALIFY row_number() OVER (PARTITION BY PatternKey, TimepointOrder, hour ORDER BY hits DESC, abs(s), s) = 1
)
SELECT PatternKey, TimepointOrder, hour, departures, on_time, s AS shift_minutes, hits AS on_time_shifted
FROM now JOIN best USING (PatternKey, TimepointOrder, hour)
