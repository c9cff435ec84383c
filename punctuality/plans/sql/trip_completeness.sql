-- Single-pattern trips with fewer distinct recorded timepoints than the pattern schedules.
WITH t AS (
  SELECT TripKey, min(PatternKey) AS PatternKey, count(DISTINCT PatternKey) AS patterns,
         count(*) FILTER (WHERE PatternKey IS NULL) AS null_patterns,
         count(DISTINCT TimepointOrder) AS recorded,
         count(DISTINCT TimepointOrder) FILTER (WHERE DepartTimeVarianceSecs IS NOT NULL) AS measured
  FROM timepoint_adherence GROUP BY TripKey
)
SELECT t.TripKey, t.PatternKey, p.TimepointCount, t.recorded, t.measured
FROM t JOIN dim_pattern p ON t.PatternKey = p.PatternKey
WHERE t.patterns = 1 AND t.null_patterns = 0 AND t.recorded < p.TimepointCount
