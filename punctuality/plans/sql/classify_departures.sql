-- Every base departure of every day with its class flags.
SELECT f.DepartureId, d.CalendarDate, f.DepartTimeVarianceSecs,
       f.DepartTimeVarianceSecs <= -60 AS is_early,
       f.DepartTimeVarianceSecs > -60 AND f.DepartTimeVarianceSecs < 300 AS is_on_time,
       f.DepartTimeVarianceSecs >= 300 AS is_late
FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.DepartTimeVarianceSecs IS NOT NULL
  AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
