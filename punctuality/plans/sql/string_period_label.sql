-- Months with base departures and the stamped file name of their club report.
SELECT DISTINCT date_trunc('month', d.CalendarDate)::DATE AS period,
       strftime(d.CalendarDate, '%Y%m') || '_Ninety_Percent_Club.csv' AS file_name
FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.DepartTimeVarianceSecs IS NOT NULL
  AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
