-- One route file per month with base departures: its stamped name, month and rows (routes plus TOTAL).
WITH base AS (
  SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS period
  FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
  WHERE f.DepartTimeVarianceSecs IS NOT NULL
    AND f.PatternKey IN (SELECT PatternKey FROM dim_pattern WHERE DeadheadInd = 0)
)
SELECT strftime(period, '%Y%m') || '_Route_OTP.csv' AS file_name, period,
       count(DISTINCT coalesce(CAST(r.RouteFareboxID AS VARCHAR), 'null')) + 1 AS data_rows
FROM base b LEFT JOIN dim_route r ON b.RouteKey = r.RouteKey
GROUP BY period
