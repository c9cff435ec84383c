-- Every fact row once, unchanged, with the service month of its day (null when unknown).
SELECT f.*, date_trunc('month', d.CalendarDate)::DATE AS ServiceMonth
FROM timepoint_adherence f LEFT JOIN dim_date d ON f.DateKey = d.DateKey
