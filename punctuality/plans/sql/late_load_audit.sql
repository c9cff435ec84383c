-- Per service month: rows, rows loaded on or after midnight of day 5 of the next month, longest load delay.
SELECT date_trunc('month', d.CalendarDate)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE f.LoadedAt >= CAST(date_trunc('month', d.CalendarDate) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP)) AS late_rows,
       CAST(max(datediff('day', d.CalendarDate, CAST(f.LoadedAt AS DATE))) AS INTEGER) AS max_days_after_service
FROM timepoint_adherence f JOIN dim_date d ON f.DateKey = d.DateKey
GROUP BY 1
