-- Every day of each month of July to December 2023 that the calendar covers.
WITH months AS (
  SELECT DISTINCT date_trunc('month', CalendarDate)::DATE AS month FROM dim_date
  WHERE CalendarDate >= DATE '2023-07-01' AND CalendarDate < DATE '2024-01-01'
)
SELECT month, CAST(d AS DATE) AS CalendarDate
FROM months, generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
