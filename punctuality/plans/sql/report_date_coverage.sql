-- Per month of July to December 2023: days, days with fact rows, missing days, completeness.
WITH days AS (
  SELECT DateKey, CalendarDate FROM dim_date
  WHERE CalendarDate >= DATE '2023-07-01' AND CalendarDate < DATE '2024-01-01'
),
seen AS (SELECT DISTINCT DateKey FROM timepoint_adherence WHERE DateKey IS NOT NULL)
SELECT date_trunc('month', d.CalendarDate)::DATE AS month,
       count(*) AS days,
       count(s.DateKey) AS days_with_data,
       coalesce(list_sort(list(d.CalendarDate) FILTER (WHERE s.DateKey IS NULL)), []::DATE[]) AS missing_days,
       count(s.DateKey) = count(*) AND count(s.DateKey) > 0 AS complete
FROM days d LEFT JOIN seen s ON d.DateKey = s.DateKey
GROUP BY 1
ORDER BY 1
